"""Typed staging: conversion to declared types, quarantine of bad rows, load report.

Every row is converted and tagged ``loaded`` or ``rejected`` with the failing
columns and reasons. A staging run reads its source once: it writes both kinds of
rows side by side, counting them on the way, and the clean ones become the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from encore.functions.text import truncate_decimal
from encore.schemas import Conversion
from encore.sources.sinks import new_location, point_table

LOAD_STATUS = "load_status"
LOAD_ERRORS = "load_errors"
RAW_RECORD = "raw_record"


class StagingError(RuntimeError):
    """Raised when rows fail conversion and quarantine was not requested."""


def _convert(c: Conversion) -> tuple[Column | None, Column | None]:
    src = F.col(c.column)
    if c.kind == "copy":
        return src, None
    if c.kind == "int_text":
        text = src.cast("string")
        blank = text.isNull() | (F.trim(text) == "")
        value = F.when(blank, F.lit(None)).otherwise(
            F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(c.target))
        ).cast(c.target)
        failed = ~blank & value.isNull()
        return value, F.when(failed, F.lit("not an integer in range"))
    if c.kind == "narrow":
        value = src.try_cast(c.target)
        return value, F.when(src.isNotNull() & value.isNull(), F.lit("out of range"))
    if c.kind == "must_be_null":
        return None, F.when(src.isNotNull(), F.lit("malformed record"))
    if c.kind == "cast":
        value = src.try_cast(c.target)
        return value, F.when(src.isNotNull() & value.isNull(), F.lit(f"not a {c.target}"))
    if c.kind == "decimal":
        precision, scale = (int(x) for x in c.target[len("decimal("):-1].split(","))
        value = truncate_decimal(src, precision, scale)
        return value, F.when(src.isNotNull() & value.isNull(), F.lit("out of range"))
    raise ValueError(f"unknown conversion {c.kind!r}")


def conform(df: DataFrame, spec: Sequence[Conversion]) -> DataFrame:
    """Convert every column of ``spec`` and tag each row loaded or rejected.

    Adds ``load_errors`` (array of column/reason structs, empty when clean),
    ``load_status`` and, for rejected rows, ``raw_record`` with all columns as
    they came. Text is never trimmed or re-cased.
    """
    values, errors, failed = [], [], F.lit(False)
    for c in spec:
        value, error = _convert(c)
        if value is not None:
            values.append(value.alias(c.column))
        if error is not None:
            errors.append(F.when(error.isNotNull(), F.struct(F.lit(c.column).alias("column"), error.alias("reason"))))
            failed |= error.isNotNull()
    # Reasons are only put together for rows that failed, since most rows are clean.
    none = F.array().cast("array<struct<column:string,reason:string>>")
    problems = F.when(failed, F.filter(F.array(*errors), lambda x: x.isNotNull())).otherwise(none) if errors else none
    return df.select(
        *values, problems.alias(LOAD_ERRORS), F.when(failed, F.struct(*df.columns)).alias(RAW_RECORD),
        F.when(failed, F.lit("rejected")).otherwise(F.lit("loaded")).alias(LOAD_STATUS),
    )


def loaded_rows(conformed: DataFrame) -> DataFrame:
    """The clean rows of a conformed frame, without the tagging columns."""
    return conformed.filter(F.col(LOAD_STATUS) == "loaded").drop(LOAD_STATUS, LOAD_ERRORS, RAW_RECORD)


def rejected_rows(conformed: DataFrame) -> DataFrame:
    """The rows that failed conversion, as they came, with their column/reason list."""
    return conformed.filter(F.col(LOAD_STATUS) == "rejected").select(f"{RAW_RECORD}.*", LOAD_ERRORS)


def load_report(conformed: DataFrame, source: str) -> DataFrame:
    """One row: rows read, loaded and rejected, computed in one aggregation."""
    return conformed.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(LOAD_STATUS) == "loaded").alias("rows_loaded"),
        F.count_if(F.col(LOAD_STATUS) == "rejected").alias("rows_rejected"),
    )


@dataclass
class Staged:
    """What a staging run read and rejected, and its clean rows, also after another run has replaced them in the table."""

    source: str
    rows_read: int
    rows_rejected: int
    rows: DataFrame

    @property
    def rows_loaded(self) -> int:
        return self.rows_read - self.rows_rejected


def rejected_table(table: str) -> str:
    """The table that holds the rows rejected from ``table``."""
    return f"{table}_rejected"


def stage_table(
    raw: DataFrame,
    spec: Sequence[Conversion],
    table: str,
    source: str,
    quarantine: bool = False,
    compact: bool = False,
    owner: str | None = None,
) -> Staged:
    """Convert ``raw`` and let ``table`` show the clean rows in place of those of the last good run.

    The source is read once. Rejected rows go to ``rejected_table``, as they
    came and with the reason per column, in place of those of the last run.
    A reject fails the run, and the table stays as it was; with
    ``quarantine=True`` the run goes on without the rejected rows.
    With ``compact`` the rows are rebalanced into few large files, which
    matters when the input is many one-record files.
    Files and rejects are kept under the name of ``owner``, by default ``table``.
    """
    spark, owner = raw.sparkSession, owner or table
    folder, conformed = new_location(spark, owner), conform(raw, spec)
    observation = Observation(f"stage_{source}")
    observed = (conformed.hint("rebalance") if compact else conformed).observe(
        observation,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(LOAD_STATUS) == "rejected").alias("rows_rejected"),
    )
    observed.write.partitionBy(LOAD_STATUS).parquet(folder)
    rows_read, rows_rejected = (int(observation.get.get(k, 0)) for k in ("rows_read", "rows_rejected"))
    rejects = new_location(spark, rejected_table(owner))
    written = spark.read.schema(conformed.schema).parquet(folder)
    if rows_rejected:
        rejected_rows(written).write.parquet(rejects)
    point_table(spark, rejected_table(owner), rejected_rows(conformed).schema, rejects)
    if rows_rejected and not quarantine:
        raise StagingError(f"{rows_rejected} of {rows_read} {source} rows failed conversion; see {rejected_table(owner)}")
    point_table(spark, table, loaded_rows(conformed).schema, f"{folder}/{LOAD_STATUS}=loaded")
    return Staged(source, rows_read, rows_rejected, loaded_rows(written))
