"""Writers and load modes for published tables and datasets."""

from __future__ import annotations

import os
import re
import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from encore.session import path_exists

LOAD_MODES = ("append", "delete")


# Text that stands for NULL in the quoted CSV extract, so that NULL and '' differ.
CSV_NULL_MARKER = "\\N"
# Rows per CSV file: a quoted value may hold line breaks, so a file is read by one task.
CSV_FILE_ROWS = 1_000_000


def _map_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes])


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """CSV with a header and every field quoted; embedded quotes doubled.

    Surrounding spaces are kept (Spark trims them by default when writing).
    NULL is written as the marker ``\\N`` so that it stays distinct from
    ``''`` (written ``""``); text that starts with a backslash gets a second
    one, so no text reads as the marker. Reading back with ``read_csv_quoted``
    gives the same values, line breaks included.
    """
    (
        _map_text(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
        .write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("header", True)
        .option("nullValue", CSV_NULL_MARKER)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read what ``write_csv_quoted`` wrote, with an explicit schema."""
    rows = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("header", True)
        .option("nullValue", CSV_NULL_MARKER)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _map_text(rows, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace a Parquet dataset partitioned by ``by``.

    Rows are rebalanced on the partition columns, so each output folder gets a
    few large files and the adaptive planner splits a partition value that holds
    a large share of the rows across several tasks. For columns with very many
    values see ``write_small_folders``.
    """
    df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)


#: Characters that Spark writes as ``%`` and their number in the names of partition folders.
ESCAPED_IN_FOLDERS = r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]"


def write_small_folders(df: DataFrame, path: str, by: Sequence[str], writers: int) -> None:
    """Replace a Parquet dataset partitioned by ``by``, columns with very many values that hold few rows each.

    The layout is that of ``write_partitioned``, with one file per folder. On a
    local or mounted file system Spark's own writer starts a program for each new
    file and folder, to set its permissions, which takes far longer than writing
    a few rows. There, each of ``writers`` tasks writes its folders with Arrow; the
    dataset gets them once all are complete. Other storage gets Spark's writer.
    """
    spark = df.sparkSession
    empty = spark.createDataFrame([], df.schema).write.option("partitionOverwriteMode", "static").partitionBy(*by)
    empty.mode("overwrite").parquet(path)
    new = f"{path.rstrip('/')}/_new-{uuid.uuid4().hex}"  # readers skip names that begin with an underscore
    empty.parquet(new)
    root, target = (os.path.abspath(p.removeprefix("file:")) for p in (new, path))
    if not os.path.isdir(root):
        df.repartition(writers, *by).write.mode("overwrite").partitionBy(*by).parquet(path)
        return
    keys = {f"__folder_{c}": F.nullif(F.col(c).cast("string"), F.lit("")) for c in by}  # '' and NULL share a folder
    kept, escaped = [c for c in df.columns if c not in by], re.compile(ESCAPED_IN_FOLDERS)

    def write_folder(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [value.as_py() or "__HIVE_DEFAULT_PARTITION__" for value in key]
        folder = os.path.join(root, *("=".join(escaped.sub(lambda c: f"%{ord(c[0]):02X}", part) for part in pair) for pair in zip(by, values)))
        os.makedirs(folder, exist_ok=True)
        unfinished = f"{folder}/_{uuid.uuid4().hex}"  # a task that runs twice replaces its file whole
        first = next(batches)
        with pq.ParquetWriter(unfinished, first.select(kept).schema, write_page_checksum=True) as file:
            for batch in chain([first], batches):
                file.write_batch(batch.select(kept))
        os.replace(unfinished, f"{folder}/part-0.parquet")
        yield pa.RecordBatch.from_pydict({"folders": [1]})

    try:
        folders = df.withColumns(keys).repartition(writers, *keys).groupBy(*keys).applyInArrow(write_folder, "folders long")
        folders.agg(F.sum("folders")).collect()
        for name in os.listdir(root):
            if name[0] not in "._":
                os.rename(f"{root}/{name}", f"{target}/{name}")
    finally:
        shutil.rmtree(root, ignore_errors=True)


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], together: Sequence[str] | None = None) -> None:
    """Replace a dataset stored range-partitioned and sorted by ``keys``.

    Rows sit in key order, and Parquet min/max statistics let a filter on the
    key skip every other file. Rows equal in ``together``, a beginning of the
    keys, go to one file and so come back in order; by default all keys decide
    and a frequent first key may span files.
    """
    df.repartitionByRange(*(together or keys)).sortWithinPartitions(*keys).write.mode("overwrite").parquet(path)


def check_mode(mode: str) -> str:
    """Validate a load mode before anything is written."""
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    return mode


def load(df: DataFrame, table: str, mode: str = "append") -> None:
    """Insert into an existing table by position.

    ``append`` adds rows (a rerun duplicates them); ``delete`` empties the
    table and inserts, keeping its declared columns. Unknown modes are
    rejected before any write.
    """
    check_mode(mode)
    df.write.insertInto(table, overwrite=(mode == "delete"))


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of ``database.name`` below the session's warehouse.

    Tables are registered over explicit locations, so a new session whose
    catalog does not know a table can still replace or recover its data.
    """
    database, name = table.split(".", 1)
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db/{name}"


def new_location(spark: SparkSession, table: str) -> str:
    """A folder for the next contents of ``table``, which no other run uses."""
    return f"{table_location(spark, table)}/{uuid.uuid4().hex}"


def point_table(spark: SparkSession, table: str, schema: StructType | str, location: str) -> DataFrame:
    """Let ``table`` show the Parquet files in ``location``; a table of the same columns is never missing meanwhile.

    The files it showed before stay where they are, for queries that still read them.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = StructType([StructField(f.name, f.dataType) for f in fields])
    if spark.catalog.tableExists(table) and spark.table(table).schema.simpleString() != schema.simpleString():
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    return spark.table(table)


def materialize(df: DataFrame, table: str) -> DataFrame:
    """Create or replace a table from a query and return it; the table changes only once the query has run."""
    location = new_location(df.sparkSession, table)
    df.write.parquet(location)
    return point_table(df.sparkSession, table, df.schema, location)


def empty_table(spark: SparkSession, table: str, ddl: str) -> None:
    """Create or replace ``table`` as an empty table with the declared columns."""
    point_table(spark, table, ddl, new_location(spark, table))


@contextmanager
def replacing_tables(spark: SparkSession, database: str, specs: dict[str, str]) -> Iterator[str]:
    """The name of a database with ``specs`` as empty tables, which replace those of ``database`` when the block ends.

    Until then ``database`` keeps its tables, and so it does if the block
    fails. Files must not be put below the new database's own folder, which
    goes with it. Runs at the same time don't share a file; the last one to end wins.
    """
    loading = f"{database}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE DATABASE {loading}")
    try:
        for name, ddl in specs.items():
            point_table(spark, f"{loading}.{name}", ddl, new_location(spark, f"{database}.{name}"))
        yield loading
        for name in specs:
            details = spark.sql(f"DESCRIBE FORMATTED {loading}.{name}")
            location = details.where("col_name = 'Location'").first().data_type
            point_table(spark, f"{database}.{name}", spark.table(f"{loading}.{name}").schema, location)
    finally:
        for name in specs:
            spark.sql(f"DROP TABLE IF EXISTS {loading}.{name}")
        spark.sql(f"DROP DATABASE IF EXISTS {loading}")


def ensure_table(spark: SparkSession, table: str, ddl: str) -> None:
    """Register ``table`` if the catalog lacks it: over its stored data when present, else empty."""
    if spark.catalog.tableExists(table):
        return
    location = table_location(spark, table)
    if path_exists(spark, location):
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet LOCATION '{location}'")
    else:
        empty_table(spark, table, ddl)


def rebuild_from_parts(parts: Sequence[DataFrame], table: str) -> DataFrame:
    """Replace a table with the bag union of several query results, in one write."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return materialize(union, table)


def reset_tables(spark: SparkSession, database: str, specs: dict[str, StructType | str]) -> None:
    """Create the database if absent, then drop and recreate each listed table empty.

    Tables not listed are left alone; a listed table that existed with other
    columns is replaced.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, schema in specs.items():
        empty_table(spark, f"{database}.{name}", schema if isinstance(schema, str) else schema.toDDL())


def table_counts(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """One row per table with its row count, as one union of aggregations."""
    parts = [
        spark.table(f"{database}.{n}").selectExpr(f"'{n}' AS table_name", "count(1) AS row_count") for n in names
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
