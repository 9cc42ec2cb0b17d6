"""Relational building blocks that are more than one Spark call.

Each keeps the work distributed: aggregations are partial (map-side) first,
top-k per group is pruned before the shuffle, and no helper collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import split_literal
from encore.session import checkpoint_root


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count (NULL is a value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")


def unnest_delimited(df: DataFrame, column: str, sep: str, alias: str, lower: bool = True) -> DataFrame:
    """One row per item of a delimited text column; NULL gives no rows.

    Items are lower-cased first when ``lower`` is set and otherwise kept as they
    are (no trimming), so ``' drama'`` and ``'drama'`` stay different.
    """
    source = F.lower(F.col(column)) if lower else F.col(column)
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, F.explode(split_literal(source, sep)).alias(alias))


def unnest_bounded(
    df: DataFrame, column: str, sep: str, alias: str, n: int = 10, lower: bool = True
) -> DataFrame:
    """Like ``unnest_delimited`` but only the first ``n`` pieces, empty pieces dropped."""
    source = F.lower(F.col(column)) if lower else F.col(column)
    keep = [c for c in df.columns if c != column]
    pieces = F.slice(split_literal(source, sep), 1, n)
    return df.select(*keep, F.explode(pieces).alias(alias)).filter(F.col(alias) != "")


def truncated_mean(total: Column, count: Column, digits: int = 1) -> Column:
    """Mean of decimals cut toward zero to ``digits`` decimals (3.875 gives 3.8).

    The shifted total is divided as an integer, so no rounding of a quotient
    can lift a mean just below a step onto it.
    """
    steps = F.call_function("div", total * 10**digits, count)
    return (steps.cast("decimal(20,0)") / 10**digits).cast(f"decimal({20 + digits},{digits})")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k plus merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_buckets: int = 64,
    salt_column: str | None = None,
) -> DataFrame:
    """Top ``k`` rows of each group, ranked 1..k by a total ``order``.

    Spark plans ``row_number() <= k`` with a window group limit that keeps k
    rows per group in every map partition before the shuffle. With a
    ``salt_column``, ranking first runs within ``salt_buckets`` hash buckets of
    each group, which bounds the final task of a group at k rows per bucket
    even when the input has very many partitions. Because the order is total,
    the global top k is always among the bucket winners, so the result is exact.
    """
    if salt_column is not None and salt_buckets > 1:
        bucket = F.pmod(F.xxhash64(F.col(salt_column)), F.lit(salt_buckets))
        staged = df.withColumn("__bucket", bucket)
        first = Window.partitionBy(*group, "__bucket").orderBy(*order)
        candidates = (
            staged.withColumn("__pre", F.row_number().over(first))
            .filter(F.col("__pre") <= k)
            .drop("__pre", "__bucket")
        )
    else:
        candidates = df
    final = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final)).filter(F.col(rank_name) <= k)


def upsert_by_key(
    current: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
) -> DataFrame:
    """One row per key over both inputs; an incoming row replaces a stored one.

    Within a side, the row with the greatest ``order`` wins. The pick is a
    ``max_by`` aggregation, which combines map-side, so a hot key never gathers
    all its rows in one task.
    """
    values = [c for c in current.columns if c not in keys]
    tagged = current.withColumn("__side", F.lit(0)).unionByName(incoming.withColumn("__side", F.lit(1)))
    rank = F.struct(F.col("__side"), *[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in values])
    merged = tagged.groupBy(*keys).agg(F.max_by(payload, rank).alias("__row"))
    return merged.select(*keys, *[F.col("__row")[c].alias(c) for c in values])


def running_total(
    df: DataFrame, order: Sequence[str], value: Column, name: str, partitions: int | None = None
) -> DataFrame:
    """Add the running sum of ``value`` in ``order`` without gathering rows in one task.

    Rows are range-partitioned on the order (into ``partitions`` ranges, or
    the session's shuffle partition count), summed within each range, and
    shifted by the totals of the ranges before them. The offsets table has
    one row per range, so it is broadcast. The ranges are stored before they
    are used: sums and offsets must see the same rows in the same range.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
    ranged = ranged.withColumn("__part", F.spark_partition_id()).withColumn("__v", value).checkpoint()
    within = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("__local", F.sum("__v").over(within))
    sizes = summed.groupBy("__part").agg(F.sum("__v").alias("__size"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    return summed.join(F.broadcast(offsets), "__part").select(
        *df.columns, (F.col("__offset") + F.col("__local")).alias(name)
    )


def number_rows(df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` without gathering them in one task (a running count)."""
    counted = running_total(df, order, F.lit(1), name, partitions)
    return counted.withColumn(name, F.col(name).cast("int"))


def project_positions(df: DataFrame, indexes: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Pick columns by position and name them, for files whose header is not trusted."""
    return df.select(*[F.col(f"`{df.columns[i]}`").alias(n) for i, n in zip(indexes, names)])


def run_select(spark, sql: str, **frames: DataFrame) -> DataFrame:
    """Run a caller's SELECT (CTEs and derived tables allowed) over named frames.

    Frames are referenced in the statement as ``{name}``; the statement is
    planned by Catalyst like any other query.
    """
    return spark.sql(sql, **frames)
