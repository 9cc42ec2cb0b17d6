"""Mergeable sketches for approximate distinct counts and quantiles.

Both are Spark aggregate functions with partial aggregation, so a hot group
is summarised map-side into a fixed-size sketch before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hll_log_k(relative_error: float, sigmas: float = 5.0) -> int:
    """Smallest HLL size (log2 of buckets) whose error stays within the bound at ``sigmas``.

    The HLL standard error is about 1.04 / sqrt(2**lgK); the bound must hold
    for every group, so it is sized at several standard errors.
    """
    buckets = (1.04 * sigmas / relative_error) ** 2
    return max(4, min(21, math.ceil(math.log2(buckets))))


def approx_distinct(column: Column | str, relative_error: float = 0.05) -> Column:
    """Estimated number of distinct values, as a DOUBLE.

    Uses the HyperLogLog sketch, which counts small sets exactly (it keeps
    individual hash coupons until the set grows past a fraction of its
    buckets) and switches to the estimator only for large sets.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, hll_log_k(relative_error))).cast("double")


def approx_median(column: Column | str, accuracy: int = 10000) -> Column:
    """An observed value whose rank is within 1/accuracy of the middle."""
    col = F.col(column) if isinstance(column, str) else column
    return F.percentile_approx(col, 0.5, accuracy)
