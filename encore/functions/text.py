"""Text and decimal helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(text: Column | str) -> Column:
    """Lower-case by the JVM's Unicode rules (no trimming, no accent folding)."""
    return F.lower(_col(text))


def split_literal(text: Column | str, sep: str) -> Column:
    """Split on a literal delimiter; ``split`` alone would read ``|`` as a regex."""
    return F.split(_col(text), re.escape(sep))


def list_item(text: Column | str, sep: str, n: int) -> Column:
    """The n-th (1-based) item of a delimited list; ``''`` past the end."""
    return F.split_part(_col(text), F.lit(sep), F.lit(n))


def truncate_decimal(value: Column | str, precision: int, scale: int) -> Column:
    """Convert to DECIMAL(precision, scale), cutting toward zero instead of rounding.

    The value goes through a wide decimal first so a double keeps its shortest
    decimal form; values that do not fit the target type become NULL (callers
    that must reject such rows check for that).
    """
    wide = _col(value).try_cast("decimal(38,18)")
    cut = F.when(wide >= 0, F.floor(wide, F.lit(scale))).otherwise(F.ceil(wide, F.lit(scale)))
    return cut.try_cast(f"decimal({precision},{scale})")
