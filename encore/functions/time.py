"""Epoch conversions and calendar parts. Callers pin the session to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Timestamp of whole seconds: epoch milliseconds integer-divided by 1000.

    The division truncates toward zero like SQL ``div``, so the milliseconds
    are dropped rather than rounded.
    """
    return F.timestamp_seconds(F.call_function("div", _col(ms).cast("bigint"), F.lit(1000)))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """UTC timestamp that keeps the milliseconds."""
    return F.timestamp_millis(_col(ms))


def weekday_number(ts: Column) -> Column:
    """Day of week as one-digit text, 0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(ts) - 1).cast("string")


def weekday_name(ts: Column) -> Column:
    """Full English day name, e.g. ``Thursday``."""
    return F.date_format(ts, "EEEE")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of ``ts``."""
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
    }
