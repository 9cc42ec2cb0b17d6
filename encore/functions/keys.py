"""Key derivations: hashed play keys and catalogue id <-> number conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(session_id: Column | str, start_time: Column | str) -> Column:
    """Lower-case hex MD5 of the session id text followed by the start second.

    The time is rendered as ``yyyy-MM-dd HH:mm:ss`` with no separator before it.
    ``concat`` (not ``concat_ws``) keeps the result NULL when either part is NULL.
    """
    return F.md5(
        F.concat(
            _col(session_id).cast("string"),
            F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss"),
        )
    )


def id_to_number(key: Column | str, prefix: str = "tt") -> Column:
    """The integer after a catalogue prefix: ``tt0000042`` gives 42.

    Keys that do not carry the prefix followed by digits give NULL, so they
    never equal a number in an equi-join.
    """
    key = _col(key)
    digits = F.when(key.startswith(prefix), F.substring(key, len(prefix) + 1, 1 << 30))
    return F.when(digits.rlike("^[0-9]+$"), digits.try_cast("bigint"))


def number_to_id(number: Column | str, prefix: str = "tt", width: int = 7) -> Column:
    """Catalogue key from a number, zero-padded to ``width`` digits.

    Longer numbers are kept whole (``lpad`` alone would cut them); NULL stays NULL.
    """
    text = _col(number).cast("string")
    return F.concat(F.lit(prefix), F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0"))


def leading_year(text: Column | str) -> Column:
    """First four characters of a date-like text as a BIGINT (NULL if not digits)."""
    head = F.substring(_col(text), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("bigint"))


def to_long(text: Column | str, what: str = "value") -> Column:
    """Strict text-to-BIGINT cast: NULL stays NULL, any other non-integer fails the job.

    Written with ``raise_error`` so it is strict whatever the session's ANSI setting.
    """
    text = _col(text)
    parsed = text.try_cast("bigint")
    return F.when(text.isNull(), F.lit(None).cast("bigint")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit(f"not an integer {what}: "), text))
    ).otherwise(parsed)
