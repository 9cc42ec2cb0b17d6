"""Column expressions shared by the jobs. All are native Spark expressions."""

from encore.functions.keys import hash_key, id_to_number, leading_year, number_to_id, to_long
from encore.functions.text import fold_case, list_item, split_literal, truncate_decimal
from encore.functions.time import (
    calendar_parts,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    weekday_name,
    weekday_number,
)

__all__ = [
    "calendar_parts",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "fold_case",
    "hash_key",
    "id_to_number",
    "leading_year",
    "list_item",
    "number_to_id",
    "split_literal",
    "to_long",
    "truncate_decimal",
    "weekday_name",
    "weekday_number",
]
