"""Column expressions shared by the operators. All are built-in Spark expressions."""

from sheetlake.functions.dates import day_parts, snapshot_date, utc_date, ymd_date
from sheetlake.functions.numbers import pct_half_up
from sheetlake.functions.text import (
    WHITESPACE,
    blank_to_null,
    csv_record,
    normalize_header,
    skill_tokens,
    top_token_list,
    trim_ws,
)

__all__ = [
    "WHITESPACE", "blank_to_null", "csv_record", "day_parts", "normalize_header",
    "pct_half_up", "skill_tokens", "snapshot_date", "top_token_list", "trim_ws",
    "utc_date", "ymd_date",
]
