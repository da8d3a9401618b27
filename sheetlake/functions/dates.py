"""Date expressions over the lake's ``year``, ``month``, ``day`` text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_parts(day: str) -> tuple[str, str, str]:
    """``'2026-06-22'`` -> ``('2026', '06', '22')``, the zero-padded partition values."""
    year, month, dom = day.split("-")
    return f"{int(year):04d}", f"{int(month):02d}", f"{int(dom):02d}"


def on_day(day: str) -> Column:
    """Predicate selecting one snapshot day; pushes down to the Parquet scan."""
    year, month, dom = day_parts(day)
    return (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == dom)


def ymd_date(year="year", month="month", day="day") -> Column:
    """The calendar date of text partition values, NULL when they form no valid date."""
    text = F.concat_ws("-", F.col(year) if isinstance(year, str) else year,
                       F.col(month) if isinstance(month, str) else month,
                       F.col(day) if isinstance(day, str) else day)
    return F.try_to_date(text, "yyyy-M-d")


def snapshot_date() -> Column:
    """Date of a snapshot row, from its ``year``, ``month`` and ``day`` columns."""
    return ymd_date("year", "month", "day")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
