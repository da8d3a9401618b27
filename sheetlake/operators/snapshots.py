"""Operators comparing full daily snapshots of a roster.

A member is one ``(source, sheet, s_no)``; keyed rows have ``s_no`` not NULL.
Absence from a day's snapshot means the member was removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions.dates import day_parts, on_day, snapshot_date
from sheetlake.operators.joins import join_small
from sheetlake.tables import MEMBER_KEY


def keyed(df: DataFrame) -> DataFrame:
    """Rows that carry a serial number."""
    return df.where(F.col("s_no").isNotNull())


def month_rows(df: DataFrame, year: str, month: str) -> DataFrame:
    """Rows of one month; the predicate reaches the Parquet scan."""
    return df.where((F.col("year") == year) & (F.col("month") == month))


def day_rows(df: DataFrame, day: str) -> DataFrame:
    """Rows of one snapshot day, given as ``YYYY-MM-DD``."""
    return df.where(on_day(day))


def _two_days(roster: DataFrame, before: str, after: str) -> DataFrame:
    """Keyed rows of both days, flagged with which days their member is present on.

    Presence per member comes from a partial aggregation, so repeated copies of a
    row collapse map-side before any shuffle; it is joined back to the rows with a
    checked broadcast (no shuffle of the rows), or else a sort-merge join whose
    skewed partitions adaptive execution splits. A window over the member key
    would instead put every copy of a hot member into one task.
    """
    rows = (keyed(roster).where(on_day(before) | on_day(after))
            .withColumn("_is_before", on_day(before))
            .withColumn("_is_after", on_day(after)))
    presence = rows.groupBy(*MEMBER_KEY).agg(F.max("_is_before").alias("_member_before"),
                                             F.max("_is_after").alias("_member_after"))
    return join_small(rows, presence, MEMBER_KEY)


def added_rows(roster: DataFrame, before: str, after: str) -> DataFrame:
    """Keyed rows of ``after`` whose member has no row on ``before`` (onboarded)."""
    rows = _two_days(roster, before, after)
    return (rows.where(F.col("_is_after") & ~F.col("_member_before"))
            .select("s_no", F.col("names").alias("new_member"), "skill_set", "domain", "doj",
                    "source", "sheet", "year", "month", F.col("day").alias("onboarded_day")))


def removed_rows(roster: DataFrame, before: str, after: str) -> DataFrame:
    """Keyed rows of ``before`` whose member has no row on ``after`` (offboarded)."""
    rows = _two_days(roster, before, after)
    return (rows.where(F.col("_is_before") & ~F.col("_member_after"))
            .select("s_no", F.col("names").alias("offboarded_member"), "skill_set", "domain",
                    "source", "sheet", "year", "month", F.col("day").alias("last_seen_day")))


def snapshot_diff(roster: DataFrame, before: str, after: str,
                  include_unchanged: bool = False) -> DataFrame:
    """Onboarded and offboarded rows between two days in one list with a status.

    ``include_unchanged`` also lists the later day's rows of members present on
    both days, with status NO CHANGE.
    """
    rows = _two_days(roster, before, after)
    onboarded = F.col("_is_after") & ~F.col("_member_before")
    offboarded = F.col("_is_before") & ~F.col("_member_after")
    unchanged = F.col("_is_after") & F.col("_member_before")
    keep = onboarded | offboarded | unchanged if include_unchanged else onboarded | offboarded
    status = (F.when(onboarded, F.lit("ONBOARDED")).when(offboarded, F.lit("OFFBOARDED"))
              .otherwise(F.lit("NO CHANGE")))
    return (rows.where(keep)
            .select("s_no", F.col("names").alias("member_name"), "domain", "source", "sheet",
                    status.alias("status")))


def member_status_between_days(roster: DataFrame, before: str, after: str) -> DataFrame:
    """Every member keyed on either day, as ONBOARDED, OFFBOARDED or NO CHANGE."""
    rows = keyed(roster).where(on_day(before) | on_day(after))
    is_after, is_before = on_day(after), on_day(before)
    per_member = rows.groupBy(*MEMBER_KEY).agg(
        F.max(is_after).alias("_a"), F.max(is_before).alias("_b"),
        F.min(F.when(is_after, F.col("names"))).alias("_an"),
        F.min(F.when(is_before, F.col("names"))).alias("_bn"))
    status = (F.when(F.col("_a") & F.col("_b"), F.lit("NO CHANGE"))
              .when(F.col("_a"), F.lit("ONBOARDED")).otherwise(F.lit("OFFBOARDED")))
    return per_member.select(*MEMBER_KEY, status.alias("status"),
                             F.when(F.col("_a"), F.col("_an")).otherwise(F.col("_bn"))
                             .alias("member_name"))


def attribute_drift(roster: DataFrame, column: str = "domain", cross_month: bool = False,
                    null_safe: bool = False) -> DataFrame:
    """Members whose ``column`` differs from their row of the calendar day before.

    By default the previous day is found within the same month by day number, and
    NULL values never qualify. ``cross_month`` compares with the calendar date one
    day earlier across month and year boundaries; ``null_safe`` counts changes to
    and from NULL. Repeated rows multiply pairs.
    """
    rows = keyed(roster)
    if cross_month:
        curr_key = snapshot_date()
        prev_key = F.date_add(snapshot_date(), 1)
        join_cols = MEMBER_KEY + ["_k"]
    else:
        curr_key = F.col("day").try_cast("int")
        prev_key = F.col("day").try_cast("int") + F.lit(1)
        join_cols = MEMBER_KEY + ["year", "month", "_k"]
    curr = rows.select(*MEMBER_KEY, "names", "year", "month", "day",
                       F.col(column).alias("_new"), curr_key.alias("_k"))
    prev = rows.select(*join_cols[:-1], F.col(column).alias("_old"), prev_key.alias("_k"))
    pairs = curr.join(prev, join_cols, "inner")
    if null_safe:
        changed = ~F.col("_new").eqNullSafe(F.col("_old"))
    else:
        changed = F.col("_new") != F.col("_old")
    return (pairs.where(changed)
            .select("s_no", "names", "source", "sheet",
                    F.col("_old").alias(f"old_{column}"), F.col("_new").alias(f"new_{column}"),
                    F.lit(f"{column.upper()} CHANGED").alias("change_type"),
                    "year", "month", F.col("day").alias("detected_on_day")))


def roster_listing(roster: DataFrame, year: str, month: str, latest_only: bool = False,
                   ordered: bool = False) -> DataFrame:
    """Keyed rows of a month with report column names.

    By default every snapshot day of the month is listed; ``latest_only`` keeps
    each sheet's latest day of the month. ``ordered`` sorts by the serial number
    read as a number (a global sort, so only for reports that need it).
    """
    rows = month_rows(roster, year, month)
    if latest_only:
        latest = latest_day_per_sheet(rows)
        rows = rows.join(latest, ["source", "sheet", "year", "month", "day"], "left_semi")
    listing = keyed(rows).select(
        F.col("s_no").alias("serial_no"), F.col("names").alias("team_member"), "skill_set",
        "domain", F.col("doj").alias("date_of_joining"), "source", "sheet", "year", "month", "day")
    return order_serial(listing, "serial_no") if ordered else listing


def snapshot_on(roster: DataFrame, day: str) -> DataFrame:
    """The keyed roster as it stood on one day."""
    return keyed(day_rows(roster, day)).select("s_no", "names", "skill_set", "domain", "doj",
                                               "source", "sheet")


def scan_snapshots(roster: DataFrame, year: str, month: str, day: str | None = None) -> DataFrame:
    """Rows of one month, or of one day of it, compared as zero-padded text."""
    rows = month_rows(roster, year, month)
    if day is not None:
        rows = rows.where(F.col("day") == day)
    return rows


def latest_day_per_sheet(roster: DataFrame) -> DataFrame:
    """``(source, sheet, year, month, day)`` of each sheet's latest delivered day."""
    # A maximum of several texts needs sorted rows; of each sheet's days there are only a few.
    # Spark would drop the distinct step if the maximum followed it at once.
    days = roster.select("source", "sheet", "year", "month", "day").distinct().repartition("source", "sheet")
    latest = days.groupBy("source", "sheet").agg(F.max(F.struct("year", "month", "day")).alias("_d"))
    return latest.select("source", "sheet", "_d.year", "_d.month", "_d.day")


def order_serial(df: DataFrame, column: str = "s_no") -> DataFrame:
    """Order rows by their serial number read as an integer, as listings show them."""
    return df.orderBy(F.col(column).try_cast("decimal(38,6)").asc_nulls_last(),
                      F.col(column).asc_nulls_last())


__all__ = [
    "added_rows", "attribute_drift", "day_parts", "day_rows", "keyed", "latest_day_per_sheet",
    "member_status_between_days", "month_rows", "order_serial", "removed_rows", "roster_listing",
    "scan_snapshots", "snapshot_diff", "snapshot_on",
]
