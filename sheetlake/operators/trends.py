"""Day-by-day trends over the roster snapshots.

Each operator first reduces rows to one small row per day (or per sheet and
day) with partial aggregation, so the only ordered, unpartitioned windows run
over a handful of rows per day, never over raw rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.functions.dates import on_day, snapshot_date
from sheetlake.functions.numbers import pct_half_up
from sheetlake.functions.text import blank_to_null
from sheetlake.operators.joins import join_small, materialize
from sheetlake.operators.snapshots import keyed, latest_day_per_sheet
from sheetlake.tables import DAY_COLUMNS, MEMBER_KEY, SHEET_KEY

NOT_SPECIFIED = "Not Specified"

# Status labels of the row-count check, in the order they are tested.
FIRST_RUN = "FIRST RUN"
DROPPED = "⚠ ANOMALY: Row count dropped >20%"
INCREASED = "⚠ ANOMALY: Row count increased >50%"
NORMAL = "✓ NORMAL"


def daily_headcount(roster: DataFrame) -> DataFrame:
    """Keyed rows, distinct domains and rows with skills, per snapshot day."""
    has_skills = F.col("skill_set").isNotNull() & (F.col("skill_set") != F.lit(""))
    return keyed(roster).groupBy(*DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("total_members"),
        F.count_distinct("domain").alias("domains_covered"),
        F.count_if(has_skills).alias("members_with_skills"))


def daily_counts(roster: DataFrame) -> DataFrame:
    """Keyed row count per day that has keyed rows."""
    return keyed(roster).groupBy(*DAY_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))


def with_previous(counts: DataFrame, column: str, prev: str) -> DataFrame:
    """Attach the previous day's value; one row per day, so one small window."""
    order = Window.orderBy(*DAY_COLUMNS)
    return counts.withColumn(prev, F.lag(column).over(order))


def daily_change(roster: DataFrame) -> DataFrame:
    """Each day's keyed count beside the previous snapshot's count and the change."""
    counts = with_previous(daily_counts(roster), "row_count", "previous_count")
    return counts.select(*DAY_COLUMNS, F.col("row_count").alias("current_count"),
                         "previous_count",
                         (F.col("row_count") - F.col("previous_count")).alias("change"))


def anomaly_status(counts: DataFrame, low: float = 0.8, high: float = 1.5) -> DataFrame:
    """Label ``row_count`` against ``prev_count``; comparisons are strict."""
    row, prev = F.col("row_count"), F.col("prev_count")
    # Decimal thresholds keep the comparison exact: 80 of 100 is not a drop.
    low_d, high_d = F.lit(Decimal(str(low))), F.lit(Decimal(str(high)))
    status = (F.when(prev.isNull(), F.lit(FIRST_RUN))
              .when(row < prev * low_d, F.lit(DROPPED))
              .when(row > prev * high_d, F.lit(INCREASED))
              .otherwise(F.lit(NORMAL)))
    return counts.select(*DAY_COLUMNS, "row_count", "prev_count",
                         pct_half_up(row - prev, prev).alias("pct_change"), status.alias("status"))


def row_count_anomalies(roster: DataFrame, low: float = 0.8, high: float = 1.5) -> DataFrame:
    """Days whose keyed row count fell below ``low`` or rose above ``high`` times the last."""
    counts = with_previous(daily_counts(roster), "row_count", "prev_count")
    return anomaly_status(counts, low, high)


def daily_distribution(roster: DataFrame, column: str = "domain",
                       merge_blanks: bool = False) -> DataFrame:
    """Keyed rows per day and ``column`` value; blank values show as Not Specified.

    By default rows group on the raw value, so NULL, ``''`` and ``' '`` stay
    separate rows; ``merge_blanks`` groups on the cleaned label instead.
    """
    label = F.coalesce(blank_to_null(F.col(column)), F.lit(NOT_SPECIFIED))
    rows = keyed(roster)
    if merge_blanks:
        return rows.groupBy(*DAY_COLUMNS, label.alias(column)).agg(
            F.count(F.lit(1)).alias("member_count"))
    counts = rows.groupBy(*DAY_COLUMNS, column).agg(F.count(F.lit(1)).alias("member_count"))
    return counts.select(*DAY_COLUMNS, label.alias(column), "member_count")


def daily_services(services: DataFrame) -> DataFrame:
    """Service rows and distinct categories per catalog upload day."""
    return (services.where(F.col("category").isNotNull()).groupBy(*DAY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("service_count"),
                 F.count_distinct("category").alias("categories")))


def snapshot_presence(roster: DataFrame, previous_day: str, current_day: str) -> DataFrame:
    """One row telling whether both days have a snapshot.

    A single global aggregate over the two pruned days; it yields exactly one row
    even when neither day has data.
    """
    flags = roster.where(on_day(previous_day) | on_day(current_day)).agg(
        F.coalesce(F.max(on_day(previous_day)), F.lit(False)).alias("has_prev"),
        F.coalesce(F.max(on_day(current_day)), F.lit(False)).alias("has_curr"))
    result = (F.when(~F.col("has_prev"), F.lit("No previous data"))
              .when(~F.col("has_curr"), F.lit("No current data"))
              .otherwise(F.lit("Run ETL validation report for column details")))
    return flags.select(F.lit("Column structure check").alias("check_type"), result.alias("result"))


def headcount_by_source(roster: DataFrame) -> DataFrame:
    """Rows, keyed rows and distinct serials per sheet and day."""
    return roster.groupBy(*SHEET_KEY, *DAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), F.count("s_no").alias("keyed_rows"),
        F.count_distinct("s_no").alias("members"))


def latest_roster(roster: DataFrame) -> DataFrame:
    """Each sheet's keyed rows on its latest delivered day."""
    latest = latest_day_per_sheet(roster)
    return join_small(keyed(roster), latest, SHEET_KEY + DAY_COLUMNS, "left_semi")


def delivered_days(roster: DataFrame) -> DataFrame:
    """Distinct ``(source, sheet, year, month, day)`` on which a sheet has any row."""
    return roster.select(*SHEET_KEY, *DAY_COLUMNS).distinct()


def source_delivery_gaps(roster: DataFrame) -> DataFrame:
    """Calendar days strictly between a sheet's first and last delivery without its rows.

    Calendar days are numbered once; each sheet expands its own index range with
    ``sequence`` and meets the calendar in an equi-join, so no theta join is needed.
    """
    delivered = delivered_days(roster)
    calendar = (roster.select(*DAY_COLUMNS).distinct()
                .withColumn("_i", F.row_number().over(Window.orderBy(*DAY_COLUMNS))))
    indexed = join_small(delivered, calendar, DAY_COLUMNS)
    spans = indexed.groupBy(*SHEET_KEY).agg(F.min("_i").alias("_lo"), F.max("_i").alias("_hi"))
    expected = (spans.where(F.col("_hi") - F.col("_lo") > 1)
                .select(*SHEET_KEY, F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1))
                        .alias("_i")))
    expected = join_small(expected, calendar, ["_i"])
    return (expected.join(indexed.select(*SHEET_KEY, "_i"), SHEET_KEY + ["_i"], "left_anti")
            .select(*SHEET_KEY, *DAY_COLUMNS))


def sheet_freshness(roster: DataFrame, late_after: int = 0, stale_after: int = 2) -> DataFrame:
    """How current each sheet's delivery is against the lake's snapshot calendar.

    Per sheet: its last delivered day, the lake's snapshot days since then
    (``snapshots_missed``), calendar days between its last delivery and the lake's
    latest snapshot, and a status: CURRENT when nothing was missed, LATE up to
    ``stale_after`` missed snapshots, STALE beyond.
    """
    # One row per calendar day, numbered once; each row also carries the lake's
    # latest day. Bounded by the calendar, so it is broadcast.
    everything = Window.partitionBy()
    calendar = (roster.select(*DAY_COLUMNS).distinct()
                .withColumn("_i", F.row_number().over(Window.orderBy(*DAY_COLUMNS)))
                .withColumn("_n", F.max("_i").over(everything))
                .withColumn("_lake", F.max(snapshot_date()).over(everything)))
    calendar = F.broadcast(calendar)
    per_sheet = delivered_days(roster).join(calendar.select(*DAY_COLUMNS, "_i"), DAY_COLUMNS)
    per_sheet = per_sheet.groupBy(*SHEET_KEY).agg(F.max("_i").alias("_i"),
                                                  F.count(F.lit(1)).alias("deliveries"))
    joined = per_sheet.join(calendar, "_i")
    missed = F.col("_n") - F.col("_i")
    status = (F.when(missed <= late_after, F.lit("CURRENT"))
              .when(missed <= stale_after, F.lit("LATE")).otherwise(F.lit("STALE")))
    return joined.select(*SHEET_KEY, snapshot_date().alias("last_delivered"), "deliveries",
                         missed.cast("int").alias("snapshots_missed"),
                         F.datediff("_lake", snapshot_date()).alias("days_since"),
                         status.alias("status"))


def monthly_churn(roster: DataFrame) -> DataFrame:
    """Members joined and departed between each month's first and last snapshot."""
    rows = keyed(roster)
    bounds = rows.groupBy("year", "month").agg(F.min("day").alias("first_day"),
                                               F.max("day").alias("last_day"))
    edge = join_small(rows.select(*MEMBER_KEY, *DAY_COLUMNS), bounds, ["year", "month"])
    edge = edge.where((F.col("day") == F.col("first_day")) | (F.col("day") == F.col("last_day")))
    per_member = edge.groupBy("year", "month", "first_day", "last_day", *MEMBER_KEY).agg(
        F.max(F.col("day") == F.col("first_day")).alias("_f"),
        F.max(F.col("day") == F.col("last_day")).alias("_l"))
    counts = per_member.groupBy("year", "month", "first_day", "last_day").agg(
        F.count_if("_f").alias("start_members"), F.count_if("_l").alias("end_members"),
        F.count_if(F.col("_l") & ~F.col("_f")).alias("joined"),
        F.count_if(F.col("_f") & ~F.col("_l")).alias("departed"))
    return counts.select("year", "month", "first_day", "last_day", "start_members",
                         "end_members", "joined", "departed",
                         pct_half_up(F.col("departed"), F.col("start_members")).alias("churn_pct"))


def dated(df: DataFrame) -> DataFrame:
    """Add the snapshot ``date`` column."""
    return df.withColumn("date", snapshot_date())


def size_gate(roster: DataFrame, released: list[str] | None = None) -> DataFrame:
    """Each day's keyed row count against the last published day's, and which day is served.

    A day is HELD when it has fewer than 0.8 or more than 1.5 times the rows of the last
    PUBLISHED day before it. Held days never become a baseline, so a lasting change stays held
    until one of its days is ``released`` (``YYYY-MM-DD``). The first day is published.
    """
    counts = keyed(roster).groupBy(*DAY_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
    # One row per calendar day: these are taken in order, each depending on those before.
    days = counts.agg(F.sort_array(F.collect_list(F.struct(*DAY_COLUMNS, "row_count"))).alias("_d"))
    judged = ("array<struct<year:string,month:string,day:string,row_count:bigint,"
              "baseline_count:bigint,status:string,served_day:string>>")
    start = F.struct(F.lit(None).cast("bigint").alias("base"), F.lit(None).cast("string").alias("served"),
                     F.array().cast(judged).alias("days"))

    def judge(state, day):
        n, base = day["row_count"], state["base"]
        date = F.concat_ws("-", day["year"], day["month"], day["day"])
        passes = base.isNull() | date.isin(released or []) | ((5 * n >= 4 * base) & (2 * n <= 3 * base))
        served = F.when(passes, date).otherwise(state["served"])
        row = F.struct(*[day[c].alias(c) for c in (*DAY_COLUMNS, "row_count")],
                       base.alias("baseline_count"),
                       F.when(passes, F.lit("PUBLISHED")).otherwise(F.lit("HELD")).alias("status"),
                       served.alias("served_day"))
        return F.struct(F.when(passes, n).otherwise(base).alias("base"), served.alias("served"),
                        F.concat(state["days"], F.array(row)).alias("days"))

    return days.select(F.inline(F.aggregate("_d", start, judge, lambda state: state["days"])))


def explain_count_changes(roster: DataFrame) -> DataFrame:
    """Each day's change in keyed rows since the previous snapshot, split into its causes.

    Sheets delivered on one of the two days only, members who joined or left the others, and
    rows repeated for a member. The parts add up to ``change``.
    """
    # One row per member and day; which days follow each other is known from a row per day.
    members = roster.where(F.col("s_no").isNotNull()).groupBy(*MEMBER_KEY, *DAY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    members = materialize(members)
    days = members.select(*DAY_COLUMNS).distinct().withColumn("i", F.row_number().over(Window.orderBy(*DAY_COLUMNS)))
    days = materialize(days)
    numbered = members.join(F.broadcast(days), DAY_COLUMNS).select(*MEMBER_KEY, "i", "n")
    # A day's members count for that day (now) and for the next one (before).
    both = (numbered.withColumn("now", F.lit(1)).unionByName(numbered.select(*MEMBER_KEY, (F.col("i") + 1).alias("i"), "n", F.lit(0).alias("now")))
            .groupBy(*MEMBER_KEY, "i").agg(F.sum(F.expr("if(now = 1, n, 0)")).alias("now"), F.sum(F.expr("if(now = 0, n, 0)")).alias("before")))
    sheets = both.groupBy(*SHEET_KEY, "i").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"),
        F.count_if(F.expr("before = 0")).alias("joined"), F.count_if(F.expr("now = 0")).alias("left"))
    parts = {"change": "now - before", "sheets_missing": "if(now = 0, -before, 0)", "sheets_added": "if(before = 0, now, 0)",
             "members_joined": "if(now > 0 AND before > 0, joined, 0)", "members_left": "if(now > 0 AND before > 0, -left, 0)",
             "repeats": "if(now > 0 AND before > 0, now - before - joined + left, 0)"}
    totals = sheets.groupBy("i").agg(*[F.sum(F.expr(e)).cast("long").alias(c) for c, e in parts.items()])
    return days.where("i > 1").join(totals, "i").select(*DAY_COLUMNS, *parts)
