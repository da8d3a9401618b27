"""Member history from daily full snapshots: spells, versions, current state, changes.

A member is one ``(source, sheet, s_no)`` with ``s_no`` not NULL. A sheet's
delivered days are the days on which it has any row; a member's state on a day
is the least ``(names, skill_set, domain, doj)`` among its rows that day (NULL
first, text by code point). All windows here are partitioned by member or by
sheet over *days*, never over raw rows, so their size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.functions.dates import snapshot_date
from sheetlake.functions.text import skill_tokens, trim_ws
from sheetlake.operators.joins import join_small, materialize
from sheetlake.operators.snapshots import keyed
from sheetlake.tables import DAY_COLUMNS, MEMBER_KEY, SHEET_KEY

STATE_FIELDS = ["names", "skill_set", "domain", "doj"]


def sheet_days(roster: DataFrame) -> DataFrame:
    """Each sheet's delivered days, numbered ``_k`` = 1.. in date order, with their date."""
    days = roster.select(*SHEET_KEY, *DAY_COLUMNS).distinct()
    order = Window.partitionBy(*SHEET_KEY).orderBy(*DAY_COLUMNS)
    return days.select(*SHEET_KEY, *DAY_COLUMNS, snapshot_date().alias("date"),
                       F.row_number().over(order).alias("_k"))


def stored_sheet_days(roster: DataFrame) -> DataFrame:
    """:func:`sheet_days`, computed once and stored (one row per sheet and day)."""
    return materialize(sheet_days(roster))


def member_states(roster: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """One row per member and present day: the day's state and the sheet's day number."""
    days = days if days is not None else stored_sheet_days(roster)
    states = keyed(roster).groupBy(*MEMBER_KEY, *DAY_COLUMNS).agg(
        F.min(F.struct(*STATE_FIELDS)).alias("state"))
    return join_small(states, days, SHEET_KEY + DAY_COLUMNS, stored=True)


def membership_spells(roster: DataFrame) -> DataFrame:
    """Maximal runs of a sheet's delivered days on which a member is present."""
    states = member_states(roster)
    order = Window.partitionBy(*MEMBER_KEY).orderBy("_k")
    runs = states.withColumn("_run", F.col("_k") - F.row_number().over(order))
    return runs.groupBy(*MEMBER_KEY, "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days")).drop("_run")


def member_history_scd2(roster: DataFrame) -> DataFrame:
    """Type-2 versions: runs of consecutive delivered days with one state.

    ``valid_to`` is the sheet's first delivered day after the run (NULL while
    current). Absence on a delivered day closes a version; days the sheet did not
    deliver neither close nor extend it.
    """
    days = stored_sheet_days(roster)
    states = member_states(roster, days)
    order = Window.partitionBy(*MEMBER_KEY).orderBy("_k")
    prev_k, prev_state = F.lag("_k").over(order), F.lag("state").over(order)
    starts = (prev_k.isNull() | (prev_k != F.col("_k") - 1)
              | ~F.col("state").eqNullSafe(prev_state))
    marked = states.withColumn("_start", starts.cast("int"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_run", F.sum("_start").over(running))
    versions = marked.groupBy(*MEMBER_KEY, "_run").agg(
        F.min("state").alias("state"), F.min("date").alias("valid_from"),
        F.max("_k").alias("_last"))
    after = days.select(*SHEET_KEY, (F.col("_k") - 1).alias("_last"),
                        F.col("date").alias("valid_to"))
    closed = join_small(versions, after, SHEET_KEY + ["_last"], "left", stored=True)
    return closed.select(*MEMBER_KEY, *[F.col(f"state.{f}").alias(f) for f in STATE_FIELDS],
                         "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


VERSION_COLUMNS = [*MEMBER_KEY, *STATE_FIELDS, "valid_from", "valid_to", "is_current"]


def merge_history(history: DataFrame | None, batch: DataFrame) -> tuple[DataFrame]:
    """Append or close type-2 versions for a batch of later snapshot days.

    ``history`` holds the versions so far plus ``last_seen`` (the last present day
    of open versions, which is its sheet's last delivered day). Each open version re-enters as a row on its sheet's last delivered day (number 0)
    ahead of the batch's delivered days (numbers 1..n), and the same run logic
    as :func:`member_history_scd2` splits them into versions: a version stays
    open when it reaches the sheet's last batch day, and closes on the first
    delivered day after it. Closed versions are never touched again. Returns the
    new history as a one-element tuple.
    """
    days = materialize(sheet_days(batch))
    states = member_states(batch, days).select(
        *MEMBER_KEY, "state", "_k", "date", F.col("date").alias("_from"))
    if history is not None:
        open_rows = history.where(F.col("is_current")).select(
            *MEMBER_KEY, F.struct(*STATE_FIELDS).alias("state"), F.lit(0).alias("_k"),
            F.col("last_seen").alias("date"), F.col("valid_from").alias("_from"))
        states = states.unionByName(open_rows)
    order = Window.partitionBy(*MEMBER_KEY).orderBy("_k")
    prev_k, prev_state = F.lag("_k").over(order), F.lag("state").over(order)
    starts = (prev_k.isNull() | (prev_k != F.col("_k") - 1)
              | ~F.col("state").eqNullSafe(prev_state))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = states.withColumn("_run", F.sum(starts.cast("int")).over(running))
    versions = marked.groupBy(*MEMBER_KEY, "_run").agg(
        F.min("state").alias("state"), F.min("_from").alias("valid_from"),
        F.max("_k").alias("_last"), F.max("date").alias("last_seen"))
    after = days.select(*SHEET_KEY, (F.col("_k") - 1).alias("_last"),
                        F.col("date").alias("valid_to"))
    closed = join_small(versions, after, SHEET_KEY + ["_last"], "left", stored=True)
    fresh = closed.select(*MEMBER_KEY, *[F.col(f"state.{f}").alias(f) for f in STATE_FIELDS],
                          "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                          F.when(F.col("valid_to").isNull(), F.col("last_seen")).alias("last_seen"))
    if history is None:
        return (fresh,)
    return (history.where(~F.col("is_current")).unionByName(fresh),)


def _struct_date(day):
    """The date of a ``(year, month, day)`` struct column."""
    return F.try_to_date(F.concat_ws("-", day.year, day.month, day.day), "yyyy-M-d")


def current_state(roster: DataFrame) -> DataFrame:
    """One row per member ever seen: the state of its last present day, first and last
    seen, and ``active`` when last seen on its sheet's last delivered day."""
    states = keyed(roster).groupBy(*MEMBER_KEY, *DAY_COLUMNS).agg(
        F.min(F.struct(*STATE_FIELDS)).alias("state"))
    per_member = states.groupBy(*MEMBER_KEY).agg(
        F.max(F.struct(*DAY_COLUMNS, "state")).alias("_last"),
        F.min(F.struct(*DAY_COLUMNS)).alias("_first"))
    last_delivered = roster.groupBy(*SHEET_KEY).agg(
        F.max(F.struct(*DAY_COLUMNS)).alias("_sheet_last"))
    joined = join_small(per_member, last_delivered, SHEET_KEY)
    return joined.select(
        *MEMBER_KEY, *[F.col(f"_last.state.{f}").alias(f) for f in STATE_FIELDS],
        _struct_date(F.col("_first")).alias("first_seen"),
        _struct_date(F.col("_last")).alias("last_seen"),
        (F.struct(F.col("_last.year"), F.col("_last.month"), F.col("_last.day"))
         == F.col("_sheet_last")).alias("active"))


def merge_state(state: DataFrame | None, sheets: DataFrame | None,
                batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge later snapshot days into a stored member state.

    ``state`` has the columns of :func:`current_state` without ``active``;
    ``sheets`` holds each sheet's last delivered date. New members are inserted,
    members present in the batch take their latest state and ``last_seen``, and
    absent members keep theirs, so they read as inactive once their sheet
    delivers a later day. Returns the new ``(state, sheets)``.
    """
    fresh = current_state(batch).drop("active")
    batch_sheets = batch.groupBy(*SHEET_KEY).agg(
        F.max(snapshot_date()).alias("last_delivered"))
    if state is None:
        return fresh, batch_sheets
    old = state.select(*MEMBER_KEY, F.struct(*STATE_FIELDS, "first_seen", "last_seen").alias("_o"))
    new = fresh.select(*MEMBER_KEY, F.struct(*STATE_FIELDS, "first_seen", "last_seen").alias("_n"))
    both = old.join(new, MEMBER_KEY, "full")
    pick = F.when(F.col("_n").isNotNull(), F.col("_n")).otherwise(F.col("_o"))
    merged = both.select(*MEMBER_KEY, *[pick[f].alias(f) for f in STATE_FIELDS],
                         F.coalesce(F.col("_o.first_seen"), F.col("_n.first_seen"))
                         .alias("first_seen"),
                         pick["last_seen"].alias("last_seen"))
    sheet_union = sheets.unionByName(batch_sheets).groupBy(*SHEET_KEY).agg(
        F.max("last_delivered").alias("last_delivered"))
    return merged, sheet_union


def with_active(state: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add ``active``: last seen on the sheet's last delivered day."""
    joined = state.join(sheets, SHEET_KEY, "left")
    return joined.select(*MEMBER_KEY, *STATE_FIELDS, "first_seen", "last_seen",
                         (F.col("last_seen") == F.col("last_delivered")).alias("active"))


def skill_changes(roster: DataFrame) -> DataFrame:
    """Members whose skills differ from their previous present day, with tokens added and removed."""
    states = keyed(roster).groupBy(*MEMBER_KEY, *DAY_COLUMNS).agg(
        F.min(F.struct(*STATE_FIELDS)).alias("state"))
    states = states.select(*MEMBER_KEY, snapshot_date().alias("change_date"),
                           F.col("state.skill_set").alias("new_skill_set"))
    order = Window.partitionBy(*MEMBER_KEY).orderBy("change_date")
    with_prev = states.select("*", F.lag("change_date").over(order).alias("_prev_day"),
                              F.lag("new_skill_set").over(order).alias("old_skill_set"))
    changed = with_prev.where(F.col("_prev_day").isNotNull()
                              & ~F.col("new_skill_set").eqNullSafe(F.col("old_skill_set")))
    empty = F.array().cast("array<string>")
    new_tokens = F.coalesce(skill_tokens(F.col("new_skill_set")), empty)
    old_tokens = F.coalesce(skill_tokens(F.col("old_skill_set")), empty)
    return changed.select(*MEMBER_KEY, "change_date", "old_skill_set", "new_skill_set",
                          F.array_sort(F.array_except(new_tokens, old_tokens)).alias("added"),
                          F.array_sort(F.array_except(old_tokens, new_tokens)).alias("removed"))


# Joining-date formats accepted, each a whole-value pattern and its date format.
JOIN_DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),
]


def parse_join_date(col):
    """Calendar date of a free-text joining date, NULL when no format fits or no such day."""
    text = trim_ws(col)
    parsed = F.lit(None).cast("date")
    for pattern, fmt in reversed(JOIN_DATE_FORMATS):
        value = F.to_date(F.try_to_timestamp(text, F.lit(fmt))) if "HH" in fmt else \
            F.try_to_date(text, fmt)
        parsed = F.when(text.rlike(pattern), value).otherwise(parsed)
    return parsed


def parse_join_dates(roster: DataFrame) -> DataFrame:
    """Each distinct non-NULL ``doj`` text with its parsed date."""
    dojs = roster.where(F.col("doj").isNotNull()).select("doj").distinct()
    return dojs.select("doj", parse_join_date(F.col("doj")).alias("join_date"))


def service_changes(services: DataFrame) -> DataFrame:
    """Services ADDED or REMOVED between consecutive catalog upload days.

    Upload days are numbered once; each day's distinct services are compared
    with the previous day's by shifting the previous day's rows forward one
    number, so a single grouping settles every pair of days.
    """
    days = services.select(*DAY_COLUMNS).distinct()
    # One row per upload day: bounded by the calendar.
    days = F.broadcast(days.withColumn("_i", F.row_number().over(Window.orderBy(*DAY_COLUMNS))))
    rows = services.select(*DAY_COLUMNS, "category", "service_name").distinct().join(days,
                                                                                      DAY_COLUMNS)
    now = rows.select("_i", "category", "service_name", F.lit(1).alias("_now"),
                      F.lit(0).alias("_before"))
    before = rows.select((F.col("_i") + 1).alias("_i"), "category", "service_name",
                         F.lit(0).alias("_now"), F.lit(1).alias("_before"))
    both = now.unionByName(before).groupBy("_i", "category", "service_name").agg(
        F.max("_now").alias("_now"), F.max("_before").alias("_before"))
    # Joining the day numbers drops rows shifted past the last upload day.
    both = both.where((F.col("_i") > 1) & (F.col("_now") != F.col("_before")))
    return both.join(days, "_i").select(
        *DAY_COLUMNS, "category", "service_name",
        F.when(F.col("_now") == 1, F.lit("ADDED")).otherwise(F.lit("REMOVED")).alias("change"))


def skills_lost_with_leavers(roster: DataFrame) -> DataFrame:
    """Skills that nobody on a sheet holds any more since a holder left, and when it had them again.

    ``leavers`` counts those who held the skill on the sheet's previous delivered day and have no
    row on ``lost_on``. A skill that all its holders dropped while they stayed is not listed.
    """
    dated = roster.select(*MEMBER_KEY, "skill_set", snapshot_date().alias("date"))
    # A sheet's delivered days in order: a few rows for each sheet.
    days = dated.select(*SHEET_KEY, "date").distinct().withColumn(
        "next", F.lead("date").over(Window.partitionBy(*SHEET_KEY).orderBy("date")))
    present = dated.where(F.col("s_no").isNotNull())
    key = [*SHEET_KEY, "token"]
    known = present.select(*SHEET_KEY, "date", F.explode(skill_tokens(F.col("skill_set"))).alias("token")).distinct()
    following = known.withColumn("again", F.lead("date").over(Window.partitionBy(*key).orderBy("date")))
    lost = following.join(days, [*SHEET_KEY, "date"]).where("next IS NOT NULL AND (again IS NULL OR again > next)")
    # Members meet what their sheet lost after that day, so who held all the other skills is never written down.
    lost = lost.groupBy(*SHEET_KEY, "date", F.col("next").alias("lost_on")).agg(
        F.map_from_entries(F.collect_list(F.struct("token", "again"))).alias("lost"))
    held = F.array_intersect(skill_tokens(F.col("skill_set")), F.map_keys("lost"))
    holders = (present.join(lost, [*SHEET_KEY, "date"]).select(*MEMBER_KEY, "lost_on", "lost", F.explode(held).alias("token"))
               .select(*MEMBER_KEY, "lost_on", "token", F.col("lost")[F.col("token")].alias("again")).distinct())
    there = present.select(*MEMBER_KEY, F.col("date").alias("lost_on"))
    return (holders.join(there, [*MEMBER_KEY, "lost_on"], "left_anti").groupBy(*key, "lost_on")
            .agg(F.count(F.lit(1)).alias("leavers"), F.first("again").alias("regained_on")))
