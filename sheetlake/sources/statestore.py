"""A stored member-state table merged day by day, with a progress log for restarts.

Each merge writes a new version folder (members and sheets) and then appends one
row to ``_progress`` naming the last merged day and the version. A run reads the
latest logged version, merges only days after its watermark, and so resumes
after a stop; days already merged are never merged again. Writing each version
and reading it back also cuts the lineage between merges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sheetlake.functions.dates import on_day
from sheetlake.operators.history import VERSION_COLUMNS, merge_history, merge_state, with_active

PROGRESS_SCHEMA = "last_day string, version string"


def _latest(spark, state_dir: str):
    try:
        log = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{state_dir}/_progress")
        row = log.agg(F.max(F.struct("last_day", "version")).alias("v")).first()
    except AnalysisException:
        return None
    return None if row is None or row["v"] is None else row["v"]


def _pending_days(roster: DataFrame, watermark: str) -> list[str]:
    day_text = F.concat_ws("-", "year", "month", "day")
    # One row per calendar day: the pending-day list is bounded by the calendar.
    return [r["d"] for r in roster.select(day_text.alias("d")).distinct()
            .where(F.col("d") > watermark).orderBy("d").collect()]


def _merge_days(roster: DataFrame, state_dir: str, days_per_merge: int, merge, tables,
                backfill: bool = True):
    """Run ``merge`` over pending days in chunks, committing each chunk before the next.

    With ``backfill``, a first run (nothing stored yet) merges every pending day in
    one chunk, as an initial load would; later runs merge ``days_per_merge`` days
    at a time. Either way the result is the same, since merging is associative
    over consecutive chunks of days.
    """
    spark = roster.sparkSession
    latest = _latest(spark, state_dir)
    current = None
    watermark = ""
    if latest is not None:
        watermark = latest["last_day"]
        current = tuple(spark.read.parquet(f"{latest['version']}/{t}") for t in tables)
    pending = _pending_days(roster, watermark)
    step = max(len(pending), 1) if backfill and latest is None else days_per_merge
    for start in range(0, len(pending), step):
        chunk = pending[start:start + step]
        batch = roster.where(reduce(lambda a, b: a | b, [on_day(d) for d in chunk]))
        current = merge(*(current or (None,) * len(tables)), batch)
        version = f"{state_dir}/v-{chunk[-1]}"
        for name, df in zip(tables, current):
            df.write.mode("overwrite").parquet(f"{version}/{name}")
        progress = spark.range(1).select(F.lit(chunk[-1]).alias("last_day"),
                                         F.lit(version).alias("version"))
        progress.write.mode("append").parquet(f"{state_dir}/_progress")
        current = tuple(spark.read.parquet(f"{version}/{t}") for t in tables)
    if current is None:
        raise ValueError("no snapshot days to merge")
    return current


def merge_history_days(roster: DataFrame, history_dir: str, days_per_merge: int = 31,
                       backfill: bool = True) -> DataFrame:
    """Build the type-2 member history day by day into a stored, resumable table.

    Versions are appended or closed as days are merged in date order; merged
    days are skipped on a rerun, so rerunning leaves the history unchanged.
    """
    (history,) = _merge_days(roster, history_dir, days_per_merge, merge_history, ("versions",),
                             backfill)
    return history.select(*VERSION_COLUMNS)


def merge_snapshot_days(roster: DataFrame, state_dir: str, days_per_merge: int = 31,
                        backfill: bool = True) -> DataFrame:
    """Merge every snapshot day after the stored watermark into the member state.

    Days are merged in date order, ``days_per_merge`` at a time; each merge is
    committed (version written, then logged) before the next starts. Returns the
    current state with ``active`` flags.
    """
    state, sheets = _merge_days(roster, state_dir, days_per_merge, merge_state,
                                ("members", "sheets"), backfill)
    return with_active(state, sheets)
