"""Streaming jobs over a lake root: each runs its stream until the input is consumed.

The stream's checkpoint and outputs live in a fresh run folder under the
session's shared root; the returned DataFrame is the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.plans import ingest, lake, quality, roster
from sheetlake.session import run_dir
from sheetlake.streaming import jobs

# The run date the streaming sheet ingest stores its partition under.
RUN_DATE = "2026-06-22"


def stream_daily_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Daily headcount, distinct domains and rows with skills, kept current from a stream."""
    return jobs.daily_headcount(spark, root, run_dir(spark, "stream_daily_headcount"))


def stream_daily_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-day manifest quality totals, kept current from a stream."""
    return jobs.daily_quality(spark, root, run_dir(spark, "stream_daily_quality"))


def stream_row_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Row-count anomalies per day, revised as late roster rows arrive."""
    return jobs.row_count_anomalies(spark, root, run_dir(spark, "stream_row_count_anomalies"))


def stream_late_runs(spark: SparkSession, root: str) -> DataFrame:
    """Manifest runs processed more than a day after their partition day."""
    return jobs.late_runs(spark, root, run_dir(spark, "stream_late_runs"))


def stream_object_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Discovered table partitions, registered once each, from a stream of listings."""
    return jobs.object_discovery(spark, root, run_dir(spark, "stream_object_discovery"))


def stream_member_changes(spark: SparkSession, root: str) -> DataFrame:
    """Onboarding and offboarding events per sheet from a stream of roster rows."""
    return jobs.member_changes(spark, root, run_dir(spark, "stream_member_changes"))


def stream_incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Each new or changed uploaded file taken exactly once from a stream of files."""
    return jobs.incremental_ingest(spark, root, run_dir(spark, "stream_incremental_ingest"))


def stream_snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The run date's roster partition built continuously from streamed sheet rows."""
    return jobs.snapshot_ingest(spark, root, run_dir(spark, "stream_snapshot_ingest"), RUN_DATE)


# Once the whole input has arrived, each stream's result equals its batch counterpart.
STREAM_DAILY_HEADCOUNT_SQL = roster.DAILY_HEADCOUNT_SQL
STREAM_DAILY_QUALITY_SQL = quality.DAILY_QUALITY_SQL
STREAM_ROW_COUNT_ANOMALIES_SQL = roster.ROW_COUNT_ANOMALIES_SQL
STREAM_OBJECT_DISCOVERY_SQL = lake.DISCOVER_TABLES_SQL
STREAM_INCREMENTAL_INGEST_SQL = ingest.INCREMENTAL_INGEST_SQL
STREAM_SNAPSHOT_INGEST_SQL = ingest.DAILY_SNAPSHOT_INGEST_SQL

STREAM_LATE_RUNS_SQL = """
WITH t AS (SELECT *, try_strptime(year || '-' || month || '-' || day, '%Y-%m-%d') AS ps
           FROM ingest_manifest)
SELECT source, sheet, year, month, day, processed_at,
       CAST(floor((epoch(processed_at) - epoch(ps)) / 3600) AS BIGINT) AS hours_late
FROM t WHERE ps IS NOT NULL AND epoch(processed_at) - epoch(ps) > 86400
"""

STREAM_MEMBER_CHANGES_SQL = """
WITH days AS (SELECT DISTINCT source, sheet, year, month, day FROM team_roster),
k AS (SELECT *, row_number() OVER (PARTITION BY source, sheet ORDER BY year, month, day) AS k
      FROM days),
m AS (SELECT DISTINCT r.source, r.sheet, r.s_no, k.k FROM team_roster r
      JOIN k ON r.source = k.source AND r.sheet = k.sheet AND r.year = k.year
       AND r.month = k.month AND r.day = k.day WHERE r.s_no IS NOT NULL),
ev AS (SELECT source, sheet, s_no, k, 'ONBOARDED' AS event FROM m a
       WHERE k > 1 AND NOT EXISTS (SELECT 1 FROM m b WHERE b.source = a.source
             AND b.sheet = a.sheet AND b.s_no = a.s_no AND b.k = a.k - 1)
       UNION ALL
       SELECT source, sheet, s_no, k + 1, 'OFFBOARDED' FROM m a
       WHERE NOT EXISTS (SELECT 1 FROM m b WHERE b.source = a.source AND b.sheet = a.sheet
             AND b.s_no = a.s_no AND b.k = a.k + 1))
SELECT ev.source, ev.sheet, ev.s_no, ev.event, k.year, k.month, k.day
FROM ev JOIN k ON ev.source = k.source AND ev.sheet = k.sheet AND ev.k = k.k
"""
