"""Stored outputs and their laws: day replacement, export round trip, ledger, resumable state."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sheetlake.operators import history as history_ops
from sheetlake.operators import matching, quality, snapshots
from sheetlake.plans import history, ingest
from sheetlake.sources.statestore import merge_history_days, merge_snapshot_days
from sheetlake.tables import ROSTER_COLUMNS, read_table
from tests.oracle import assert_same_rows


def _lake(spark, name):
    return os.path.join(spark.conf.get("sheetlake.lake.dir"), f"{name}-{uuid.uuid4().hex[:6]}")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_export_result_equals_daily_headcount(spark, sf01):
    from sheetlake.plans import roster
    assert_same_rows(ingest.export_result(spark, sf01), sf01, roster.DAILY_HEADCOUNT_SQL)


def test_incremental_ingest_takes_each_file_once(spark, sf01, tmp_path):
    lake, tables = str(tmp_path / "lake"), str(tmp_path / "tables")
    for name in ("workbook_files", "csv_files"):
        read_table(spark, sf01, name).write.parquet(f"{tables}/{name}.parquet")
    read_table(spark, sf01, "file_ledger").limit(0).write.parquet(f"{tables}/file_ledger.parquet")
    first = {r.path for r in ingest.incremental_ingest(spark, tables, lake).collect()}
    entered = [r.path for r in spark.read.parquet(f"{lake}/file_ledger").collect()]
    again = {r.path for r in ingest.incremental_ingest(spark, tables, lake).collect()}
    assert len(entered) == len(set(entered)) and {path.rsplit(".")[-1].lower() for path in entered} >= {"csv", "xlsx"}
    assert again == first - set(entered)
    assert sorted(r.path for r in spark.read.parquet(f"{lake}/file_ledger").collect()) == sorted(entered)
    # What is left can't be read.
    failed = {r.path for r in ingest.ingest_report(spark, tables).where("status = 'FAILED'").collect()}
    unreadable = {r.path for r in spark.read.schema("path string").option("recursiveFileLookup", "true").json(f"{lake}/unreadable").collect()}
    assert again <= failed | unreadable


def test_daily_snapshot_ingest_rerun_stores_the_same_rows(spark, sf01):
    first = _rows(ingest.daily_snapshot_ingest(spark, sf01))
    second = _rows(ingest.daily_snapshot_ingest(spark, sf01))
    assert first == second and first
    assert len(set(first)) == len(first)
    assert {(r[7], r[8], r[9]) for r in first} == {("2026", "06", "22")}


def test_member_state_resumes_and_skips_merged_days(spark, sf01):
    roster = read_table(spark, sf01, "team_roster")
    state_dir = _lake(spark, "state")
    early = roster.where(F.col("month") == "05")
    merge_snapshot_days(early, state_dir, days_per_merge=3, backfill=False).count()
    resumed = merge_snapshot_days(roster, state_dir, days_per_merge=5)
    assert_same_rows(resumed, sf01, history.MEMBER_CURRENT_STATE_SQL)
    rerun = merge_snapshot_days(roster, state_dir, days_per_merge=5)
    assert _rows(rerun) == _rows(resumed)


def test_history_merged_in_chunks_equals_one_pass(spark, odd):
    roster = read_table(spark, odd, "team_roster")
    history_dir = _lake(spark, "history")
    merge_history_days(roster.where(F.col("month") == "05"), history_dir, days_per_merge=2,
                       backfill=False).count()
    merged = merge_history_days(roster, history_dir, days_per_merge=3)
    assert_same_rows(merged, odd, history.MEMBER_HISTORY_SCD2_SQL)
    one_pass = history_ops.member_history_scd2(roster)
    assert _rows(merged) == _rows(one_pass)
    assert _rows(merge_history_days(roster, history_dir, days_per_merge=3)) == _rows(merged)


def test_keyword_join_salted_path_matches_broadcast(spark, sf01):
    roster = read_table(spark, sf01, "team_roster")
    services = read_table(spark, sf01, "service_catalog")
    broadcast = matching.keyword_join(roster, services)
    salted = matching.keyword_join(roster, services, max_broadcast_rows=0)
    assert _rows(salted) == _rows(broadcast)


def test_validate_rows_reasons_order_and_identical_invalid_rows(spark):
    # Rows made up for the test.
    rows = [(None, None), (" 12 ", "Ann"), ("1.0", ""), ("7", "Bo"), (None, None)]
    df = spark.createDataFrame([(s, n, None, None, None, "s", "Sheet1", "2026", "06", "22")
                                for s, n in rows], ", ".join(f"{c} string" for c in ROSTER_COLUMNS))
    got = [(r.s_no, r.valid, r.reasons) for r in quality.validate_rows(df).collect()]
    assert got == [(None, False, ["S_NO_MISSING", "NAMES_MISSING"]), (" 12 ", True, []),
                   ("1.0", False, ["S_NO_NOT_INTEGER", "NAMES_MISSING"]), ("7", True, []),
                   (None, False, ["S_NO_MISSING", "NAMES_MISSING"])]
    manifest = quality.build_manifest(df).collect()[0]
    assert (manifest.total_rows, manifest.valid_rows, manifest.rejected_rows,
            manifest.duplicates_removed) == (5, 2, 3, 0)


def test_listing_and_diff_options(spark, sf01):
    roster = read_table(spark, sf01, "team_roster")
    latest = snapshots.roster_listing(roster, "2026", "06", latest_only=True)
    days = {(r.source, r.sheet): r.day for r in latest.select("source", "sheet", "day")
            .distinct().collect()}
    june = roster.where((F.col("year") == "2026") & (F.col("month") == "06"))
    expected = {(r.source, r.sheet): r.day for r in june.groupBy("source", "sheet")
                .agg(F.max("day").alias("day")).collect()}
    assert all(days[k] == expected[k] for k in days)
    ordered = snapshots.roster_listing(roster, "2026", "06", ordered=True).collect()
    numbers = [float(r.serial_no) for r in ordered
               if r.serial_no is not None and r.serial_no.strip().replace(".", "", 1).isdigit()]
    assert numbers == sorted(numbers)
    full = snapshots.snapshot_diff(roster, "2026-06-22", "2026-06-24", include_unchanged=True)
    counts = {r.status: r["count"] for r in full.groupBy("status").count().collect()}
    plain = snapshots.snapshot_diff(roster, "2026-06-22", "2026-06-24").count()
    assert counts["ONBOARDED"] + counts["OFFBOARDED"] == plain
    after_keyed = snapshots.keyed(snapshots.day_rows(roster, "2026-06-24")).count()
    assert counts["ONBOARDED"] + counts["NO CHANGE"] == after_keyed


def _team_workbook(rows):
    # A roster workbook made up for the test: header row, then one row per member.
    from tests.test_files_and_workbooks import _xlsx
    cells = [["S.No", "Names", "Skill Set", "Domain", "DOJ"], *rows]
    body = "".join(
        f'<row r="{i + 1}">' + "".join(
            f'<c r="{chr(65 + j)}{i + 1}" t="inlineStr"><is><t>{v}</t></is></c>'
            for j, v in enumerate(row)) + "</row>"
        for i, row in enumerate(cells))
    return bytearray(_xlsx([("Team", body)], []))


def _uploads(spark, *books):
    schema = "path string, modification_time timestamp, length bigint, content binary"
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in books], schema)
