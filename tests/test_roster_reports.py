"""Roster reports against their reference SQL, on a regular and an odd table set."""

from __future__ import annotations

import pytest

from sheetlake.operators.snapshots import latest_day_per_sheet
from sheetlake.plans import roster as r
from tests.oracle import assert_same_rows

CASES = [
    (r.roster_listing, r.ROSTER_LISTING_SQL),
    (r.service_listing, r.SERVICE_LISTING_SQL),
    (r.added_rows, r.ADDED_ROWS_SQL),
    (r.removed_rows, r.REMOVED_ROWS_SQL),
    (r.snapshot_diff, r.SNAPSHOT_DIFF_SQL),
    (r.member_status_between_days, r.MEMBER_STATUS_BETWEEN_DAYS_SQL),
    (r.daily_headcount, r.DAILY_HEADCOUNT_SQL),
    (r.snapshot_on, r.SNAPSHOT_ON_SQL),
    (r.daily_change, r.DAILY_CHANGE_SQL),
    (r.daily_distribution, r.DAILY_DISTRIBUTION_SQL),
    (r.daily_distribution_merged, r.DAILY_DISTRIBUTION_MERGED_SQL),
    (r.daily_services, r.DAILY_SERVICES_SQL),
    (r.snapshot_presence, r.SNAPSHOT_PRESENCE_SQL),
    (r.row_count_anomalies, r.ROW_COUNT_ANOMALIES_SQL),
    (r.attribute_drift, r.ATTRIBUTE_DRIFT_SQL),
    (r.attribute_drift_cross_month, r.ATTRIBUTE_DRIFT_CROSS_MONTH_SQL),
    (r.attribute_drift_null_safe, r.ATTRIBUTE_DRIFT_NULL_SAFE_SQL),
    (r.keyword_join, r.KEYWORD_JOIN_SQL),
    (r.top_tokens, r.TOP_TOKENS_SQL),
    (r.coverage_gaps, r.COVERAGE_GAPS_SQL),
    (r.coverage_gaps_literal, r.COVERAGE_GAPS_LITERAL_SQL),
    (r.headcount_by_source, r.HEADCOUNT_BY_SOURCE_SQL),
    (r.latest_roster, r.LATEST_ROSTER_SQL),
    (r.source_delivery_gaps, r.SOURCE_DELIVERY_GAPS_SQL),
    (r.monthly_churn, r.MONTHLY_CHURN_SQL),
    (r.scan_snapshots, r.SCAN_SNAPSHOTS_SQL),
    (r.team_skill_matrix, r.TEAM_SKILL_MATRIX_SQL),
    (r.sheet_freshness, r.SHEET_FRESHNESS_SQL),
    (r.explain_count_changes, r.EXPLAIN_COUNT_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, query, sql):
    from tests.conftest import data_dir
    root = data_dir(scale)
    assert_same_rows(query(spark, root), root, sql)


def test_latest_days_are_found_without_sorting_the_rows(spark):
    rows = [("a", "s", "2026", "06", "09"), ("a", "s", "2026", "06", "10"), ("a", "s", "2025", "12", "31"), ("b", "s", "2026", "01", "01")]
    latest = latest_day_per_sheet(spark.createDataFrame(rows, "source string, sheet string, year string, month string, day string"))
    assert sorted(map(tuple, latest.collect())) == [rows[1], rows[3]]
    # The plan's last lines run first; a sorted aggregate there would hold all rows of a file.
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") > plan.rfind("SortAggregate")
