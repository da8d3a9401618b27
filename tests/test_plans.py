"""Physical plans of the query library: pruned scans, no Cartesian products, no Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from sheetlake.plans import quality, roster


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


LIBRARY = [
    roster.roster_listing, roster.service_listing, roster.added_rows, roster.removed_rows,
    roster.snapshot_diff, roster.daily_headcount, roster.snapshot_on, roster.daily_change,
    roster.daily_distribution, roster.daily_services, quality.manifest_view,
    quality.daily_quality, roster.snapshot_presence, roster.row_count_anomalies,
    roster.attribute_drift, roster.keyword_join, roster.top_tokens,
]


@pytest.mark.parametrize("query", LIBRARY, ids=[q.__name__ for q in LIBRARY])
def test_no_cartesian_product_or_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in plan


@pytest.mark.parametrize("query,pushed", [
    (roster.snapshot_on, "EqualTo(day,23)"),
    (roster.added_rows, "EqualTo(day,24)"),
    (roster.removed_rows, "EqualTo(day,22)"),
    (roster.roster_listing, "EqualTo(month,06)"),
    (roster.keyword_join, "EqualTo(month,06)"),
])
def test_day_filters_reach_the_scan(spark, sf001, query, pushed):
    plan = _plan(query(spark, sf001))
    assert "PushedFilters" in plan and pushed in plan


def test_listing_reads_only_needed_columns(spark, sf001):
    plan = _plan(roster.daily_services(spark, sf001))
    assert "ReadSchema: struct<category:string,year:string,month:string,day:string>" in plan


def test_keyword_join_broadcasts_the_catalog(spark, sf001):
    plan = _plan(roster.keyword_join(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
