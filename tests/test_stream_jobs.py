"""Streaming jobs: once the input is consumed, results equal the batch SQL results."""

from __future__ import annotations

import pytest

from sheetlake.plans import ingest, streams
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (streams.stream_daily_headcount, streams.STREAM_DAILY_HEADCOUNT_SQL),
    (streams.stream_daily_quality, streams.STREAM_DAILY_QUALITY_SQL),
    (streams.stream_row_count_anomalies, streams.STREAM_ROW_COUNT_ANOMALIES_SQL),
    (streams.stream_late_runs, streams.STREAM_LATE_RUNS_SQL),
    (streams.stream_object_discovery, streams.STREAM_OBJECT_DISCOVERY_SQL),
    (streams.stream_member_changes, streams.STREAM_MEMBER_CHANGES_SQL),
    (streams.stream_incremental_ingest, streams.STREAM_INCREMENTAL_INGEST_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_matches_batch_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_snapshot_ingest_equals_batch_ingest(spark, scale):
    root = data_dir(scale)
    streamed = streams.stream_snapshot_ingest(spark, root)
    batch = ingest.daily_snapshot_ingest(spark, root)
    assert sorted(streamed.collect()) == sorted(batch.collect())
