"""Tables that can be read by name, and jobs that are run again over the same lake folder."""

from __future__ import annotations

import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sheetlake.plans import ingest


@pytest.fixture(scope="module")
def uploaded(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    runs = [{tuple(r) for r in ingest.uploads_to_tables(spark, sf001, folder, "uploads_test").collect()} for _ in range(2)]
    return folder, runs


def test_uploaded_tables_can_be_read_by_name(spark, uploaded):
    _, (first, _) = uploaded
    tables = [t.name for t in spark.catalog.listTables("uploads_test")]
    assert len(tables) == len({r[0] for r in first})
    rows = sum(spark.table(f"uploads_test.`{name}`").count() for name in tables)
    assert rows == sum({r[0]: r[4] for r in first}.values())
