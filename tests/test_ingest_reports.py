"""Ingest jobs against their reference SQL and their stated laws."""

from __future__ import annotations

import pytest

from sheetlake.plans import ingest as i
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (i.drop_title_rows, i.DROP_TITLE_ROWS_SQL),
    (i.drop_short_sheets, i.DROP_SHORT_SHEETS_SQL),
    (i.route_sheets, i.ROUTE_SHEETS_SQL),
    (i.normalize_columns, i.NORMALIZE_COLUMNS_SQL),
    (i.promote_headers, i.PROMOTE_HEADERS_SQL),
    (i.write_sheet_csv, i.WRITE_SHEET_CSV_SQL),
    (i.mirror_paths, i.MIRROR_PATHS_SQL),
    (i.incremental_ingest, i.INCREMENTAL_INGEST_SQL),
    (i.daily_snapshot_ingest, i.DAILY_SNAPSHOT_INGEST_SQL),
    (i.upload_outcomes, i.UPLOAD_OUTCOMES_SQL),
    (i.publish_checked_snapshots, i.PUBLISH_CHECKED_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), root, sql)
