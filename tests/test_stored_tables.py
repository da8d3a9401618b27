"""Stored files under one schema, checked publishing, rebuilt days and people who left."""

from __future__ import annotations

import datetime as dt
import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetlake.operators import analytics
from sheetlake.plans import analytics as reports
from sheetlake.plans import ingest
from sheetlake.tables import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def _parquet(**columns) -> bytes:
    out = io.BytesIO()
    pq.write_table(pa.table(columns), out)
    return out.getvalue()


@pytest.fixture
def stored(spark):
    """Two days of one table whose columns change type, a damaged file and a marker file."""
    day = "curated-parquet/costs/year=2026/month=06/day="
    return spark.createDataFrame([
        (f"{day}01/a.parquet", _parquet(n=pa.array([1, None, 3]), ok=pa.array([True, False, None]))),
        (f"{day}01/b.parquet", _parquet(extra=pa.array(["", None]), n=pa.array([0.5, 2.0]))),
        (f"{day}02/a.parquet", _parquet(ok=pa.array([7], pa.int32()))),
        (f"{day}02/b.parquet", b"not a Parquet file"),
        (f"{day}02/_SUCCESS", b""),
        (f"{day}02/Schema.JSON", b"{}"),
    ], "path string, content binary")


def _roster(spark, rows):
    """Roster rows from (name, joining date, sheet, day of June 2026)."""
    return spark.createDataFrame(
        [("1", name, None, None, doj, "a.xlsx", sheet, "2026", "06", day) for name, doj, sheet, day in rows],
        SCHEMAS["team_roster"])


def test_people_who_left_a_sheet(spark):
    """Invented names: one moves, one stays on a second sheet, one leaves."""
    born = "2020-01-01"
    roster = _roster(spark, [
        ("Ann  Lee", born, "A", "01"), ("ann lee", born, "B", "02"), ("Bo", born, "A", "01"),
        ("Bo", born, "C", "01"), ("Bo", born, "C", "03"), ("Cy", born, "A", "01"), ("Di", born, "B", "01"),
        ("Di", born, "B", "03"), ("Ed", born, "A", "03"), ("Cy", "no date", "B", "03"), (None, born, "B", "03")])
    got = {(r.name_key, r.sheet, r.outcome, r.to_sheet)
           for r in analytics.leaver_destinations(roster).collect()}
    assert got == {("ann lee", "A", "MOVED", "B"), ("ann lee", "B", "LEFT", None),
                   ("bo", "A", "STILL_LISTED", None), ("cy", "A", "LEFT", None)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_leavers_match_reference_sql(spark, scale):
    root = data_dir(scale)
    assert_same_rows(reports.leaver_destinations(spark, root), root, reports.LEAVER_DESTINATIONS_SQL)


def test_one_rebuilt_day_equals_that_day_of_the_range(spark, sf001):
    whole = ingest.rebuild_snapshots(spark, sf001)
    day = ingest.rebuild_snapshots(spark, sf001, ("2026-06-20", "2026-06-20"))
    rows = Counter(map(tuple, day.collect()))
    assert rows == Counter(map(tuple, whole.where("month = '06' and day = '20'").collect()))
    assert rows
