"""Quality reports against their reference SQL, plus the manifest's counting law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetlake.operators import quality
from sheetlake.plans import quality as q
from sheetlake.tables import ROSTER_COLUMNS
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (q.validate_rows, q.VALIDATE_ROWS_SQL),
    (q.deduplicate_rows, q.DEDUPLICATE_ROWS_SQL),
    (q.build_manifest, q.BUILD_MANIFEST_SQL),
    (q.mask_pii, q.MASK_PII_SQL),
    (q.daily_quality, q.DAILY_QUALITY_SQL),
    (q.manifest_view, q.MANIFEST_VIEW_SQL),
    (q.manifest_reconciliation, q.MANIFEST_RECONCILIATION_SQL),
    (q.key_conflicts, q.KEY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c.__name__ for c, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), root, sql)


def test_manifest_counts_add_up(spark, sf001):
    manifest = q.build_manifest(spark, sf001)
    bad = manifest.where(F.col("total_rows") != F.col("valid_rows") + F.col("rejected_rows")
                         + F.col("duplicates_removed"))
    assert bad.count() == 0


def test_manifest_view_is_registered(spark, sf001):
    q.manifest_view(spark, sf001)
    assert spark.table("schema_change_detection").count() > 0


def test_rows_are_dealt_out_before_repeats_are_removed(spark, sf001):
    # The plan's last lines run first: a task must not collect all distinct rows of the file it reads.
    plan = q.deduplicate_rows(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" in plan and plan.rindex("HashAggregate") < plan.rindex("Exchange")


def test_serials_are_compared_in_more_parts_the_more_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10, raising=False)
    day = ("file", "sheet", "2026", "06", "22")
    rows = [(str(i), f"name {i}", "sql", None, None, *day) for i in range(40)]
    rows += [("7", "name 7", "sql", None, None, *day), ("7", None, "sql", None, None, *day),
             ("8", "other", "sql", None, None, *day), (None, "name", "sql", None, None, *day)]
    found = quality.key_conflicts(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ROSTER_COLUMNS)))
    assert found.rdd.getNumPartitions() == 5
    assert sorted(tuple(r)[2:3] + tuple(r)[6:] for r in found.collect()) == [("7", 3, 2, 1), ("8", 2, 2, 2)]
