"""The command line resolves queries by module path and writes results."""

from __future__ import annotations

import os
import uuid

import pytest

from sheetlake.__main__ import available, main, resolve
from sheetlake.plans import roster


def test_every_plan_function_is_listed():
    names = available()
    assert "roster.snapshot_diff" in names and "streams.stream_late_runs" in names
    assert all("._" not in n for n in names)


def test_resolve_rejects_unknown_names():
    assert resolve("roster.snapshot_diff") is roster.snapshot_diff
    for bad in ("roster._roster", "nope.query", "roster.missing", "roster"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_run_writes_parquet(spark, sf001):
    out = os.path.join(spark.conf.get("sheetlake.lake.dir"), f"cli-{uuid.uuid4().hex[:6]}")
    assert main(["roster.daily_headcount", "--root", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.collect())) == sorted(
        map(tuple, roster.daily_headcount(spark, sf001).collect()))
