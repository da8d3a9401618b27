"""Ingest runs carried out late, in one go and with stops, against a plain reading of the schedule."""

from __future__ import annotations

import datetime as dt

import pytest
from sheetlake.plans import ingest
from sheetlake.sources import runs as module

DAYS = ("2026-05-18", "2026-07-03")


def _log(df):
    return {str(r.run_at): tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module")
def caught_up(spark, sf001, tmp_path_factory):
    lake = str(tmp_path_factory.mktemp("runs"))
    return lake, _log(ingest.catch_up_runs(spark, sf001, lake))


def test_going_on_after_a_stop_gives_the_same_log_and_partitions(spark, sf001, caught_up, tmp_path, monkeypatch):
    lake, whole = caught_up
    other = str(tmp_path / "stopped_runs")
    ingest.catch_up_runs(spark, sf001, other, (DAYS[0], "2026-06-10"))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        broken.setattr(module.ingest, "append_ledger", stop)  # after the partitions are stored
        ingest.catch_up_runs(spark, sf001, other)
    assert _log(ingest.catch_up_runs(spark, sf001, other)) == whole
    assert _log(ingest.catch_up_runs(spark, sf001, other)) == whole
    for name in ("team_roster", "ledger"):
        one, two = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}").collect()] for folder in (lake, other))
        assert sorted(one, key=str) == sorted(two, key=str)
    assert dt.date.fromisoformat(DAYS[1]) and len(whole) == 141
