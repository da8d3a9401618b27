"""Member history reports against their reference SQL, and resumable merging."""

from __future__ import annotations

import pytest

from sheetlake.operators import history
from sheetlake.plans import history as h
from sheetlake.tables import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (h.membership_spells, h.MEMBERSHIP_SPELLS_SQL),
    (h.member_history_scd2, h.MEMBER_HISTORY_SCD2_SQL),
    (h.member_current_state, h.MEMBER_CURRENT_STATE_SQL),
    (h.skill_changes, h.SKILL_CHANGES_SQL),
    (h.skills_lost_with_leavers, h.SKILLS_LOST_WITH_LEAVERS_SQL),
    (h.parse_join_dates, h.PARSE_JOIN_DATES_SQL),
    (h.service_changes, h.SERVICE_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale, query, sql):
    root = data_dir(scale)
    assert_same_rows(query(spark, root), root, sql)


def test_lost_skills_store_nothing_on_the_way(spark, monkeypatch):
    # Who holds which skill on which day is many times the roster's size.
    monkeypatch.setattr(history, "materialize", None)
    rows = [("1", "sql, Go"), ("1", "go"), ("2", "go;aws")], [("2", "aws")], [("3", "sql")]
    roster = spark.createDataFrame(
        [(s_no, "n", skills, None, None, "a", "s", "2026", "06", f"0{day}") for day, held in enumerate(rows, start=1) for s_no, skills in held],
        SCHEMAS["team_roster"])
    got = {(r.token, r.lost_on.day, r.leavers, r.regained_on and r.regained_on.day) for r in history.skills_lost_with_leavers(roster).collect()}
    assert got == {("sql", 2, 1, 3), ("go", 2, 1, None), ("aws", 3, 1, None)}
