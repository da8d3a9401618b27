"""Laws of the diffs, the quality steps and CSV records on small generated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sheetlake.operators import quality, snapshots, trends
from sheetlake.tables import ROSTER_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in ROSTER_COLUMNS)
BEFORE, AFTER = "2026-06-22", "2026-06-24"

# Rows are made up for the test: serials may be NULL, padded or repeated, names NULL.
serials = st.sampled_from(["1", "2", "3", " 3", "10", None])
names = st.sampled_from(["Ann", "Bo", None, "ann "])
sheets = st.sampled_from([("a.xlsx", "Sheet1"), ("a.xlsx", "Q 1"), ("b.xlsx", "Sheet1")])
days = st.sampled_from([("2026", "06", "22"), ("2026", "06", "24"), ("2026", "06", "23")])
row = st.builds(lambda s, n, sh, d: (s, n, None, "Cloud", None, sh[0], sh[1], *d),
                serials, names, sheets, days)


def _settings():
    return settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@_settings()
@given(st.lists(row, max_size=25))
def test_diff_is_added_plus_removed(spark, rows):
    roster = spark.createDataFrame(rows, SCHEMA)
    diff = Counter((r.s_no, r.source, r.sheet, r.status)
                   for r in snapshots.snapshot_diff(roster, BEFORE, AFTER).collect())
    added = Counter((r.s_no, r.source, r.sheet, "ONBOARDED")
                    for r in snapshots.added_rows(roster, BEFORE, AFTER).collect())
    removed = Counter((r.s_no, r.source, r.sheet, "OFFBOARDED")
                      for r in snapshots.removed_rows(roster, BEFORE, AFTER).collect())
    assert diff == added + removed


@_settings()
@given(st.lists(row, max_size=25, unique_by=lambda r: (r[0], r[5], r[6], r[7], r[8], r[9])))
def test_unique_keys_balance_the_headcount(spark, rows):
    roster = spark.createDataFrame(rows, SCHEMA)
    added = snapshots.added_rows(roster, BEFORE, AFTER).count()
    removed = snapshots.removed_rows(roster, BEFORE, AFTER).count()
    counts = {(r.year, r.month, r.day): r.total_members
              for r in trends.daily_headcount(roster).collect()}
    assert added - removed == counts.get(("2026", "06", "24"), 0) - counts.get(
        ("2026", "06", "22"), 0)


@_settings()
@given(st.lists(row, max_size=25))
def test_status_counts_match_distinct_members(spark, rows):
    roster = spark.createDataFrame(rows, SCHEMA)
    status = Counter(r.status for r in
                     snapshots.member_status_between_days(roster, BEFORE, AFTER).collect())
    added_members = {(r.source, r.sheet, r.s_no)
                     for r in snapshots.added_rows(roster, BEFORE, AFTER).collect()}
    removed_members = {(r.source, r.sheet, r.s_no)
                       for r in snapshots.removed_rows(roster, BEFORE, AFTER).collect()}
    assert status["ONBOARDED"] == len(added_members)
    assert status["OFFBOARDED"] == len(removed_members)


# Quality laws on generated rows, made up for the test: blank, padded and
# non-numeric serials, blank names, and exact repeats.
quality_rows = st.lists(st.builds(
    lambda s, n, d: (s, n, None, "Cloud", None, "a.xlsx", "Sheet1", "2026", "06", d),
    st.sampled_from(["1", " 2 ", "3.0", "", None, "x1", "4"]),
    st.sampled_from(["Ann", " ", "", None, "Bo"]),
    st.sampled_from(["22", "23"])), max_size=30)


@_settings()
@given(quality_rows)
def test_manifest_counts_add_up_and_match_parts(spark, rows):
    roster = spark.createDataFrame(rows, SCHEMA)
    validated = quality.validate_rows(roster).collect()
    assert all(r.valid == (len(r.reasons) == 0) for r in validated)
    deduped = quality.deduplicate_rows(quality.validate_rows(roster))
    again = quality.deduplicate_rows(quality.validate_rows(deduped))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, deduped.collect()))
    per_day = Counter(r.day for r in deduped.collect())
    rejected = Counter(r.day for r in validated if not r.valid)
    for m in quality.build_manifest(roster).collect():
        assert m.total_rows == m.valid_rows + m.rejected_rows + m.duplicates_removed
        assert m.valid_rows == per_day[m.day] and m.rejected_rows == rejected[m.day]
        assert m.duplicates_removed >= 0


# Cell text made up for the test, leaning on the characters CSV must quote.
cell = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\nü✓;|')), max_size=8))
