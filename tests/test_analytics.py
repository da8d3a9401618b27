"""Estimates, identity clusters, near duplicates and learned checks against brute force."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from sheetlake.operators import analytics
from sheetlake.plans import analytics as plans
from sheetlake.tables import read_table
from tests.conftest import data_dir


def _duck(root, sql):
    return duckdb.sql(sql.replace("team_roster", f"'{root}/team_roster.parquet'")).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_member_estimates_within_three_percent(spark, scale):
    root = data_dir(scale)
    exact = {(y, m, d): n for y, m, d, n in _duck(root, """
        SELECT year, month, day, count(DISTINCT (source, sheet, s_no)) FROM team_roster
        WHERE s_no IS NOT NULL GROUP BY ALL""")}
    got = {(r.year, r.month, r.day): r.members_estimate
           for r in plans.approx_distinct_members(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.03 * n


def test_sheet_size_quantiles_rank_bounds(spark, sf01):
    sizes = defaultdict(list)
    for y, m, d, n in _duck(sf01, "SELECT year, month, day, count(*) FROM team_roster "
                                  "GROUP BY year, month, day, source, sheet"):
        sizes[(y, m, d)].append(n)
    for r in plans.approx_sheet_size_quantiles(spark, sf01).collect():
        values = sorted(sizes[(r.year, r.month, r.day)])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.floor(q * n - 0.01 * n), 1), n)
            hi = min(max(math.ceil(q * n + 0.01 * n), 1), n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(lo <= k <= hi for k in ranks), (q, got, values)


def _name_key(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().replace(" ", " ").split())


def test_identity_clusters_match_union_find(spark, sf01):
    rows = _duck(sf01, "SELECT source, sheet, s_no, names, doj FROM team_roster "
                       "WHERE s_no IS NOT NULL")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    names, dojs = defaultdict(set), defaultdict(set)
    for source, sheet, s_no, name, doj in rows:
        m = (source, sheet, s_no)
        parent.setdefault(m, m)
        if name is not None:
            names[m].add(_name_key(name))
        if doj:
            dojs[m].add(doj)
    by_link = defaultdict(list)
    for m in parent:
        for k in names[m]:
            for d in dojs[m]:
                by_link[(k, d)].append(m)
    for members in by_link.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    least = defaultdict(lambda: None)
    for m in parent:
        root = find(m)
        least[root] = m if least[root] is None else min(least[root], m)
    want = {m + least[find(m)] for m in parent}
    got = {tuple(r) for r in plans.member_identity_clusters(spark, sf01).collect()}
    assert got == want


def _edit_distance_at_most_one(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fuzzy_duplicates_match_all_pairs(spark, scale):
    root = data_dir(scale)
    rows = _duck(root, "SELECT DISTINCT source, sheet, s_no, names FROM team_roster "
                       "WHERE s_no IS NOT NULL AND names IS NOT NULL")
    keys = defaultdict(lambda: defaultdict(set))
    for source, sheet, s_no, name in rows:
        keys[(source, sheet)][_name_key(name)].add(s_no)
    want = set()
    for sheet, by_key in keys.items():
        names = sorted(by_key)
        for i, a in enumerate(names):
            if len(by_key[a]) > 1:
                want.add((*sheet, a, a, 0))
            for b in names[i + 1:]:
                if _edit_distance_at_most_one(a, b):
                    want.add((*sheet, a, b, 1))
    got = {(r.source, r.sheet, r.name_a, r.name_b, r.distance)
           for r in plans.fuzzy_duplicate_members(spark, root).collect()}
    assert got == want


def test_fuzzy_duplicates_find_one_edit_pairs(spark):
    # Names made up for the test.
    people = [("1", "Anna Berg"), ("2", "Ana Berg"), ("3", "ANNA  BERG"), ("4", "Zed Ox")]
    df = spark.createDataFrame([(s, n, None, None, None, "team.xlsx", "S", "2026", "06", "01")
                                for s, n in people],
                               "s_no string, names string, skill_set string, domain string, "
                               "doj string, source string, sheet string, year string, "
                               "month string, day string")
    got = {(r.name_a, r.name_b, r.distance, r.members_a, r.members_b)
           for r in analytics.fuzzy_duplicate_members(df).collect()}
    assert got == {("ana berg", "anna berg", 1, 1, 2), ("anna berg", "anna berg", 0, 2, 2)}


def test_domain_model_beats_majority_on_held_out_members(spark, sf01):
    roster = read_table(spark, sf01, "team_roster")
    rows = (roster.where(F.col("s_no").isNotNull())
            .withColumn("label", analytics.domain_label(F.col("domain")))
            .withColumn("display", F.col("label"))
            .where(F.col("label").isNotNull() & F.col("skill_set").isNotNull())
            .select("source", "sheet", "s_no", "skill_set", "label", "display").distinct())
    held_out = F.pmod(F.xxhash64("source", "sheet", "s_no"), F.lit(5)) == 0
    train, test = rows.where(~held_out), rows.where(held_out)
    labels, weights = analytics.train_domain_model(train)
    predicted = analytics.predict_domains(test.select("skill_set").distinct(), labels, weights)
    scored = test.join(predicted, "skill_set")
    total = scored.count()
    correct = scored.where(F.col("predicted") == F.col("label")).count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0]
    assert total > 0 and correct / total > majority / test.count() + 0.1


def test_domain_from_skills_fills_every_unusable_domain(spark, sf01):
    out = plans.domain_from_skills(spark, sf01)
    assert out.count() == read_table(spark, sf01, "team_roster").count()
    assert out.where(F.col("domain_filled").isNull()).count() == 0
    given = out.where(F.col("domain_source") == "GIVEN")
    assert given.where(F.lower(F.btrim("domain_filled")) != F.lower(F.btrim("domain"))).count() == 0


def test_row_count_forecast_matches_rolling_statistics(spark, sf01):
    counts = defaultdict(list)
    for source, sheet, y, m, d, n in _duck(sf01, """
        SELECT source, sheet, year, month, day, count(*) FROM team_roster GROUP BY ALL
        ORDER BY source, sheet, year, month, day"""):
        counts[(source, sheet)].append(((y, m, d), n))
    want = {}
    for sheet, series in counts.items():
        for i, (day, n) in enumerate(series):
            past = [c for _, c in series[max(0, i - 7):i]]
            if len(past) < 3:
                status = "LEARNING"
            else:
                mean = sum(past) / len(past)
                std = math.sqrt(sum((c - mean) ** 2 for c in past) / len(past))
                band = max(3 * std, 0.2 * mean, 1.0)
                status = ("ANOMALY_LOW" if n < mean - band else
                          "ANOMALY_HIGH" if n > mean + band else "NORMAL")
            want[(*sheet, *day)] = (n, status)
    got = {(r.source, r.sheet, r.year, r.month, r.day): (r.row_count, r.status)
           for r in plans.row_count_forecast(spark, sf01).collect()}
    assert got == want


def test_domains_are_predicted_among_more_than_ten_thousand_labels(spark):
    labels = spark.range(10_050).selectExpr(
        "concat('d', id) AS label", "concat('D', id) AS display",
        "-9.0D - id / 100000 AS log_prior", "-5.0D + id / 100000 AS log_unseen")
    weights = spark.createDataFrame([("sql", "d7", 3.0), ("sql", "d9000", 2.0), ("go", "d9000", 4.0)],
                                    "token string, label string, gain double")
    gain = {("sql", 7): 3.0, ("sql", 9000): 2.0, ("go", 9000): 4.0}
    texts = {"": [], "SQL": ["sql"], "SQL, Go": ["sql", "go"], "Rust, C, Ada": ["rust", "c", "ada"]}
    got = {r.skill_set: (r.predicted, round(r.score, 6)) for r in analytics.predict_domains(
        spark.createDataFrame([(t,) for t in texts], "skill_set string"), labels, weights).collect()}
    for text, tokens in texts.items():
        score, best = max((-9.0 - i / 100000 + len(tokens) * (-5.0 + i / 100000)
                           + sum(gain.get((t, i), 0.0) for t in tokens), f"D{i}")
                          for i in range(10_050))
        assert got[text] == (best, round(score, 6))


def test_a_side_of_few_but_long_rows_is_not_broadcast(spark):
    from sheetlake.operators.joins import measured_small
    side = spark.createDataFrame([(1, "x" * 5000), (2, None)], "id int, text string")
    assert measured_small(side)
    assert not measured_small(side, max_bytes=5000)
    assert not measured_small(side, max_rows=1)
    assert measured_small(side.limit(0))
