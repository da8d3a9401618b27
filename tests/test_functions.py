"""Shared column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from sheetlake.functions.numbers import pct_half_up
from sheetlake.functions.text import csv_record, normalize_header, skill_tokens, top_token_list
from sheetlake.operators.history import parse_join_date


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_percentages_round_half_away_from_zero(spark):
    pairs = [(1, 8), (1, 800), (-1, 800), (201, 20000), (2, 3), (-2, 3), (0, 5), (5, 0),
             (None, 5), (5, None), (7, 7), (123456789, 987654321)]
    got = _one(spark, pct_half_up(F.col("n"), F.col("d")), "n bigint, d bigint", pairs)
    want = []
    for n, d in pairs:
        if n is None or d is None or d == 0:
            want.append(None)
            continue
        q = (Decimal(100) * Decimal(abs(n)) / Decimal(d)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want.append(float(q) * (1 if n >= 0 else -1))
    assert got == want


def test_header_names(spark):
    rows = [("S.No",), ("S. No",), ("S.No.",), (" Names ",), ("Skill Set",), (" DOJ\t",),
            (None,)]
    assert _one(spark, normalize_header(F.col("h")), "h string", rows) == [
        "s_no", "s__no", "s_no_", "names", "skill_set", "doj", None]


def test_skill_tokens_split_trim_and_lower(spark):
    rows = [('"SQL" ,AWS| aws ;Go,, ',), (None,), ("",), ("Power BI | Excel",)]
    got = _one(spark, skill_tokens(F.col("s")), "s string", rows)
    assert got == [["sql", "aws", "aws", "go"], None, [], ["power bi", "excel"]]


def test_top_token_pieces_keep_case_and_bare_pipes(spark):
    rows = [('"AWS", aws | Go|Rust; C#',)]
    assert _one(spark, top_token_list(F.col("s")), "s string", rows) == [
        ["AWS", "aws", "Go|Rust; C#"]]


def test_csv_records(spark):
    rows = [(["a", None, "b,c", 'say "hi"', "x\ny", " pad "],), ([None],), ([],)]
    assert _one(spark, csv_record(F.col("c")), "c array<string>", rows) == [
        'a,,"b,c","say ""hi""","x\ny", pad ', "", ""]


@pytest.mark.parametrize("text,want", [
    ("2019-03-14", dt.date(2019, 3, 14)),
    (" 2019-03-14 00:00:00 ", dt.date(2019, 3, 14)),
    ("14/03/2019", dt.date(2019, 3, 14)),
    ("3/4/2019", dt.date(2019, 4, 3)),
    ("14-Mar-2019", dt.date(2019, 3, 14)),
    ("4-MAR-2019", dt.date(2019, 3, 4)),
    ("31/02/2020", None),
    ("2019-3-14", None),
    ("14-March-2019", None),
    ("", None),
])
def test_join_dates(spark, text, want):
    assert _one(spark, parse_join_date(F.col("t")), "t string", [(text,)]) == [want]


def test_sizing_scales_shuffle_partitions_with_input():
    from sheetlake.session import sizing_conf
    small, large = sizing_conf(10 ** 6), sizing_conf(100 * 10 ** 12)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == -(-100 * 10 ** 12 // (256 << 20))
