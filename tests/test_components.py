"""Connected components, on graphs small enough to solve by hand."""

from __future__ import annotations

from sheetlake.operators import components
from sheetlake.operators.components import connected_components


def test_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 5000 + i) for i in range(1, 200)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (9000, 9000)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(1001)} | {5000 + i: 5000 for i in range(200)}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_nodes_that_hang_on_their_least_one_need_no_step(spark, monkeypatch):
    monkeypatch.setattr(components, "_large_star", None)
    edges = spark.createDataFrame([(1, 2), (3, 1), (8, 9)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}
