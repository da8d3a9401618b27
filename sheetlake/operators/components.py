"""Connected components of large graphs, in a number of rounds that grows with its logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.operators.joins import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node among it and its neighbours."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them; edges have ``a > b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b")))


def _settled(edges: DataFrame) -> bool:
    """Whether each node hangs on a single one that itself hangs on none; edges have ``a > b``."""
    hangs = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
    holds = edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    return (hangs.unionAll(holds).groupBy("node").agg((F.sum("hangs") + F.max("holds")).alias("n"))
            .where("n > 1").isEmpty())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its least node) for every node that has an edge to another.

    Large-star and small-star steps alternate until every node hangs on the least one of its
    component; edges that already do so need no step. Nodes may be of any ordered type. Each round is stored
    with a reliable checkpoint. Neither step gathers a node's neighbours in one place.
    """
    edges = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where("a > b").distinct())
    while not _settled(edges):
        edges = materialize(_small_star(_large_star(edges).distinct()).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
