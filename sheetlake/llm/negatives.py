"""Hard negatives for contrastive training, by exact integer scores of packed vectors.

Several candidates' components are shifted to be positive and laid side by side in the fields of
one wide number (Kronecker substitution). One multiplication with an anchor's component then
serves all of them, and their scores are read off the fields of the sum.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.operators.joins import materialize

POSITIVES = 5
NEGATIVES = 5
# A negative's score, in percent of the positive's.
BAND = (80, 100)
SCALE = 256
# Anchors and candidates that one task compares.
ANCHORS_A_TASK = 1 << 15
CANDIDATES_A_TASK = 1 << 14
_ANCHOR_ROWS = 1024
# Whole numbers up to this many bits are exact in double precision.
_EXACT_BITS = 53


def _components(vectors: pa.Array) -> np.ndarray:
    """Whole-number components, a row for each vector; shorter vectors are filled up with zeros."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    flat = flat.astype(np.int64) if np.abs(flat).max(initial=0) < 2.0 ** _EXACT_BITS else np.array([int(x) for x in flat], object)
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), lengths.max(initial=0)), flat.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


class PackedVectors:
    """Vectors whose scores with others are found several at a time."""

    def __init__(self, vectors: np.ndarray, others: np.ndarray) -> None:
        """``others`` are all vectors that will be scored, which tells how wide a field must be."""
        self.count, width = vectors.shape
        self.shift = -int(min(vectors.min(initial=0), 0))
        self.other_shift = -int(min(others.min(initial=0), 0))
        largest = (int(vectors.max(initial=0)) + self.shift) * (int(others.max(initial=0)) + self.other_shift)
        self.bits = max(1, (largest * width).bit_length())
        fields = max(1, _EXACT_BITS // self.bits)
        self.kind = np.float64 if self.bits <= _EXACT_BITS else object
        positive = np.zeros((-(-self.count // fields) * fields, width), object if self.kind is object else np.int64)
        positive[:self.count] = vectors + self.shift
        self.packed = sum(part * (1 << self.bits * i) for i, part in enumerate(np.split(positive, fields))).astype(self.kind)
        self.fields = fields
        self.sums = vectors.sum(1) * self.other_shift + width * self.shift * self.other_shift

    def scores(self, others: np.ndarray) -> np.ndarray:
        """Inner products, a row for each of ``others`` and a column for each vector."""
        products = (others + self.other_shift).astype(self.kind) @ self.packed.T
        products = products.astype(np.int64) if self.kind is np.float64 else products
        mask = (1 << self.bits) - 1
        found = np.concatenate([(products >> self.bits * i) & mask for i in range(self.fields)], 1)[:, :self.count]
        return found - self.sums - others.sum(1)[:, None] * self.shift


def _widened(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(one.shape[1], other.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (one, other))


def _first(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the highest scores; of equal ones, those with the least ids."""
    if len(scores) > 4 * most:
        least = np.partition(scores, len(scores) - most)[len(scores) - most]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:most]]
    return np.lexsort((ids, -scores))[:most]


def _compared(anchors: DataFrame, vectors: DataFrame, choose, schema: str) -> DataFrame:
    """Every anchor with every vector, in blocks of bounded size.

    Anchors fall into a few large sets and vectors into many blocks, and one task compares a set
    with a block. ``choose`` gets an anchor's row, its scores, and the block's ids and labels.
    """
    sets = max(1, math.ceil(anchors.count() / ANCHORS_A_TASK))
    blocks = max(1, math.ceil(vectors.count() / CANDIDATES_A_TASK))

    def task(name: str, n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not len(asked) or not len(given):
            return rows([])
        one, other = _widened(*(_components(t["vector"].combine_chunks()) for t in (asked, given)))
        packed, out = PackedVectors(other, one), []
        ids, labels = (given[c].to_numpy() for c in ("id", "label"))
        known = asked.drop_columns(["vector", "part", "block"]).to_pylist()
        for at in range(0, len(one), _ANCHOR_ROWS):
            for anchor, scores in zip(known[at:at + _ANCHOR_ROWS], packed.scores(one[at:at + _ANCHOR_ROWS])):
                out += choose(anchor, scores, ids, labels)
        return rows(out)

    def rows(found: list[tuple]) -> pa.Table:
        names = [field.split()[0] for field in schema.split(", ")]
        return pa.table({name: pa.array([r[i] for r in found], pa.int64()) for i, name in enumerate(names)})

    asked = anchors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(sets)).cast("int")).select("*", task("block", blocks))
    given = vectors.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")).select("*", task("part", sets))
    return asked.groupBy("part", "block").cogroup(given.groupBy("part", "block")).applyInArrow(compare, schema)


def _ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The first ``most`` rows for each of ``keys``, by score and id."""
    order = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY score DESC, id)"
    return found.withColumn("rank", F.expr(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    Anchors are the rows whose whole-number key is divisible by ``every``. A score is the inner
    product of the components times 256, rounded down. An anchor's ``positives`` are the best
    others of its label, its negatives the best of other labels whose score is within ``band``
    percent of the positive's. Of equal scores, the least keys come first. An anchor without a
    positive, or without a negative in the band, gives no row.

    Rows with a null key, label, vector or component, or with a component that isn't finite,
    take no part. Of rows that share a key, the one with the least label and vector counts. A
    shorter vector counts as filled up with zeros. Scores must fit into 64 bits.
    """
    low, high = band
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).alias("vector")).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = materialize(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    anchors = rows.where(F.col("id") % every == 0)

    def alike(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        use = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        best = use[_first(scores[use], ids[use], positives)]
        return [(anchor["id"], int(ids[i]), int(scores[i])) for i in best]

    def unlike(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        use, out = np.flatnonzero(labels != anchor["label"]), []
        near, near_ids = scores[use], ids[use]
        for positive in anchor["positives"]:
            score = positive["score"]
            # The least and the greatest whole score within the band.
            least, most = -(-low * score // 100), high * score // 100
            some = np.flatnonzero((near >= least) & (near <= most))
            best = some[_first(near[some], near_ids[some], negatives)]
            out += [(anchor["id"], positive["id"], score, int(near_ids[i]), int(near[i])) for i in best]
        return out

    found = _ranked(_compared(anchors, rows, alike, "anchor long, id long, score long"), ["anchor"], positives)
    with_positives = anchors.join(
        found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")), "id")
    found = _ranked(_compared(materialize(with_positives), rows, unlike,
                              "anchor long, positive long, positive_score long, id long, score long"),
                    ["anchor", "positive"], negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
