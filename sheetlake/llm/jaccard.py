"""Texts whose sets of word n-grams are alike, joined by vertical partitioning.

All n-grams have one global order, the rarest first. Two sets that are alike share some of
their first n-grams in that order, which gives the candidates. The order is cut into fragments;
what two texts share is counted in each fragment on its own and then summed for the pair.

Texts of one group are not all paired. Each is first compared with the text that leads most of
its rare n-grams. After that only texts of different groups are compared: first with a few of
them, then with all that are left, so that no link between groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.textbuf import Block, SpanHasher, runs, shingles, text_blocks
from sheetlake.operators.components import connected_components
from sheetlake.operators.joins import join_small, materialize

WORDS = 5
PERCENT = 80
FRAGMENTS = 8
# N-grams are counted by the first bits of their hashes.
SLOT_BITS = 20
_SHIFT = np.uint64(64 - SLOT_BITS)
_SLICES = 64
# Numbers of 64 bits that tell most of the n-grams that one text has and another lacks.
_SIGNATURE = range(4)
# Of the texts that earlier comparisons left in different groups, one in so many is compared
# with all others, and then every one.
ONE_IN = (64, 1)


class NgramOrder(NamedTuple):
    """Each slot's place in the global order, and the places at which a new fragment begins."""

    places: np.ndarray
    cuts: np.ndarray


def _bytes() -> tuple[np.ndarray, np.ndarray]:
    lower, inside = np.arange(256, dtype=np.uint8), np.ones(256, bool)
    lower[65:91] += 32
    inside[[32, *range(9, 14)]] = False
    return lower, inside


# ASCII letters in lower case, and the bytes of words: all but ASCII white space.
_LOWER, _INSIDE = _bytes()


def _ngrams(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's n-grams, repeats included, and each text's first one."""
    data = _LOWER[block.data]
    starts, ends = runs(_INSIDE[data], block.offsets)
    return shingles(SpanHasher(data)(starts, ends), np.searchsorted(starts, block.offsets), size)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text."""
    for block in text_blocks(texts):
        hashes, firsts = _ngrams(block, size)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            yield np.unique(hashes[a:b])


def _digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def ngram_order(texts: DataFrame, text: str, size: int = WORDS, fragments: int = FRAGMENTS) -> NgramOrder:
    """Order all n-grams by how often their slot of hashes occurs in all texts.

    The counts have a fixed size (eight bytes for each of a million slots), whatever the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                counts += np.bincount((_ngrams(block, size)[0] >> _SHIFT).astype(np.int64), minlength=len(counts))
        yield from packed(dict(enumerate(np.split(counts, _SLICES))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield from packed(sums)

    def packed(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for part, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [counts.tobytes()]})

    schema = "part int, counts binary"
    rows = texts.select(text).mapInArrow(count, schema).repartition(_SLICES, "part").mapInArrow(add, schema).collect()
    counts = np.zeros((_SLICES, (1 << SLOT_BITS) // _SLICES), np.int64)
    for part, found in rows:
        counts[part] = np.frombuffer(found, np.int64)
    counts = counts.ravel()
    order = np.argsort(counts, kind="stable")
    places = np.empty(len(order), np.int32)
    places[order] = np.arange(len(order), dtype=np.int32)
    before = np.cumsum(counts[order])
    return NgramOrder(places, np.searchsorted(before, before[-1] * np.arange(1, fragments) / fragments))


def _described(order: NgramOrder, size: int, percent: int):
    """Size and digest of each text's set, and the first n-grams of which like sets share one."""
    def describe(texts: pa.Array) -> pa.Array:
        sizes, digests, firsts = [], [], []
        for found in _sets(texts, size):
            n = len(found)
            ranked = np.argsort(order.places[found >> _SHIFT], kind="stable")
            sizes.append(n)
            digests.append(_digest(found))
            firsts.append(found[ranked[:n + 1 + -n * percent // 100]].view(np.int64) if n else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
            ["n", "digest", "firsts"])

    return F.arrow_udf(describe, "n bigint, digest binary, firsts array<bigint>")


def _fragments(order: NgramOrder, size: int):
    """Each text's n-grams packed for each fragment of the global order, if its set has that digest."""
    def cut(texts: pa.Array, digests: pa.Array) -> pa.Array:
        out = []
        for found, digest in zip(_sets(texts, size), digests.to_pylist()):
            part = np.searchsorted(order.cuts, order.places[found >> _SHIFT], side="right")
            same = _digest(found) == digest
            out.append([found[part == p].tobytes() for p in range(len(order.cuts) + 1)] if same else None)
        return pa.array(out, pa.list_(pa.binary()))

    return F.arrow_udf(cut, "array<binary>")


def _shared(one: pa.Array, other: pa.Array) -> pa.Array:
    """How many n-grams two packed fragments have in common."""
    return pa.array([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                     for a, b in zip(one.to_pylist(), other.to_pylist())], pa.int64())


def _enough(shared: str, n: str, m: str, percent: int) -> Column:
    """Whether sets of sizes ``n`` and ``m`` may be alike, by how many of their first n-grams they share.

    N-grams that two sets share are among the first ones of both, or among the rest of one.
    """
    return F.expr(f"""100 * least({n}, {m}) >= {percent} * greatest({n}, {m})
        AND {shared} + ceil({percent} * greatest({n}, {m}) / 100) - 1 >= ceil({percent} * ({n} + {m}) / {100 + percent})""")


def _led(keys: DataFrame, percent: int) -> DataFrame:
    """Each text with the one that leads most of the rare n-grams they share.

    An n-gram is led by the text that shares most of its rare n-grams with others: in a group of
    edited copies, that is the least edited one, to which most of the others are alike.
    """
    weighed = keys.join(keys.groupBy("x").agg(F.count(F.lit(1)).alias("weight")), "x")
    leads = weighed.groupBy("key").agg(F.max(F.struct("weight", "x", "n")).alias("lead"))
    led = (keys.join(leads, "key").where("lead.x <> x")
           .groupBy("x", "n", "lead").agg(F.count(F.lit(1)).alias("times"))
           .groupBy("x", "n").agg(F.max_by("lead", F.struct("times", "lead")).alias("lead"))
           .select(F.least("lead.x", "x").alias("a"), F.greatest("lead.x", "x").alias("b"),
                   F.expr("if(lead.x < x, lead.n, n)").alias("na"), F.expr("if(lead.x < x, n, lead.n)").alias("nb")).distinct())
    both = (keys.join(led, F.col("x") == F.col("b")).select("a", "b", "na", "nb", "key")
            .join(keys.select(F.col("x").alias("a"), "key"), ["a", "key"]))
    return (both.groupBy("a", "b", "na", "nb").agg(F.count(F.lit(1)).alias("shared"))
            .where(_enough("shared", "na", "nb", percent)))


def _signature() -> list[Column]:
    """For the n-grams ``key`` of a text: their number as ``weight``, and a set bit for each."""
    return [F.count(F.lit(1)).alias("weight"), *(
        F.expr(f"bit_or(if(key >> 6 & {len(_SIGNATURE) - 1} = {i}, shiftleft(1L, int(key & 63)), 0L))").alias(f"bits{i}")
        for i in _SIGNATURE)]


def _most_shared() -> str:
    """At most so many n-grams are in both texts: one whose bit the other text lacks is not."""
    one = " + ".join(f"bit_count(bits{i} & ~others{i})" for i in _SIGNATURE)
    other = " + ".join(f"bit_count(others{i} & ~bits{i})" for i in _SIGNATURE)
    return f"least(weight - ({one}), most - ({other}))"


def _between_groups(keys: DataFrame, groups: DataFrame, one_in: int, percent: int) -> DataFrame:
    """Pairs of texts in different groups that may be alike, one of which is among those chosen.

    Many texts may share an n-gram with a large group and still be unlike all of it. So each row
    carries a signature of its text, by which most of those pairs are dropped as they come up.
    """
    grouped = keys.join(groups, F.col("x") == F.col("node"), "left").select(
        "key", "x", "n", F.coalesce("component", "x").alias("group"))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo < hi")
    left = materialize(grouped.join(mixed.select("key"), "key", "left_semi"))
    left = left.join(left.groupBy("x").agg(*_signature()), "x")
    chosen = left.where(F.pmod(F.xxhash64("x"), F.lit(one_in)) == 0).select(
        "key", F.col("x").alias("y"), F.col("n").alias("m"), F.col("group").alias("other"), F.col("weight").alias("most"),
        *(F.col(f"bits{i}").alias(f"others{i}") for i in _SIGNATURE))
    # Where both are chosen, the pair comes up once.
    once = F.expr(f"group <> other AND (x < y OR pmod(xxhash64(x), {one_in}) <> 0)")
    return (left.join(chosen, "key").where(once & _enough(_most_shared(), "n", "m", percent))
            .groupBy(F.col("x").alias("a"), F.col("y").alias("b"), F.col("n").alias("na"), F.col("m").alias("nb"))
            .agg(F.count(F.lit(1)).alias("shared")).where(_enough("shared", "na", "nb", percent)))


def _alike(pairs: DataFrame, sets: DataFrame, texts: DataFrame, order: NgramOrder, size: int, percent: int) -> DataFrame:
    """Those ``a``, ``b`` of ``pairs`` that are alike; ``na`` and ``nb`` are the sizes of their sets."""
    pairs, shared = materialize(pairs), F.arrow_udf(_shared, "bigint")
    needed = sets.select(F.col("row").alias("x"), F.col("id").alias("needed"), F.col("digest").alias("known")).join(
        pairs.select(F.explode(F.array("a", "b")).alias("x")).distinct(), "x", "left_semi")
    cut = (join_small(texts, needed, F.col("id").eqNullSafe(F.col("needed")))
           .select("x", F.posexplode(_fragments(order, size)("text", "known")).alias("part", "ngrams")))
    cut = materialize(cut.dropDuplicates(["x", "part"]))
    parts = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(len(order.cuts)))))
    both = (parts.join(cut.select(F.col("x").alias("a"), "part", F.col("ngrams").alias("one")), ["a", "part"])
            .join(cut.select(F.col("x").alias("b"), "part", F.col("ngrams").alias("other")), ["b", "part"]))
    return materialize(both.select("a", "b", "na", "nb", shared("one", "other").alias("shared"))
                       .groupBy("a", "b", "na", "nb").agg(F.sum("shared").alias("shared"))
                       .where(F.expr(f"100 * shared >= {percent} * (na + nb - shared)")).select("a", "b"))


def jaccard_groups(texts: DataFrame, text: str = "text", key: str = "doc_id", size: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """One row per row of ``texts``: ``key``, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``size`` words, without regard to the case of ASCII
    letters; a shorter text is one run. Two texts are linked when at least ``percent`` of the
    n-grams that either has are in both. ``component_id`` is the least key that links lead to.
    A null text, and one without words, has an empty set and is linked with nothing. Rows that
    share a key are each judged by their own text. A row with a null key links others, and its
    component has the least key that isn't null, if there is one.
    """
    order = ngram_order(texts, text, size)
    sets = materialize(texts.select(F.col(key).alias("id"), _described(order, size, percent)(text).alias("found"))
                       .select(F.monotonically_increasing_id().alias("row"), "id", "found.*"))
    equal = materialize(sets.where("n > 0").groupBy("digest").agg(F.min("row").alias("x"), F.min("id").alias("least")))
    keys = (join_small(sets, equal.select(F.col("x").alias("row")), "row", "left_semi")
            .select(F.col("row").alias("x"), "n", F.explode("firsts").alias("key")))
    often = keys.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("key")
    keys = materialize(keys.join(often, "key", "left_semi"))

    texts = texts.select(F.col(key).alias("id"), F.col(text).alias("text"))
    groups = connected_components(_alike(_led(keys, percent), sets, texts, order, size, percent))
    for one_in in ONE_IN:
        found = _alike(_between_groups(keys, groups, one_in, percent), sets, texts, order, size, percent)
        if not found.isEmpty():
            groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(found))

    classes = materialize(equal.join(groups, F.col("x") == F.col("node"), "left")
                          .select("digest", "least", F.coalesce("component", "x").alias("component")))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    found = classes.join(least, "component").select("digest", "component_id")
    return sets.join(found, "digest", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_ngram_groups(spark: SparkSession, root: str) -> DataFrame:
    """The size of every document's n-gram set and the component that its links lead to."""
    return jaccard_groups(spark.read.parquet(f"{root}/documents.parquet"))
