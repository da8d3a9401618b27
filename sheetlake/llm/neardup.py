"""Near-duplicate texts by order MinHash, verified by alignment.

A text's k-mers are its runs of a few words, each labelled with how often it came before. For
each of several hash functions a sketch takes the two least k-mers and keeps them in text
order, so it tells apart texts that share k-mers in another order. Texts that agree in a
sketch are compared with the first of them, word by word; links make up groups.

Where some of them are unlike that first text, they may still be like each other. They are
sketched again by what they don't have in common with it, until no two texts agree without
having been compared or linked. So a passage that many texts share hides no duplicates, and
texts that share nothing else are not compared pair by pair.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.alignment import band_distance
from sheetlake.llm.ordered import short_batches
from sheetlake.llm.textbuf import mix, shingles, text_blocks, words
from sheetlake.operators.components import connected_components
from sheetlake.operators.joins import join_small, materialize

# Words in a k-mer, and the length of text from which it is used: in a short text, few edits
# leave no long run of words.
KMER_WORDS = ((1, 0), (2, 11), (4, 40))
SIMILARITY = 0.8
# Share of the pairs with as many edits as permitted that agree in a sketch.
RECALL = 0.99
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
# The low bits of a k-mer's value under a hash function tell its place in the block.
_PLACE_BITS = 24
_ROW = np.uint64(0xD6E8FEB86659FD93)


def sketches_needed(similarity: float, size: int) -> int:
    """Sketches by which texts with scattered edits agree at least once, with ``RECALL``."""
    kept = similarity ** size
    agree = (kept / (2 - kept)) ** 2
    return math.ceil(math.log(1 - RECALL) / math.log(1 - agree)) if agree < RECALL else 1


def _kinds(lengths: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each size of k-mers and the texts it is used for; two similar texts have one in common."""
    ends = [*(first for _, first in KMER_WORDS[1:]), np.inf]
    for (size, first), end in zip(KMER_WORDS, ends):
        yield size, (lengths >= first) & (lengths * similarity - 1e-9 < end)


def _labelled(kmers: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """K-mer hashes that also tell the first occurrence in a text from the second, and so on."""
    row = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
    keys = mix(kmers + row * _ROW)
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    new = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])[:len(keys)]
    place = np.arange(len(keys))
    before = place - np.maximum.accumulate(np.where(new, place, 0))
    again = before > 0
    kmers = kmers.copy()
    kmers[order[again]] += before[again].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    return kmers


def _sketches(hashes: np.ndarray, bounds: np.ndarray, similarity: float, least: int,
              known: np.ndarray | None = None) -> list[list[int] | None]:
    """Sketches of the ``least`` least k-mers of each text; null for a text without any.

    K-mers of ``known`` words alone are left out.
    """
    lengths = np.diff(bounds)
    out: list[list[int]] = [[] for _ in lengths]
    for size, chosen in _kinds(lengths, similarity):
        kmers, firsts = shingles(hashes, bounds, size)
        row = np.repeat(np.arange(len(lengths)), np.diff(firsts))
        start = np.arange(len(kmers)) - firsts[row] + bounds[row]
        use = chosen[row]
        kmers, row, start = kmers[use], row[use], start[use]
        kmers = _labelled(kmers, np.searchsorted(row, np.arange(len(lengths) + 1)))
        if known is not None:
            before, end = np.concatenate([[0], np.cumsum(known)]), np.minimum(start + size, bounds[row + 1])
            new = before[end] - before[start] < end - start
            kmers, row = kmers[new], row[new]
        if not len(kmers):
            continue
        some, firsts = np.unique(row, return_index=True)
        seeds = mix(np.arange(1, sketches_needed(similarity, size) + 1, dtype=np.uint64)
                    * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)) | np.uint64(1)
        bits = max(_PLACE_BITS, len(kmers).bit_length())
        low, place = np.uint64((1 << bits) - 1), np.arange(len(kmers), dtype=np.uint64)
        sketches = np.zeros((len(some), len(seeds)), np.int64)
        for i, seed in enumerate(seeds):
            values = kmers * seed
            values &= ~low
            values |= place
            p = (np.minimum.reduceat(values, firsts) & low).astype(np.int64)
            found = kmers[p]
            if least == 2:
                values[p] = _NONE
                two = np.minimum.reduceat(values, firsts)
                q = np.where(two == _NONE, p, (two & low).astype(np.int64))
                found = kmers[np.minimum(p, q)] * np.uint64(3) + kmers[np.maximum(p, q)]
            sketches[:, i] = mix(found + seed).view(np.int64)
        for text, found in zip(some.tolist(), sketches.tolist()):
            out[text] += found
    return [found or None for found in out]


def _order_sketches(similarity: float):
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(texts):
            found = words(block)
            out += _sketches(found.hashes, found.bounds, similarity, 2)
        return pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(sketch, "array<bigint>")


def _bits(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n)


def _sketches_of_the_rest(similarity: float):
    """Sketches of single k-mers, by packed words and a bit for each that is known."""
    def sketch(packed: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(packed):
            bounds = block.offsets // 4
            bits = [_bits(k, n) for k, n in zip(known[block.first:block.last].to_pylist(), np.diff(bounds).tolist())]
            out += _sketches(block.data.view("<u4").astype(np.uint64), bounds, similarity, 1, np.concatenate(bits))
        return pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(sketch, "array<bigint>")


def _packed_words(texts: pa.Array) -> pa.Array:
    """The 32-bit hashes of each text's words."""
    out = []
    for block in text_blocks(texts):
        found = words(block)
        packed = (found.hashes >> np.uint64(32)).astype("<u4").tobytes()
        out += [packed[4 * a:4 * b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    return pa.array(out, pa.binary())


def _held(hashes: np.ndarray, bounds: np.ndarray, size: int, labelled: bool) -> tuple[np.ndarray, np.ndarray]:
    """For texts in pairs: places of the k-mers of each second text that the first one has, and their pairs."""
    kmers, firsts = shingles(hashes, bounds, size)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    start = np.arange(len(kmers)) - firsts[row] + bounds[row]
    if labelled:
        kmers = _labelled(kmers, firsts)
    keys, second = mix(kmers + (row // 2).astype(np.uint64) * _ROW), row % 2 == 1
    held = np.isin(keys[second], keys[~second])
    return start[second][held], row[second][held] // 2


def _compared(similarity: float):
    """Whether two texts are alike, and a bit for each word of the second in a k-mer of both."""
    def compare(one: pa.Array, other: pa.Array) -> pa.Array:
        alike, shared = [], []
        one, other = one.cast(pa.large_binary()), other.cast(pa.large_binary())
        sizes = pc.binary_length(one).to_numpy(zero_copy_only=False) // 4
        for block in text_blocks(pc.binary_join_element_wise(one, other, pa.scalar(b"", pa.large_binary()))):
            data, ends = block.data.view("<u4"), block.offsets // 4
            middle = ends[:-1] + sizes[block.first:block.last]
            bounds = np.append(np.stack([ends[:-1], middle], 1).ravel(), ends[-1])
            hashes, pairs = data.astype(np.uint64), len(middle)
            lengths = np.diff(bounds).reshape(-1, 2)
            longest = lengths.max(1)
            most = ((1 - similarity) * longest + 1e-9).astype(np.int64)
            # An edit changes at most two pairs of neighbouring words, so similar texts share the others.
            common = np.bincount(_held(hashes, bounds, 2, True)[1], minlength=pairs)
            near = (longest - 1 - common <= 2 * most).tolist()
            for i, (a, b, c, n) in enumerate(zip(ends[:-1].tolist(), middle.tolist(), ends[1:].tolist(), most.tolist())):
                alike.append(near[i] and band_distance(data[a:b].tolist(), data[b:c].tolist(), n) is not None)
            inside, todo = np.zeros(len(data), bool), np.ones(pairs, bool)
            for size, chosen in _kinds(lengths[:, 1], similarity):
                if (chosen & todo).any():
                    start, pair = _held(hashes, bounds, size, False)
                    start, pair = start[(chosen & todo)[pair]], pair[(chosen & todo)[pair]]
                    for k in range(size):
                        inside[np.minimum(start + k, ends[pair + 1] - 1)] = True
                todo &= ~chosen
            shared += [np.packbits(inside[b:c]).tobytes() for b, c in zip(middle.tolist(), ends[1:].tolist())]
        return pa.StructArray.from_arrays([pa.array(alike, pa.bool_()), pa.array(shared, pa.binary())], ["alike", "shared"])

    return F.arrow_udf(compare, "alike boolean, shared binary")


def _any_bit(masks: pa.Array) -> pa.Array:
    """Bits that are set in any mask of a list."""
    return pa.array([np.bitwise_or.reduce([np.frombuffer(m, np.uint8) for m in row]).tobytes()
                     for row in masks.to_pylist()], pa.binary())


def candidate_pairs(sketched: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of texts that agree in a sketch.

    ``sketched`` has ``id`` and ``sketches``. Each text is paired with the first one of each
    group of agreement, so the number of pairs grows with the texts, not with their squares.
    """
    keys = sketched.select("id", F.explode("sketches").alias("key"))
    firsts = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    return keys.join(firsts, "key").where("id > a").select("a", F.col("id").alias("b")).distinct()


def _links(sketched: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of similar texts; ``texts`` has the ``id`` and ``text`` of all."""
    pairs = materialize(candidate_pairs(sketched))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    packed = F.arrow_udf(_packed_words, "binary")
    worded = materialize(join_small(texts, needed, "id", "left_semi").select("id", packed(F.lower("text")).alias("words")))
    links, known = [], None
    while True:
        compared = materialize(
            pairs.join(worded.select(F.col("id").alias("a"), F.col("words").alias("a_words")), "a")
            .join(worded.select(F.col("id").alias("b"), F.col("words").alias("b_words")), "b")
            .select("a", "b", _compared(similarity)("a_words", "b_words").alias("found"))).select("a", "b", "found.*")
        links.append(compared.where("alike").select("a", "b"))
        # All texts compared with one that is unlike some of them, as a link may lead to those.
        unlike = compared.where("not alike").select("a").distinct()
        again = compared.join(unlike, "a", "left_semi").select(F.col("b").alias("id"), "shared")
        if known is not None:
            again = again.unionAll(known.join(again.select("id").distinct(), "id", "left_semi"))
        known = materialize(again.groupBy("id").agg(F.collect_list("shared").alias("masks"))
                            .select("id", F.arrow_udf(_any_bit, "binary")("masks").alias("shared")))
        rest = worded.join(known, "id").select("id", _sketches_of_the_rest(similarity)("words", "shared").alias("sketches"))
        pairs = materialize(candidate_pairs(rest))
        if pairs.isEmpty():
            return functools.reduce(DataFrame.unionAll, links)


def near_duplicates(texts: DataFrame, text: str = "text", key: str = "doc_id",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``texts``: ``key`` and ``group_id``, the least key of its group.

    Two texts are linked if their words, in lower case and without punctuation, differ by
    edits of at most ``1 - similarity`` of the longer one. Links join groups. Equal texts are
    one group, as are all null and empty ones, and are compared with others only once. Texts
    under five words are found only when they agree in all words. A null key has no group.
    """
    digests = materialize(texts.select(
        F.col(key).alias("id"), F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("digest"),
        _order_sketches(similarity)(F.lower(F.col(text))).alias("sketches")))
    distinct = digests.groupBy("digest").agg(F.min("id").alias("first"))
    members = materialize(digests.select("id", "digest").join(distinct, "digest").select("id", "first"))
    firsts = digests.join(members.where("id = first").select("id").distinct(), "id", "left_semi")
    links = _links(firsts.where("sketches is not null").select("id", "sketches"),
                   texts.select(F.col(key).alias("id"), F.col(text).alias("text")), similarity)
    groups = connected_components(links)
    return (members.join(groups, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(key), F.coalesce("component", "first").alias("group_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Documents without an id are told apart by their text, and one of each repeated row is kept.
    """
    short_batches(spark)
    own = F.coalesce(F.col("doc_id"), F.xxhash64("text")).alias("own_key")
    keyed = docs.select("*", own)
    firsts = (near_duplicates(docs.select(own, "text"), key="own_key").where("own_key = group_id")
              .groupBy("own_key").agg(F.count(F.lit(1)).alias("times")))
    firsts = materialize(firsts)
    kept = keyed.join(firsts.select("own_key"), "own_key", "left_semi")
    repeated = firsts.where("times > 1").select("own_key")
    if not repeated.isEmpty():
        once = kept.join(repeated, "own_key", "left_anti")
        kept = once.unionByName(kept.join(repeated, "own_key", "left_semi").dropDuplicates(["own_key", "text"]))
    return kept.select(*docs.columns)
