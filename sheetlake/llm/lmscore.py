"""Stupid-backoff scores of texts by a bigram model counted on a whole corpus.

A word scores its count after the word before it over that word's count, or, where that
bigram is too rare, a fixed share of its own relative frequency. Words are 40-bit hashes.

Bigrams are dealt to tasks by hash, packed into arrays, so each task has all occurrences of
its bigrams, counts them and joins the counts to the occurrences. The most frequent words
and their counts, a bounded number, go to every task; bigrams after such a word are dealt
by both words, which spreads them. Bigrams after a rarer word are dealt by that word, so it
is counted on the spot. Backing off to a rarer word joins the table of word counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.ordered import shuffle_partitions
from sheetlake.llm.textbuf import Block, mix, text_blocks, words
from sheetlake.session import run_dir

BACKOFF = 0.4
# Bigrams seen less often count as unseen.
MIN_COUNT = 2
FREQUENT_WORDS = 200_000
TEXT_START = 0
# Text handled at a time; the arrays made from it take about thirty times as much.
BLOCK_BYTES = 3 << 20

_DEALT = pa.schema([("part", pa.int32())] + [(n, pa.binary()) for n in ("before", "word", "texts", "sizes")])


def _word_ids(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words after a mark for its start, and its first one's place (n + 1 values)."""
    found = words(block)
    ids = np.insert(found.hashes >> np.uint64(24), found.bounds[:-1], TEXT_START)
    return ids, found.bounds + np.arange(len(found.bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0), BLOCK_BYTES):
            ids, n = np.unique(_word_ids(block)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(n)], ["word", "n"])


def _packed(ids: np.ndarray) -> bytes:
    """40-bit numbers: all low halves, then all high bytes."""
    return ids.astype("<u4").tobytes() + (ids >> np.uint64(32)).astype(np.uint8).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    n = len(packed) // 5
    low, high = np.frombuffer(packed, "<u4", n), np.frombuffer(packed, np.uint8, n, 4 * n)
    return low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)


def _known_counts(frequent: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """Each word's count, or 0 if it isn't among the frequent ones (rising ids, their counts)."""
    known, counts = frequent
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    return np.where(known[at] == ids, counts[at], 0)


def _most_frequent(counted: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` words: those from the lowest class of frequency on that still fits."""
    level = F.floor(8 * F.log2("n"))
    left, lowest = most, None
    for found in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # a few hundred
        left -= found["count"]
        if left < 0:
            break
        lowest = found["level"]
    return counted.where(level >= lowest) if lowest is not None else counted.orderBy(F.desc("n"), "word").limit(most)


def score_texts(texts: DataFrame, text: str = "text", key: str = "doc_id", backoff: float = BACKOFF,
                min_count: int = MIN_COUNT, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """``key``, ``n_words``, ``log_score`` and ``mean_log_score`` of every text.

    The counts come from all ``texts``. Scores are natural logarithms, summed over a text's
    words, its first one following a mark for the start. A null text or one without words
    has 0 words, score 0 and a null mean. Keys are whole numbers; rows that repeat a key
    count as one text.
    """
    spark, parts = texts.sparkSession, shuffle_partitions(texts.sparkSession)
    lowered = texts.select(F.col(key).cast("bigint").alias("key"), F.lower(F.col(text)).alias("text"))
    folder = run_dir(spark, "word-counts")
    (lowered.select("text").mapInArrow(_count_words, "word bigint, n bigint")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder))
    counted = spark.read.parquet(folder)
    total = counted.where(F.col("word") != TEXT_START).agg(F.sum("n")).first()[0] or 1
    top = _most_frequent(counted, frequent_words).toArrow().sort_by("word")
    if not len(top):
        return lowered.select(F.col("key").alias(key), F.lit(0).cast("bigint").alias("n_words"),
                              F.lit(0.0).alias("log_score"), F.lit(None).cast("double").alias("mean_log_score"))
    frequent = spark.sparkContext.broadcast((top["word"].to_numpy().astype(np.uint64), top["n"].to_numpy()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1), BLOCK_BYTES):
                ids, bounds = _word_ids(block)
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                before, word = ids, np.append(ids[1:], np.uint64(TEXT_START))  # a last word precedes a start
                spread = np.where(_known_counts(frequent.value, before) > 0, mix(before * np.uint64(3) + word), mix(before))
                part = (spread % np.uint64(parts)).astype(np.uint16 if parts < 65536 else np.int64)
                order = np.argsort(part, kind="stable")
                part, before, word, row = part[order], before[order], word[order], row[order]
                edges = np.flatnonzero(np.diff(part)) + 1
                out = []
                for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(part)]):
                    if a < b:
                        turns = np.concatenate([[0], np.flatnonzero(np.diff(row[a:b])) + 1])
                        out.append({"part": int(part[a]), "before": _packed(before[a:b]), "word": _packed(word[a:b]),
                                    "texts": keys[block.first + row[a:b][turns]].astype("<i8").tobytes(),
                                    "sizes": np.diff(np.append(turns, b - a)).astype("<u4").tobytes()})
                if out:
                    yield pa.RecordBatch.from_pylist(out, _DEALT)

    def score(dealt: pa.Table) -> pa.Table:
        before, word = (np.concatenate([_unpacked(x.as_buffer()) for x in dealt[c]]) for c in ("before", "word"))
        texts = np.frombuffer(b"".join(dealt["texts"].to_pylist()), "<i8")
        texts, text = np.unique(np.repeat(texts, np.frombuffer(b"".join(dealt["sizes"].to_pylist()), "<u4")),
                                return_inverse=True)

        def counts(values: np.ndarray) -> np.ndarray:
            _, at, n = np.unique(values, return_inverse=True, return_counts=True)
            return n[at]

        together = counts(mix(before * np.uint64(0x9E3779B97F4A7C15) + word))
        seen, known = together >= min_count, _known_counts(frequent.value, word)
        context = _known_counts(frequent.value, before)
        rare = np.flatnonzero(context == 0)
        context[rare] = counts(before[rare])
        real = word != TEXT_START
        logs = real * np.log(np.where(seen, together / context, backoff * np.maximum(known, 1) / total))
        later = np.flatnonzero(real & ~seen & (known == 0))  # these still lack the word's own count
        return pa.table({
            "key": np.concatenate([texts, texts[text[later]]]),
            "word": pa.array(np.concatenate([np.zeros(len(texts), np.int64), word[later].astype(np.int64)])),
            "log_score": np.concatenate([np.bincount(text, logs, len(texts)), np.zeros(len(later))]),
            "n_words": np.concatenate([np.bincount(text[real], minlength=len(texts)), np.zeros(len(later), np.int64)])})

    folder = run_dir(spark, "bigram-scores")
    (lowered.mapInArrow(deal, "part int, before binary, word binary, texts binary, sizes binary")
     .groupBy("part").applyInArrow(score, "key bigint, word bigint, log_score double, n_words bigint")
     .write.option("compression", "zstd").parquet(folder))
    scored = spark.read.parquet(folder)
    backed = (scored.where(F.col("word") != TEXT_START).join(counted, "word")
              .select("key", F.log("n").alias("log_score"), F.lit(0).cast("bigint").alias("n_words")))
    empty = lowered.select("key", F.lit(0.0).alias("log_score"), F.lit(0).cast("bigint").alias("n_words"))
    sums = (scored.where(F.col("word") == TEXT_START).select("key", "log_score", "n_words")
            .unionAll(backed).unionAll(empty).groupBy("key")
            .agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score")))
    return sums.select(F.col("key").alias(key), "n_words", "log_score",
                       F.try_divide("log_score", "n_words").alias("mean_log_score"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bigram scores of all documents, by counts over all documents."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))
