"""Variable-capacity best-fit packing of texts into training sequences.

Several sequence lengths are permitted, each at its own cost. Texts, longest first, go to
the open sequence with the least room that still holds them. Where none does, a new one is
opened, of the length that costs least for each token that the remaining texts can fill it
with. In the end every sequence is cut down to the shortest permitted length that holds its
contents.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.ordered import short_batches
from sheetlake.llm.textbuf import text_blocks
from sheetlake.llm.tokenize import WordEncoder

CAPACITIES = (512, 1024, 2048, 4096)
# Texts packed together by one task, on average.
SHARD_TEXTS = 20_000
# The length at which attention costs as much as everything else in a sequence.
ATTENTION_LENGTH = 8192


def sequence_cost(capacity: int, attention_length: int = ATTENTION_LENGTH) -> float:
    """Relative cost of training on one sequence: its tokens, and attention between them."""
    return capacity * (1 + capacity / attention_length)


def split_long(lengths: np.ndarray, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces of at most ``largest`` tokens: text number, first token, length."""
    n = -(-lengths // largest)
    text = np.repeat(np.arange(len(lengths)), n)
    first = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * largest
    return text, first, np.minimum(lengths[text] - first, largest)


def _filling(room: int, free: list[int], lengths: int) -> list[tuple[int, int]]:
    """Pieces that fill a room, longest first: length and number. ``lengths`` has a bit for each free one."""
    taken = []
    while fitting := lengths & ((2 << room) - 1):
        n = fitting.bit_length() - 1
        taken.append((n, min(free[n], room // n)))
        room -= n * taken[-1][1]
        lengths = fitting ^ (1 << n)
    return taken


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...],
             costs: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces; gives each piece's bin and offset, and each bin's final capacity.

    Open bins are kept by the room they have left. The next larger room with an open bin is
    found by looking at the bits of one number, so a piece costs the same for any number of
    bins. Ties go to the bin opened last. What a new bin is expected to get is not counted on
    for the next ones.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    rooms, size, used = 0, [], []
    free = np.bincount(lengths, minlength=capacities[-1] + 1).tolist()
    left, free_lengths = free.copy(), sum(1 << n for n, count in enumerate(free) if count)

    def keep(n: int, count: int) -> None:
        nonlocal free_lengths
        if free[n] and not count:
            free_lengths ^= 1 << n
        free[n] = count

    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        left[n] -= 1
        keep(n, min(free[n], left[n]))
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            best = None
            for c in capacities:
                if c >= n:
                    filling = _filling(c - n, free, free_lengths)
                    cost = costs[c] / (n + sum(m * count for m, count in filling))
                    if best is None or cost < best[0]:
                        best = cost, c, filling
            _, room, filling = best
            for m, count in filling:
                keep(m, free[m] - count)
            b = len(size)
            size.append(room)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += n
        room -= n
        if room:
            open_bins[room].append(b)
            rooms |= 1 << room
    fit = np.searchsorted(capacities, used) if used else np.zeros(0, np.int64)
    return bins, offsets, np.array(capacities, np.int64)[fit]


def token_counts(tokenizer_path: str, spark: SparkSession) -> Callable[[Column], Column]:
    """A function of a text column: its number of tokens, with one to end the text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer.value)
        for batch in batches:
            yield pa.array([n + 1 for block in text_blocks(batch)
                            for n in encoder.count(block).tolist()], pa.int32())
            # Arrow keeps what it has freed, also while the worker waits for its next task.
            pa.default_memory_pool().release_unused()

    # Not deterministic for Spark, so that a filter on the counts does not tokenize once more.
    return F.arrow_udf(count, "int").asNondeterministic()


def pack(texts: DataFrame, n_tokens: Column, key: str = "doc_id",
         capacities: tuple[int, ...] = CAPACITIES, shard_texts: int = SHARD_TEXTS) -> DataFrame:
    """One row per piece of a text: where in which sequence it goes.

    Columns: ``key``, ``piece_start`` and ``piece_tokens`` (a text longer than the largest
    capacity goes in pieces of that size and a rest), ``sequence_id``, ``capacity`` of the
    sequence and ``offset`` in it. Texts are dealt into shards by a hash of the key and
    packed within their shard, so tasks stay the same size as the corpus grows. Texts with
    a null or no tokens need no room and are left out; repeated keys are packed like any
    other rows.
    """
    capacities = tuple(sorted(capacities))
    costs = {c: sequence_cost(c) for c in capacities}
    shards = max(1, -(-texts.count() // shard_texts))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("n", "descending"), ("key", "ascending")])
        text, first, length = split_long(shard["n"].to_numpy(), capacities[-1])
        bins, offset, capacity = best_fit(length, capacities, costs)
        number = shard["shard"][0].as_py() + shards * bins
        return pa.table({key: shard["key"].take(pa.array(text)), "piece_start": first,
                         "piece_tokens": length, "sequence_id": number,
                         "capacity": capacity[bins], "offset": offset})

    dealt = texts.select(F.col(key).alias("key"), n_tokens.cast("bigint").alias("n")).where("n > 0")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("key", "n"), F.lit(shards)))
    kind = texts.schema[key].dataType.simpleString()
    return dealt.groupBy("shard").applyInArrow(
        pack_shard, f"`{key}` {kind}, piece_start bigint, piece_tokens bigint, sequence_id bigint, "
                    "capacity bigint, offset bigint")


def pack_texts(spark: SparkSession, docs: DataFrame, root: str,
               tokenizer_path: str | None = None) -> DataFrame:
    """Pack whole texts by their number of tokens.

    Without a path, the tokenizer is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    short_batches(spark)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, token_counts(path, spark)(F.col("text")))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_texts(spark, spark.read.parquet(f"{root}/documents.parquet"), root)
