"""Token ids of a corpus stored as Huffman-coded segments, in ascending key order.

The store is a folder of Parquet files, written and committed by Spark on any file system
it knows. Each row is a segment of about ``SEGMENT_BYTES``: whole texts in key order, with
its code and its block offsets, so that a segment can be read without any other.

A segment is: the numbers of texts, blocks, words and code bytes (little-endian 32-bit
integers, as all but the codes are); the deflated code lengths; each text's key (64 bits),
its number of ids and of words; each block's bit offset in its text; then the codes, as
big-endian 32-bit words.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlake.llm import huffman
from sheetlake.llm.ordered import key_bounds, shuffle_partitions
from sheetlake.llm.textbuf import text_blocks
from sheetlake.llm.tokenize import WordEncoder, encode_texts
from sheetlake.session import run_dir

SEGMENT_BYTES = 4 << 20
# Ids coded at a time, in bytes.
CODED_BYTES = 2 << 20
END_ID = 1


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a partition has each id."""
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0), CODED_BYTES):
            total += np.bincount(np.frombuffer(block.data, "<u2"), minlength=len(total))
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def _segment(rows: list[tuple], packed_code: bytes) -> bytes:
    keys, n_ids, marks, words = zip(*rows)
    head = [len(keys), sum(map(len, marks)) // 4, sum(map(len, words)) // 4, len(packed_code)]
    return b"".join([np.array(head, "<u4").tobytes(), packed_code, np.array(keys, "<i8").tobytes(),
                     np.array(n_ids, "<u4").tobytes(),
                     np.array([len(w) // 4 for w in words], "<u4").tobytes(), *marks, *words])


def read_segment(segment: bytes, tables: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A segment's keys, numbers of ids and ids; ``tables`` keeps the last decoding table."""
    n, n_marks, n_words, n_code = np.frombuffer(segment, "<u4", 4).tolist()
    at, parts = 16 + n_code, []
    for kind, count in (("<i8", n), ("<u4", n), ("<u4", n), ("<u4", n_marks), (">u4", n_words)):
        parts.append(np.frombuffer(segment, kind, count, at))
        at += parts[-1].nbytes
    keys, n_ids, sizes, marks, words = parts
    code = bytes(segment[16:16 + n_code])
    if code not in tables:
        tables.clear()
        tables[code] = huffman.decoding_table(np.frombuffer(zlib.decompress(code), np.uint8))
    n_ids, sizes = n_ids.astype(np.int64), sizes.astype(np.int64)
    return keys, n_ids, huffman.decode(words, np.cumsum(sizes) - sizes, n_ids, marks, tables[code])


def write_tokens(texts: DataFrame, folder: str, tokenizer_path: str, text: str = "text",
                 key: str = "doc_id", end_id: int = END_ID) -> None:
    """Tokenize every whole text and store the ids under ``folder`` in ascending key order.

    ``key`` is a whole number and unique; ``tokenizer_path`` is a tokenizer file of at most
    65,536 ids, read here and sent to the tasks. Each text ends with ``end_id``; a null is
    an empty text, with that id alone. The code comes from the counts of all ids. Texts are
    tokenized once, into a table beside the store.
    """
    spark = texts.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer.value)
        for batch in batches:
            yield encode_texts(encoder, batch, end_id, "<u2")

    staged = run_dir(spark, "token-ids")
    (texts.select(F.col(key).alias("key"), F.arrow_udf(tokenize, "binary")(text).alias("ids"))
     .write.option("compression", "zstd").parquet(staged))
    ids = spark.read.parquet(staged)
    totals = (ids.select("ids").mapInArrow(_count_ids, "id bigint, n bigint")
              .groupBy("id").agg(F.sum("n")).collect())  # a row per id of the vocabulary
    counts = np.zeros(1 << 16, np.int64)
    for i, n in totals:
        counts[i] = n
    lengths = huffman.code_lengths(counts)
    code, packed = huffman.codes(lengths), zlib.compress(lengths.tobytes())
    parts = shuffle_partitions(spark)
    bounds = key_bounds(ids, "key", parts)

    def encode(keys: pa.Array, ids: pa.Array) -> pa.Array:
        n_ids, marks, words = [], [], []
        for block in text_blocks(ids, CODED_BYTES):
            first = block.offsets // 2
            coded, word, offsets = huffman.encode(np.frombuffer(block.data, "<u2"), first, lengths, code)
            n = np.diff(first)
            mark = np.concatenate([[0], np.cumsum((n + huffman.BLOCK_IDS - 1) // huffman.BLOCK_IDS)])
            coded, offsets = coded.tobytes(), offsets.astype("<u4").tobytes()
            n_ids += n.tolist()
            words += [coded[4 * a:4 * b] for a, b in zip(word[:-1], word[1:])]
            marks += [offsets[4 * a:4 * b] for a, b in zip(mark[:-1], mark[1:])]
        part = np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right")
        return pa.StructArray.from_arrays(
            [pa.array(part, pa.int32()), pa.array(n_ids, pa.int64()), pa.array(marks, pa.binary()),
             pa.array(words, pa.binary())], ["part", "n_ids", "marks", "words"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, rows, size = TaskContext.get().partitionId(), 0, [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "n_ids": sum(r[1] for r in rows),
                "segment": _segment(rows, packed)}], schema)

        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append(r)
                size += len(r[3]) + len(r[2]) + 16
                if size >= SEGMENT_BYTES:
                    yield row()
                    start, rows, size = start + sum(r[1] for r in rows), [], 0
        if rows:
            yield row()

    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                        ("segment", pa.binary())])
    coded = F.arrow_udf(encode, "part int, n_ids bigint, marks binary, words binary")
    (ids.select("key", coded("key", "ids").alias("coded")).select("key", "coded.*")
     .repartitionById(parts, "part").sortWithinPartitions("key")
     .select("key", "n_ids", "marks", "words")
     .mapInArrow(pack, "part int, start bigint, n_ids bigint, segment binary")
     .write.option("compression", "uncompressed").parquet(folder))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a store: ``key``, ``start`` (ids of all texts before), ``n_tokens``, ``ids_crc32``.

    The checksum covers a text's ids as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(folder)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict = {}
        for batch in batches:
            for start, segment in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, n_ids, ids = read_segment(segment.as_buffer(), tables)
                ends, data = np.cumsum(n_ids), memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), n_ids.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(start + ends - n_ids, pa.int64()),
                     pa.array(n_ids, pa.int64()), pa.array(sums, pa.int64())],
                    ["key", "start", "n_tokens", "ids_crc32"])

    return (stored.join(F.broadcast(offsets), "part")  # a row per file
            .select((F.col("start") + F.col("before")).alias("start"), "segment")
            .mapInArrow(decode, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def store_document_tokens(spark: SparkSession, root: str,
                          tokenizer_path: str | None = None) -> DataFrame:
    """Store the token ids of all documents, then read every document's ids back.

    Without a path, the tokenizer is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.
    """
    folder = run_dir(spark, "tokens")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(f"{root}/documents.parquet"), folder, path)
    return read_tokens(spark, folder).withColumnRenamed("key", "doc_id")
