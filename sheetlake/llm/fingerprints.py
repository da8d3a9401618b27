"""Merkle fingerprints of texts: equal roots mean equal texts, differing branches show edits.

A text is a tree of sections, paragraphs (its lines) and phrases. Sections end after
paragraphs, and phrases after words, that are chosen by their own hash, so an edit changes
the branches it touches and no others. The root digests the sections' digests, and those
their paragraphs'. A fingerprint is the root followed by the phrases, five characters each,
with ``,`` between paragraphs and ``;`` between sections.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.ordered import key_bounds, shuffle_partitions
from sheetlake.llm.textbuf import SpanHasher, text_blocks, words

# One in so many words ends a phrase, and one in so many paragraphs a section.
PHRASE_WORDS = 6
SECTION_PARAGRAPHS = 8
_DIGITS = np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_", np.uint8)
_WIDTH = 5
_ROOT = 32


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text; a null is an empty text."""
    out = []
    for block in text_blocks(texts):
        found, data = words(block), block.data
        line_ends = np.flatnonzero(data == 10)
        last = found.ends[found.hashes % np.uint64(PHRASE_WORDS) == 0]
        edges = np.unique(np.concatenate([last, line_ends, line_ends + 1, block.offsets]))
        starts, ends = edges[:-1], edges[1:]
        text = (data[starts] != 10) if len(starts) else np.zeros(0, bool)
        starts, ends = starts[text], ends[text]
        hashes = SpanHasher(data)(starts, ends)
        digits = [_DIGITS[(hashes >> np.uint64(6 * i + 20) & np.uint64(63)).astype(np.int64)]
                  for i in range(_WIDTH)]
        phrases = np.stack(digits, axis=1).tobytes().decode() if len(starts) else ""
        raw = data.tobytes()
        for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            breaks = line_ends[np.searchsorted(line_ends, a):np.searchsorted(line_ends, b)].tolist()
            at = np.searchsorted(starts, [a, *breaks, b]).tolist()
            sections, section, digests = [], [], b""
            tops = b""
            for k, (first, end) in enumerate(zip([a, *(x + 1 for x in breaks)], [*breaks, b])):
                digest = sha256(raw[first:end]).digest()
                section.append(phrases[_WIDTH * at[k]:_WIDTH * at[k + 1]])
                digests += digest
                if digest[0] % SECTION_PARAGRAPHS == 0 or k == len(breaks):
                    sections.append(",".join(section))
                    tops += sha256(digests).digest()
                    section, digests = [], b""
            out.append(sha256(tops).hexdigest()[:_ROOT] + ";" + ";".join(sections))
    return out


def _phrases(fingerprint: str) -> Counter:
    text = fingerprint[_ROOT:].replace(",", "").replace(";", "")
    return Counter([text[i:i + _WIDTH] for i in range(0, len(text), _WIDTH)])


def likeness(one: str, other: str) -> float:
    """Share of phrases that two texts have in common, from their fingerprints: 0 to 1."""
    if one[:_ROOT] == other[:_ROOT]:
        return 1.0
    a, b = _phrases(one), _phrases(other)
    total = a.total() + b.total()
    return 2 * sum(min(n, b[p]) for p, n in a.items() if p in b) / total if total else 0.0


def edited_paragraphs(old: str, new: str) -> list[tuple[int, int]]:
    """Section and paragraph numbers in ``new`` whose branch ``old`` doesn't have."""
    if old[:_ROOT] == new[:_ROOT]:
        return []
    known = {s: s.split(",") for s in old[_ROOT + 1:].split(";")}
    paragraphs = {p for s in known.values() for p in s}
    return [(i, j) for i, s in enumerate(new[_ROOT + 1:].split(";")) if s not in known
            for j, p in enumerate(s.split(",")) if p not in paragraphs]


def with_next(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Rows ``key``, ``text``, ``guest`` in partitions of falling keys.

    Each partition ends with a guest: the row that follows its last one in the whole table,
    or the table's first row after the very last. Keys are whole numbers and unique.
    """
    parts = shuffle_partitions(texts.sparkSession)
    bounds = key_bounds(texts, key, parts)

    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), "right"), pa.int32())

    part = F.arrow_udf(place, "int")(F.col(key))
    tops = sorted(texts.select(key, part.alias("part")).groupBy("part").agg(F.max(key)).collect())
    above = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    def places(keys: pa.Array) -> pa.Array:
        own = place(keys).to_pylist()
        return pa.array([[p, -1 - above[k]] if k in above else [p] for k, p in zip(keys.to_pylist(), own)],
                        pa.list_(pa.int32()))

    placed = texts.select(F.col(key).alias("key"), F.col(text).alias("text"),
                          F.explode(F.arrow_udf(places, "array<int>")(F.col(key))).alias("part"))
    return (placed.select("key", "text", (F.col("part") < 0).alias("guest"),
                          F.when(F.col("part") < 0, -1 - F.col("part")).otherwise(F.col("part")).alias("part"))
            .repartitionById(parts, "part")
            .sortWithinPartitions("guest", F.desc("key")).select("key", "text", "guest"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row, its edited text and the row after it."""
    held = None
    for batch in batches:
        for block in text_blocks(batch.column(1), 4 << 20):
            rows = batch.slice(block.first, block.last - block.first)
            if held is not None:
                rows = pa.concat_batches([held, rows])
            held = rows.slice(rows.num_rows - 1)
            if rows.num_rows == 1:
                continue
            own = fingerprints(rows.column(1))
            texts = [t or "" for t in rows.column(1).to_pylist()]
            edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:])]
            edited_prints = fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays([
                rows.column(0).slice(0, len(edited)),
                pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([sha256(t.encode()).hexdigest() for t in edited]),
                pa.array(own[:-1]), pa.array(edited_prints),
                pa.array(map(likeness, own, edited_prints), pa.float64()),
                pa.array(map(likeness, own, own[1:]), pa.float64())],
                ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"])


def compare_with_edits(texts: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every text and its edited form, and compare.

    The edited form has the last half of a text replaced by as much of the start of the next
    one, in order of falling keys; the first follows the last. A null is an empty text. Two
    different texts without any phrase in common, or of which one is empty, have likeness 0.
    """
    return (with_next(texts, key, text)
            .mapInArrow(_compare, "key bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double")
            .withColumnRenamed("key", key))


def compare_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its edited form."""
    return compare_with_edits(spark.read.parquet(f"{root}/documents.parquet"))
