"""Toxicity scores by a factorization machine over hashed terms.

Terms are a text's words and their first letters, so that an inflected insult is known by
its stem. Besides a weight for each term, the machine learns a short vector for each; the
products of those vectors weigh every pair of terms, such as an insult together with the
mention of a group, which additive weights miss.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.folds import held_out
from sheetlake.llm.ordered import short_batches
from sheetlake.llm.textbuf import WORD_BYTES, Block, SpanHasher, runs, text_blocks

STEMS = (4, 5, 6, 7)
FACTORS = 8
# Labelled texts learned from, at most, of each of the two labels.
ROWS_PER_LABEL = 2000
# Terms that the machine keeps: those that tell the labels apart best, then the most common.
MAX_TERMS = 2000
REJECT_FROM = 0.7


class ToxicityModel(NamedTuple):
    """Sorted hashes of the kept terms with their weights and vectors, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 32-bit hash of every word and stem of a block."""
    starts, ends = runs(WORD_BYTES[block.data], block.offsets)
    row = np.searchsorted(block.offsets, starts, side="right") - 1
    span = SpanHasher(block.data)
    rows, hashes = [row], [span(starts, ends)]
    for n in STEMS:
        longer = ends - starts > n
        rows.append(row[longer])
        hashes.append(span(starts[longer], starts[longer] + n) + np.uint64(n << 32))
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(32)).astype(np.uint32)


def _distinct(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(rows.astype(np.uint64) << np.uint64(32) | terms)
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _term_sets(texts: pa.Array) -> pa.Array:
    """The distinct terms of each text, packed."""
    out = []
    for block in text_blocks(texts):
        rows, terms = _distinct(*_terms(block))
        bounds = np.searchsorted(rows, np.arange(block.last - block.first + 1))
        out += [terms[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array(out, pa.binary())


def _chosen_terms(sets: list[np.ndarray], labels: np.ndarray, most: int) -> np.ndarray:
    """Terms whose share differs most between the labels, over 3 error units, then the most common.

    A common term that is as frequent in either label may still matter together with another.
    """
    terms, at = np.unique(np.concatenate([*sets, np.zeros(0, np.uint32)]), return_inverse=True)
    label = np.repeat(labels, [len(s) for s in sets])
    one, both = np.bincount(at, label, len(terms)), np.bincount(at, minlength=len(terms))
    n, n1 = len(labels), labels.sum()
    expected = both * n1 / n
    spread = np.sqrt(expected * (1 - n1 / n) * np.maximum(1 - both / n, 1 / n)) + 1e-9
    strength = np.where(both >= 3, np.abs(one - expected) / spread, 0)
    order = np.lexsort((terms, -both, -np.where(strength > 3, strength, 0)))
    return np.sort(terms[order[:most]][both[order[:most]] >= 3])


def _fit(x: np.ndarray, y: np.ndarray, epochs: int,
         seed: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights, vectors and bias by stochastic gradient descent on the logistic loss."""
    rng = np.random.default_rng(seed)
    w = np.zeros(x.shape[1], np.float32)
    v = rng.normal(0, 0.02, (x.shape[1], FACTORS)).astype(np.float32)
    b = np.zeros(1, np.float32)
    seen = [np.full_like(p, 1e-6) for p in (w, v, b)]
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in np.array_split(order, -(-len(order) // 64)):
            part = x[at]
            xv = part @ v
            logit = b + part @ w + 0.5 * ((xv ** 2).sum(1) - part @ (v ** 2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[at]) / len(at)
            steps = (part.T @ error + 1e-5 * w,
                     part.T @ (xv * error[:, None]) - v * (part.T @ error)[:, None] + 1e-4 * v,
                     error.sum(keepdims=True))
            for value, step, square in zip((w, v, b), steps, seen):
                square += step * step
                value -= 0.1 * step / np.sqrt(square)
    return w, v, float(b[0])


def train_toxicity_model(texts: DataFrame, labels: DataFrame, text: str = "text",
                         label: str = "toxic", key: str = "doc_id",
                         rows_per_label: int = ROWS_PER_LABEL, max_terms: int = MAX_TERMS,
                         epochs: int = 40, seed: int = 11) -> ToxicityModel:
    """Learn from a bounded sample of labelled whole texts, as many of either label.

    ``labels`` has 0 or 1 for some keys of ``texts``; null labels and texts are not used.
    Scores are probabilities for texts of which about as many are toxic as in that sample.
    Without any labelled text, every score is one half.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("y"))
    draw = F.xxhash64(F.col(key), F.lit("toxicity sample"))
    clean, toxic = (known.where(F.col("y") == y).orderBy(draw, key).limit(rows_per_label)
                    for y in (0, 1))
    sets = F.arrow_udf(_term_sets, "binary")
    rows = (texts.where(F.col(text).isNotNull()).select(key, text)
            .join(F.broadcast(clean.unionAll(toxic)), key)  # at most 2 * rows_per_label keys
            .select(key, "y", sets(F.lower(F.col(text))).alias("terms")).collect())
    if not rows:
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), np.zeros((0, FACTORS)), 0.0)
    rows.sort(key=lambda r: (r[key], r["terms"]))
    found, y = [np.frombuffer(r["terms"], np.uint32) for r in rows], np.array([r["y"] for r in rows])
    terms = _chosen_terms(found, y, max_terms)
    x = np.zeros((len(rows), len(terms)), np.float32)
    for i, s in enumerate(found):
        x[i, np.isin(terms, s)] = 1
    return ToxicityModel(terms, *_fit(x, y, epochs, seed))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability (0 to 1) that a whole text is toxic; a null counts as an empty text."""
    known = np.zeros(1 << 20, bool)
    known[model.terms >> np.uint32(12)] = True

    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for block in text_blocks(texts):
            rows, terms = _terms(block)
            near = known[terms >> np.uint32(12)]
            rows, terms = _distinct(rows[near], terms[near])
            at = np.searchsorted(model.terms, terms)
            hit = np.append(model.terms, np.uint32(0))[at] == terms if len(terms) else at > 0
            hit &= at < len(model.terms)
            rows, at, n = rows[hit], at[hit], block.last - block.first
            logit = model.bias + np.bincount(rows, model.weights[at], n)
            for v in model.vectors.T:
                logit += 0.5 * (np.bincount(rows, v[at], n) ** 2 - np.bincount(rows, v[at] ** 2, n))
            out.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        return pa.array(np.concatenate(out), pa.float64())

    return F.arrow_udf(score, "double")(F.lower(text))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = train_toxicity_model(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the model, learned from the table of labels, does not call toxic; all, without labels."""
    short_batches(spark)
    model = train_toxicity_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity_score(model, F.col("text")) < REJECT_FROM)
