"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its hashed character n-grams; a linear softmax on
that mean gives the languages. The model trains in numpy on a bounded, documented sample
of labelled texts. As mean and softmax layer are both linear, embeddings and layer are
multiplied out after training, so that scoring adds up one small row per n-gram.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.folds import held_out
from sheetlake.llm.ordered import short_batches
from sheetlake.llm.textbuf import Block, sums, text_blocks

UNDETERMINED = "und"
BUCKETS = 1 << 15
ORDERS = (1, 2, 3, 4)
DIMENSIONS = 16
# Labelled texts taken per language, at most; languages with fewer give all they have.
ROWS_PER_LANGUAGE = 400
# Share of wrong answers tolerated among accepted texts.
MAX_ERROR = 0.02


class LanguageModel(NamedTuple):
    """Languages, their logits per n-gram bucket (last row: no n-gram), biases and threshold.

    The last column of ``logits`` is 1 for each bucket, so its sum counts the n-grams.
    """

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    threshold: float


def _subwords(block: Block) -> list[np.ndarray]:
    """For each order, the bucket of the n-gram that starts at each byte, or ``BUCKETS``."""
    data = block.data
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    text = np.where(letter, data, np.uint8(32)).astype(np.uint32)
    room = np.repeat(block.offsets[1:], np.diff(block.offsets)) - np.arange(len(data))
    code, some, out = np.zeros(len(data), np.uint32), np.zeros(len(data), bool), []
    for n in range(1, max(ORDERS) + 1):
        code[:len(data) - n + 1] += text[n - 1:] << np.uint32(8 * (n - 1))
        some[:len(data) - n + 1] |= letter[n - 1:]
        if n in ORDERS:
            bucket = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(17)
            out.append(np.where(some & (room >= n), bucket, np.uint32(BUCKETS)))
    return out


def _counts(texts: pa.Array) -> pa.Array:
    """Each text's distinct buckets and how often they occur, as packed 32-bit pairs."""
    out = []
    for block in text_blocks(texts):
        ids = _subwords(block)
        for a, b in zip(block.offsets[:-1], block.offsets[1:]):
            count = np.bincount(np.concatenate([x[a:b] for x in ids]), minlength=BUCKETS + 1)[:BUCKETS]
            found = np.flatnonzero(count)
            out.append(np.stack([found, count[found]]).astype(np.uint32).tobytes())
    return pa.array(out, pa.binary())


def _sample(labelled: DataFrame, text: str, lang: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` texts of each language, chosen by a hash of the key."""
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = labelled.groupBy(F.col(lang).alias("lang")).count().collect()  # a row per language
    if not sizes:
        return labelled.limit(0)
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, rows / r["count"]))])
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(draw < share[F.col(lang)]).limit(2 * rows * len(sizes))


def _fit(rows: list[tuple[str, np.ndarray]], languages: list[str], epochs: int,
         seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings times softmax layer (buckets by languages), and the biases."""
    rng = np.random.default_rng(seed)
    target = np.array([languages.index(lang) for lang, _ in rows])
    emb = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    seen = [np.full_like(x, 1e-8) for x in (emb, layer, bias)]
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for picked in np.array_split(order, -(-len(order) // 32)):
            x = np.zeros((len(picked), BUCKETS), np.float32)
            for i, r in enumerate(picked):
                ids, count = rows[r][1]
                x[i, ids] = count / max(1, count.sum())
            hidden = x @ emb
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(picked)), target[picked]] -= 1
            error /= len(picked)
            steps = (x.T @ (error @ layer.T), hidden.T @ error, error.sum(0))
            for value, step, square in zip((emb, layer, bias), steps, seen):
                square += step * step
                value -= 0.1 * step / np.sqrt(square)
    return emb @ layer, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _calibrate(logits: np.ndarray, target: np.ndarray, max_error: float) -> tuple[float, float]:
    """The scale that makes probabilities honest, and the least probability to accept."""
    right = np.arange(len(target)), target
    scales = 2.0 ** np.arange(-4, 4.5, 0.5)
    scale = min(scales, key=lambda s: -np.log(_softmax(logits * s)[right] + 1e-9).mean())
    p = _softmax(logits * scale)
    order = np.argsort(-p.max(axis=1), kind="stable")
    wrong = np.cumsum(p.argmax(axis=1)[order] != target[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(wrong <= max_error)
    if len(good) == len(order) or good[-1:] == len(order) - 1:
        return scale, 0.0
    return scale, float(p.max(axis=1)[order[good[-1]]]) if len(good) else 1.0


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", rows_per_language: int = ROWS_PER_LANGUAGE,
                         max_error: float = MAX_ERROR, epochs: int = 12,
                         seed: int = 7) -> LanguageModel:
    """Learn the languages of ``lang`` from a bounded sample of whole texts.

    A fifth of the sample is kept from training to calibrate the scores and to set the
    threshold under which a text is rejected: the lowest at which at most ``max_error`` of
    the accepted texts are wrong. Rows with a null text or label are not used. Without any
    labelled text, the model knows no language and accepts every text as undetermined.
    """
    counts = F.arrow_udf(_counts, "binary")
    sample = [(r[0], np.frombuffer(r[1], np.uint32).reshape(2, -1)) for r in
              _sample(labelled, text, lang, key, rows_per_language)
              .select(F.col(lang), counts(F.lower(F.col(text)))).collect()]
    if not sample:
        return LanguageModel([], np.zeros((BUCKETS + 1, 1), np.float32), np.zeros(0), 0.0)
    sample.sort(key=lambda r: (r[0], r[1].tobytes()))
    languages = sorted({r[0] for r in sample})
    order = np.random.default_rng(seed).permutation(len(sample))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    table, bias = _fit([sample[i] for i in used], languages, epochs, seed)
    scale, threshold = 1.0, 0.0
    if len(held):
        logits = np.stack([table[i].T @ (n / max(1, n.sum())) + bias
                           for i, n in (sample[h][1] for h in held)])
        scale, threshold = _calibrate(logits, np.array([languages.index(sample[h][0]) for h in held]),
                                      max_error)
    table = np.hstack([table * scale, np.ones((BUCKETS, 1))])
    return LanguageModel(languages, np.vstack([table, np.zeros(table.shape[1])]).astype(np.float32),
                         bias * scale, threshold)


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``accepted`` for a whole text.

    A null text, or one without any letter, is ``und`` with score 0 and not accepted.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("accepted"))

    def predict(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for block in text_blocks(texts):
            total = sum(sums(model.logits[ids], block.offsets) for ids in _subwords(block))
            p = _softmax(total[:, :-1] / np.maximum(total[:, -1:], 1) + model.bias)
            best.append(p.argmax(axis=1))
            score.append(p.max(axis=1))
        best, score = (np.concatenate(x) if x else np.zeros(0) for x in (best, score))
        names = pa.array(model.languages).take(pa.array(best, pa.int32()))
        return pa.StructArray.from_arrays([names, pa.array(score, pa.float64())], ["lang", "score"])

    found = F.arrow_udf(predict, "lang string, score double")(F.lower(text))
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(letters, found["lang"]).otherwise(UNDETERMINED).alias("lang_pred"),
                    F.when(letters, found["score"]).otherwise(0.0).alias("score"),
                    (letters & (found["score"] >= model.threshold)).alias("accepted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        predict_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the model knows, learned from their own labels; all, without labels."""
    short_batches(spark)
    return docs.where(predict_language(train_language_model(docs), F.col("text"))["accepted"])
