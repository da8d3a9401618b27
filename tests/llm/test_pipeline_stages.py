"""The stages from raw documents to packed sequences, on documents made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sheetlake.llm import language, neardup, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _draw(rng: random.Random, words: list[str], n: int) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    question = "If a train leaves at 9 and travels 120 km in 2 hours what is its speed in km per hour on the way to Bern"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4])
def test_a_stage_takes_an_empty_table(spark, lake, name, stage):
    docs = spark.createDataFrame([], DOCS)
    found = stage(spark, docs, lake)
    assert found.columns == docs.columns and found.count() == 0


def test_without_labels_all_documents_stay(spark, lake):
    docs = spark.createDataFrame([(1, "some text", None, "a", 9), (2, None, None, "a", 0)], DOCS)
    assert toxicity.drop_toxic(spark, docs, lake).count() == 2
    assert language.keep_known_languages(spark, docs, lake).count() == 2


def test_documents_without_an_id_and_repeated_rows_are_kept_once(spark, lake):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(500)]
    one, other, third, fourth = (_draw(rng, words, 60) for _ in range(4))
    rows = [(None, one), (None, one), (None, other), (5, third), (5, third), (5, fourth), (6, third), (7, other + " end")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], DOCS)
    kept = sorted((r.text, r.doc_id) for r in neardup.keep_one_of_each(spark, docs, lake).collect())
    assert [t for t, _ in kept if not t.startswith(other)] == sorted([one, third, fourth])
    assert sum(t.startswith(other) for t, _ in kept) == 1


def test_toxicity_learns_what_only_two_words_together_tell(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(40)]
    rows = []
    for i in range(1600):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        text = _draw(rng, words, 8).split() + ["insult"] * a + ["group"] * b
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(a != b)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learn = docs.where("doc_id % 4 > 0")
    model = toxicity.train_toxicity_model(learn, learn.select("doc_id", "toxic"))
    tested = docs.where("doc_id % 4 = 0").select("toxic", toxicity.toxicity_score(model, F.col("text")).alias("s")).toPandas()
    assert np.mean((tested.s > 0.5) == (tested.toxic == 1)) > 0.8
