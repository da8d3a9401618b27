"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder of tables). What it returns is written as
Parquet and read back as the next one's documents, so a lost executor costs no more than
the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.llm.decontaminate import drop_contaminated
from sheetlake.llm.language import keep_known_languages
from sheetlake.llm.neardup import keep_one_of_each
from sheetlake.llm.packing import pack_texts
from sheetlake.llm.toxicity import drop_toxic
from sheetlake.session import run_dir

STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the table of documents through all stages; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
