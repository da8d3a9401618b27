"""Dividing rows into key ranges of about equal size, without sampling the rows twice."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python in batches of at most ``rows``, from now on in this session.

    Spark's own 10,000 whole documents, held once by Spark and again by each Python worker,
    are a good part of a small executor's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    given = int(spark.conf.get(name))
    if not 0 < given <= rows:
        spark.conf.set(name, str(rows))


def key_bounds(rows: DataFrame, key: str, parts: int) -> np.ndarray:
    """Up to ``parts - 1`` rising whole-number keys that divide the rows about evenly.

    A row belongs to range ``np.searchsorted(bounds, key, side="right")``.
    """
    shares = [i / parts for i in range(1, parts)]
    found = rows.agg(F.percentile_approx(key, shares or [0.5], 100 * parts)).first()[0]
    return np.unique(np.array(found or [], np.int64)) if shares else np.zeros(0, np.int64)
