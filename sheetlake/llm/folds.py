"""The split of documents into those a model may learn from and those held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """True for a fixed third of the keys, chosen by the CRC-32 of the key as text."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1
