"""Join strategies with a checked broadcast.

A side is broadcast only after measuring its rows and bytes, so what goes to
every executor is proven small at run time. The side is materialized once with a
reliable checkpoint before it is counted, so the count and the join read the
same stored rows instead of computing an aggregate over the big input twice.
Past the bound the join stays a shuffle join, and adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.session import ensure_checkpoint_dir

# Largest side, in rows and in bytes of its values, that is shipped to every executor.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def measured_small(stored: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when a materialized side is within both bounds; bytes are those of its JSON text."""
    rows, size = stored.agg(F.count(F.lit(1)), F.sum(
        F.octet_length(F.to_json(F.struct(*stored.columns))).cast("long"))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS, stored: bool = False) -> DataFrame:
    """Join ``big`` with a side expected to be small, broadcasting it only if it fits.

    ``stored`` says ``small`` is already materialized (see :func:`materialize`).
    """
    if not stored:
        small = materialize(small)
    joined = big.join(F.broadcast(small) if measured_small(small, max_rows) else small, on, how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined.select(*big.columns)
    return joined
