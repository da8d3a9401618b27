"""Exact percentage arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_up(n: Column, d: Column) -> Column:
    """``100 * n / d`` rounded half away from zero to 2 decimals, as a double.

    Computed in integers so ties round exactly: round(100 n / d, 2) equals
    sign(n) * floor((|n| * 20000 + d) / (2 d)) / 100. NULL when ``d`` is 0 or NULL.
    """
    n = n.cast("long")
    d = d.cast("long")
    num = F.abs(n) * F.lit(20000) + d
    den = d * F.lit(2)
    quotient = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(d > 0, (F.signum(n) * quotient).cast("double") / F.lit(100.0))
