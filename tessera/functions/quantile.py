"""Exact percentiles without gathering the data in one place.

``percentile`` in Spark is exact but buffers every distinct value of a group in one
aggregation buffer; a global percentile over a fact table then ends in one task.
Here the k-th order statistic is found by histogram refinement: each round counts
the values of the current band in a fixed number of equal-width buckets (a partial
aggregation with at most ``buckets`` groups), keeps the bucket that holds rank k and
narrows the band to that bucket's [min, max]. A band small enough to sort is finished
by a bounded top-k. The driver only ever sees bucket counts.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _kth(vals: DataFrame, k: int, lo: float, hi: float, below: int, n_band: int, buckets: int, small_band: int) -> float:
    """The k-th smallest value (0-based, over all values) knowing ``below`` values lie under ``lo``."""
    v = F.col("v")
    while True:
        if lo == hi:
            return lo
        band = vals.where(v.between(lo, hi))
        if n_band <= small_band:
            rows = band.orderBy("v").limit(k - below + 1).collect()
            return rows[k - below].v
        width = (hi - lo) / buckets
        bucket = F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).alias("b")
        hist = (
            band.groupBy(bucket)
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
            .orderBy("b")
            .collect()
        )
        cum = below
        for row in hist:
            if cum + row.c > k:
                lo, hi, below, n_band = row.mn, row.mx, cum, row.c
                break
            cum += row.c


def kth_smallest(df: DataFrame, column: str, k: int, buckets: int = 1024, small_band: int = 50_000) -> float | None:
    """The k-th smallest (0-based) non-null value of ``column``; None when fewer values."""
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        if k >= stats.n:
            return None
        return float(_kth(vals, k, stats.lo, stats.hi, 0, stats.n, buckets, small_band))
    finally:
        vals.unpersist()


def exact_percentile(
    df: DataFrame, column: str, p: float, buckets: int = 1024, small_band: int = 50_000
) -> float | None:
    """Continuous percentile ``p`` of the non-null values of ``column`` (linear
    interpolation between order statistics, as SQL ``percentile_cont``); None if empty."""
    if not 0.0 <= p <= 1.0:
        raise ValueError("p must lie in [0, 1]")
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        n = stats.n
        if n == 0:
            return None
        pos = p * (n - 1)
        k = int(math.floor(pos))
        frac = pos - k
        v_lo = _kth(vals, k, stats.lo, stats.hi, 0, n, buckets, small_band)
        if frac == 0.0:
            return float(v_lo)
        nxt = vals.agg(
            F.count_if(F.col("v") <= v_lo).alias("at_or_below"),
            F.min(F.when(F.col("v") > v_lo, F.col("v"))).alias("next_v"),
        ).first()
        v_hi = v_lo if nxt.at_or_below > k + 1 else nxt.next_v
        return float(v_lo + frac * (v_hi - v_lo))
    finally:
        vals.unpersist()
