"""Exact percentiles, repeatable samples and hash splits against NumPy."""

from __future__ import annotations

import numpy as np

from tessera.functions.quantile import exact_percentile, kth_smallest
from tessera.operators.sampling import hash_split, repeatable_sample


def test_exact_percentile_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.uniform(10, 10000, 5000), 2).tolist() + [500.0] * 300 + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "amount double")
    clean = np.array([v for v in values if v is not None])
    for p in (0.0, 0.1, 0.5, 0.9, 0.999, 1.0):
        got = exact_percentile(df, "amount", p, buckets=16, small_band=50)
        assert abs(got - float(np.quantile(clean, p))) < 1e-9
    assert kth_smallest(df, "amount", 10_000) is None


def test_repeatable_sample_exact_size_and_stable(spark):
    rows = [(i % 50, f"v{i % 77}") for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string")
    s1 = repeatable_sample(df, 1000).collect()
    s2 = repeatable_sample(df.repartition(7), 1000).collect()
    assert len(s1) == 1000
    assert sorted(s1) == sorted(s2)
    assert repeatable_sample(df, 5000).count() == 3000


def test_hash_split_shares_and_stability(spark):
    df = spark.range(20000).selectExpr("id", "id % 13 AS g")
    split = hash_split(df, {"train": 0.8, "validation": 0.1, "test": 0.1})
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert abs(counts["train"] / 20000 - 0.8) < 0.02
    again = hash_split(df.repartition(5), {"train": 0.8, "validation": 0.1, "test": 0.1})
    assert sorted(split.collect()) == sorted(again.collect())
