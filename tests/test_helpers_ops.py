"""Generic operators: synthetic fact, reshuffle, tagged union, stream-to-table, fan-out."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.operators.sampling import reshuffle, tagged_union


def test_reshuffle_and_tagged_union(spark):
    df = spark.range(100).withColumn("v", F.col("id") * 2)
    out = reshuffle(df, 4)
    assert out.rdd.getNumPartitions() == 4 and sorted(out.collect()) == sorted(df.collect())
    both = tagged_union({"a": df, "b": df.select("id")})
    assert both.where("source = 'b'").count() == 100 and both.where("source = 'b' AND v IS NOT NULL").count() == 0
