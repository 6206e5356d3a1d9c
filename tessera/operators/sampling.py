"""Repeatable samples and splits driven by row hashes.

A row's hash depends only on its values, so the same input gives the same sample or
split whatever the partitioning, and identical rows always go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.quantile import kth_smallest

# Hashes are folded into [0, 2^53) so that they are exact as doubles.
_HASH_SPACE = 2**53


def row_hash(df: DataFrame, seed_text: str = "") -> Column:
    return F.pmod(F.xxhash64(F.lit(seed_text), *[F.col(c) for c in df.columns]), F.lit(_HASH_SPACE))


def repeatable_sample(df: DataFrame, n: int, seed_text: str = "sample") -> DataFrame:
    """Exactly ``min(n, count)`` rows, the same ones on every run.

    Rows are ordered by a value hash; the n-th smallest hash is found by a distributed
    selection (no global sort, no single-task top-n), rows strictly below it are all
    kept, and the rows that share the boundary hash (identical rows) make up the rest.
    """
    hashed = df.withColumn("__h", row_hash(df, seed_text))
    boundary = kth_smallest(hashed, "__h", n - 1) if n > 0 else None
    if n <= 0:
        return df.limit(0)
    if boundary is None:
        return df
    below = hashed.where(F.col("__h") < F.lit(int(boundary)))
    missing = n - below.count()
    at = hashed.where(F.col("__h") == F.lit(int(boundary))).limit(missing)
    return below.unionByName(at).drop("__h")


def hash_split(df: DataFrame, weights: dict[str, float], seed_text: str = "split", column: str = "split") -> DataFrame:
    """Assign each row to a named split by its value hash; shares follow ``weights``."""
    total = sum(weights.values())
    u = row_hash(df, seed_text).cast("double") / F.lit(float(_HASH_SPACE))
    expr = None
    acc = 0.0
    names = list(weights)
    for name in names[:-1]:
        acc += weights[name] / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(column, expr)


def reshuffle(df: DataFrame, buckets: int, seed_text: str = "reshuffle") -> DataFrame:
    """The same rows spread over ``buckets`` partitions by a value hash and put in hash
    order inside each: a random-looking order that a retried task reproduces exactly."""
    h = row_hash(df, seed_text)
    return df.withColumn("__h", h).repartition(buckets, "__h").sortWithinPartitions("__h").drop("__h")


def tagged_union(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Stack frames by column name under a ``tag`` column, so they can be processed
    together and split again with ``where(tag == name)``; missing columns are null."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
