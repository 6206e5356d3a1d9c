"""Near-duplicate embeddings by p-stable hashing for Euclidean distance.

Normalised vectors are projected on random Gaussian directions, shifted and cut into
steps of ``width``; ``DEPTH`` steps together name a bucket, in ``TABLES`` independent
tables. For unit vectors a cosine of 0.9 is a distance of 0.447, at which a step agrees
with probability 0.82 and at least one of 20 tables with probability 0.95; closer pairs
are found more surely. Exact cosines decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import read_table, written
from tessera.llm.vectors import matrix, most_common_length, usable

MIN_COSINE = 0.9
TABLES = 20
DEPTH = 10
WIDTH = 2.0
#: A larger bucket is split into blocks of about this many vectors, compared pair by pair of blocks.
BLOCK_ROWS = 4_096
#: Rows of a block that are compared with all of another at a time.
SLICE_ROWS = 256
#: About so many rows are compared in one call of the kernel.
CALL_ROWS = 20_000
_SEED = 7


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest component so that nothing overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def bucket_codes(units: np.ndarray, tables: int, depth: int, width: float) -> np.ndarray:
    """A 64-bit bucket code per vector and table."""
    random = np.random.default_rng(_SEED)
    directions = random.standard_normal((units.shape[1], tables * depth))
    steps = np.floor(units @ directions / width + random.random(tables * depth)).astype(np.int64)
    mixers = random.integers(-(2**62), 2**62, tables * depth) * 2 + 1
    return (steps * mixers).reshape(-1, tables, depth).sum(axis=2)


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (the least row of each row's group) once rows ``i`` are linked to rows ``j``."""
    root = root.copy()
    while True:
        apart = root[i] != root[j]
        if not apart.any():
            return root
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
        while (root != root[root]).any():
            root = root[root]


def _compare(ids: np.ndarray, copies: np.ndarray, units: np.ndarray, codes: np.ndarray, right: np.ndarray, table: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links and group label of each vector of one bucket (or two of its blocks).

    ``right`` marks the second block; without one, all pairs of the first count. Pairs
    that share a bucket in an earlier table were counted there. Slices of rows bound the
    pairs that are held at a time.
    """
    n, two = len(ids), right.any()
    a, b = (np.flatnonzero(~right), np.flatnonzero(right)) if two else (np.arange(n),) * 2
    order = np.argsort(ids)
    place = np.argsort(order)
    links, root, others = np.zeros(n), np.arange(n), units[b].T
    for at in range(0, len(a), SLICE_ROWS):
        i, j = np.nonzero(units[a[at : at + SLICE_ROWS]] @ others >= least)
        i, j = a[at + i], b[j]
        new = np.ones(len(i), bool) if two else i < j
        for earlier in range(table):
            new &= codes[i, earlier] != codes[j, earlier]
        i, j = i[new], j[new]
        links += np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        root = _joined(root, place[i], place[j])
    return links.astype(np.int64), ids[order][root[place]]


def deal_buckets(coded: DataFrame, tables: int) -> DataFrame:
    """The vectors of shared buckets, copied to each pair of blocks (``meeting``) and dealt to calls.

    ``coded`` holds (vector, first, copies, codes). A vector of a large bucket is copied
    once per block; the number of calls follows these copies, so that a call holds about
    ``CALL_ROWS`` rows however large the buckets are.
    """
    members = coded.select("*", F.posexplode("codes").alias("table", "code"))
    shared = members.groupBy("table", "code").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(shared.withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS).cast("int")), "buckets")
    extra = shared.agg(F.sum(F.col("size") * (F.col("blocks") - 1))).first()[0] or 0
    calls = max(1, (coded.count() * tables + extra) // CALL_ROWS)
    # A row meets each block once; its own block meets itself.
    return (
        members.join(shared, ["table", "code"])
        .withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("meeting", F.xxhash64("table", "code", F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("right", F.col("own") > F.col("other"))
        .withColumn("call", F.pmod("meeting", F.lit(calls)))
        .select("call", "meeting", "right", "table", "first", "copies", "vector", "codes")
    )


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE, tables: int = TABLES, depth: int = DEPTH, width: float = WIDTH) -> DataFrame:
    """One row per input row: id, n_links, component_id and kept.

    ``n_links`` counts the other vectors found with a cosine of at least ``min_cosine``,
    ``component_id`` is the least id that links reach, and ``kept`` marks it. Vectors
    that are null, empty, zero, hold null or non-finite components, or differ in length
    from most vectors link with nothing. Equal vectors are compared once and counted
    with their number; buckets of any size are compared whole, in blocks, and return a
    count and a label per vector instead of pairs.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    valid = rows.where(F.col("id").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0))
    length = most_common_length(valid, "vector")
    vector_type = valid.schema["vector"].dataType.simpleString()
    distinct = written(valid.where(F.size("vector") == length).groupBy("vector").agg(F.min(F.col("id").cast("long")).alias("first"), F.count("*").alias("copies")), "vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = bucket_codes(unit_rows(matrix(batch["vector"])), tables, depth, width)
            yield pa.record_batch([*batch.columns, pa.array(list(codes), pa.list_(pa.int64()))], names=[*batch.schema.names, "codes"])

    coded = written(distinct.mapInArrow(hashed, f"vector {vector_type}, first long, copies long, codes array<long>"), "vectors")

    def compare(group: pa.Table) -> pa.Table:
        meeting = group["meeting"].to_numpy()
        order = np.argsort(meeting, kind="stable")
        ids, copies, right, table = (group[c].to_numpy()[order] for c in ("first", "copies", "right", "table"))
        units, codes = unit_rows(matrix(group["vector"]))[order], matrix(group["codes"], np.int64)[order]
        starts = np.flatnonzero(np.diff(meeting[order], prepend=meeting[order][0] - 1, append=meeting[order][-1] + 1))
        links, label = np.zeros(len(ids), np.int64), ids.copy()
        for at, end in zip(starts, starts[1:]):
            part = slice(at, end)
            if end - at > 1:
                links[part], label[part] = _compare(ids[part], copies[part], units[part], codes[part], right[part], table[at], min_cosine)
        some = links > 0
        return pa.table({"first": ids[some], "links": links[some], "label": label[some]})

    found = written(deal_buckets(coded, tables).groupBy("call").applyInArrow(compare, "first long, links long, label long"), "links")
    roots = connected_components(found, "first", "label").withColumnRenamed("node", "first")
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "first", "left").join(roots, "first", "left")
    result = rows.join(groups, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("links"), F.lit(0)).alias("links"),
        "copies",
        F.coalesce("component", "first", "id").alias("component_id"),
    )
    total = F.col("links") + F.coalesce(F.col("copies") - 1, F.lit(0))
    return result.select(id_col, total.alias("n_links"), "component_id", (F.col(id_col) == F.col("component_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and kept mark of every embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
