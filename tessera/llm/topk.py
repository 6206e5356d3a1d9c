"""Exact top-k inner products by aggregating sorted lists, without random access.

Every dimension of a block of vectors is one sorted list. A query reads all its lists
in step, from the end where its products are largest. What it has read of a vector gives
a lower and an upper bound of the score; once no vector outside a short list can still
reach the k-th best lower bound, reading stops and the short list's scores are completed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_table
from tessera.llm.vectors import matrix, most_common_length, usable

#: Vectors and queries that meet in one task; together they bound its memory.
BLOCK_ROWS = 8_192
BLOCK_QUERIES = 512


def best_of_block(queries: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its number, the rows that may be among its k best, and their scores.

    Both matrices hold integers. Ties at the k-th place are all returned.
    """
    n, dims = rows.shape
    order = np.argsort(rows, axis=0, kind="stable")
    ordered = np.take_along_axis(rows, order, axis=0).astype(np.float64)
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(n)[:, None], axis=0)
    values, k = rows.astype(np.float64), min(k, n)
    waiting = np.arange(len(queries))
    for depth in (n // 4, n // 2, n):
        if not len(waiting):
            return
        weights = queries[waiting].astype(np.float64).T
        up, down = np.maximum(weights, 0), np.minimum(weights, 0)
        from_top, from_bottom = ranks >= n - depth, ranks < depth
        known = (values * from_top) @ up + (values * from_bottom) @ down
        if depth == n:
            low = high = known
        else:
            above, below = ordered[n - depth - 1], ordered[depth]
            unread_top, unread_bottom = (~from_top).astype(np.float64), (~from_bottom).astype(np.float64)
            high = known + unread_top @ (up * above[:, None]) + unread_bottom @ (down * below[:, None])
            low = known + unread_top @ (up * ordered[0][:, None]) + unread_bottom @ (down * ordered[-1][:, None])
        bar = np.partition(low, n - k, axis=0)[n - k]
        able = high >= bar
        done = (able.sum(axis=0) <= max(4 * k, n // 8)) | (depth == n)
        for column in np.flatnonzero(done):
            short = np.flatnonzero(able[:, column])
            scores = rows[short] @ queries[waiting[column]]
            best = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            yield waiting[column], short[best], scores[best]
        waiting = waiting[~done]


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """Rows (query_id, rank, id, score): each query's k highest integer inner products.

    Components become ``floor(scale * x)``. A query is never its own candidate; ties go
    to the smaller id; with fewer candidates all are returned. Vectors that are null,
    empty, hold null or non-finite components, have no id, or differ in length from most
    vectors take no part. Queries and vectors are dealt into blocks by a hash of the id,
    every pair of blocks meets in one task, and only k rows per query leave it.
    """

    def prepared(df: DataFrame) -> DataFrame:
        whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
        return df.where(F.col(id_col).isNotNull() & usable(vector_col)).select(F.col(id_col).alias("id"), whole.alias("vector"))

    corpus = prepared(vectors)
    length = most_common_length(corpus, "vector")
    corpus, asked = (df.where(F.size("vector") == length) for df in (corpus, prepared(queries)))
    row_blocks, query_blocks = corpus.count() // BLOCK_ROWS + 1, asked.count() // BLOCK_QUERIES + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    corpus = corpus.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            rows = matrix(right["vector"], np.int64)
            for q, at, scores in best_of_block(matrix(left["vector"], np.int64), rows, k + 1):
                other = ids[at] != query_ids[q]
                at, scores = at[other], scores[other]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append((np.full(len(best), query_ids[q]), ids[at][best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    keys = ("query_block", "row_block")
    near = asked.groupBy(*keys).cogroup(corpus.groupBy(*keys)).applyInArrow(meet, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding, against all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors)
