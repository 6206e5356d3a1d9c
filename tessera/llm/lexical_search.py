"""Ranking all documents for many query texts at once, sharing the work between queries.

The terms of all queries are laid out in one order, with terms of the same queries side by
side, and split into halves again and again. Queries that hold the same terms in some part
then share one node for it, down to whole queries. For each block of documents a node's
scores are added up once, from those of its two parts, and every query reads its root.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, written

#: Queries are answered in groups of about this many bytes of text; each group reads the documents once.
GROUP_BYTES = 4_000_000
#: Scores held at a time, over all nodes and the documents of a block.
BLOCK_SCORES = 4_000_000
#: ASCII letters (in lower case), digits and all other characters beyond ASCII make up terms.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class SharedSums:
    """How each query's score is added up from terms.

    Row i < len(leaves) holds the score of term ``leaves[i][0]``, times ``leaves[i][1]``.
    ``layers`` has (rows, left parts, right parts) of the sums, parts before sums. Query q
    has its score in row ``roots[q]``; -1 stands for a query without terms.
    """

    leaves: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    roots: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.leaves) + sum(len(rows) for rows, _, _ in self.layers)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Scores (queries x documents) from those of single terms (terms x documents)."""
        sums = np.zeros((self.rows + 1, terms.shape[1]), np.int64)
        sums[: len(self.leaves)] = terms[self.leaves[:, 0]] * self.leaves[:, 1:]
        for rows, left, right in self.layers:
            sums[rows] = sums[left] + sums[right]
        return sums[self.roots]


def share_sums(queries: list[Counter]) -> SharedSums:
    """The sums for queries given as term numbers with their repeats."""
    holders: dict[tuple[int, int], list[int]] = defaultdict(list)
    for q, terms in enumerate(queries):
        for leaf in terms.items():
            holders[leaf].append(q)
    leaves = sorted(holders, key=lambda leaf: (-len(holders[leaf]), holders[leaf], leaf))
    parts: list[list[tuple[int, int]]] = [[] for _ in queries]
    for place, leaf in enumerate(leaves):
        for q in holders[leaf]:
            parts[q].append((place, place))
    sums: dict[tuple[int, int], int] = {}
    height = [0] * len(leaves)

    def joined(left: int, right: int) -> int:
        if (left, right) not in sums:
            sums[left, right] = len(height)
            height.append(max(height[left], height[right]) + 1)
        return sums[left, right]

    for own in parts:
        while len(own) > 1:
            halved: list[tuple[int, int]] = []
            for place, node in own:
                if halved and halved[-1][0] == place >> 1:
                    halved[-1] = place >> 1, joined(halved[-1][1], node)
                else:
                    halved.append((place >> 1, node))
            own[:] = halved
    layers = defaultdict(list)
    for (left, right), node in sums.items():
        layers[height[node]].append((node, left, right))
    columns = [tuple(np.array(column) for column in zip(*layers[h])) for h in sorted(layers)]
    return SharedSums(np.array(leaves, np.int64).reshape(-1, 2), columns, np.array([own[0][1] if own else -1 for own in parts], np.int64))


def _matched(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Rows (doc, n, terms, counts): a document's length in terms, and how often it holds those of the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].cast(pa.large_binary()):
                words = terms_of(text.as_py() or b"")
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.record_batch([batch["doc"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], names=["doc", "n", "terms", "counts"])

    return docs.mapInArrow(run, "doc long, n long, terms array<int>, counts array<int>").where("n > 0")


def _best_rows(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row, by score and then by smaller id."""
    order = np.argsort(doc_ids, kind="stable")
    best = order[np.argsort(-scores[:, order], axis=1, kind="stable")[:, :k]]
    return doc_ids[best] if doc_ids.ndim == 1 else np.take_along_axis(doc_ids, best, 1), np.take_along_axis(scores, best, 1)


def _candidates(matched: DataFrame, sums: SharedSums, weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """Rows (query, doc, score): the k best documents of each task for each query."""
    columns = max(1, BLOCK_SCORES // (sums.rows + len(weights) + 1))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), columns):
                yield batch.slice(start, columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[tuple[int, int]]] = [[] for _ in sums.roots]
        for batch in blocks(batches):
            doc_ids, n = batch["doc"].to_numpy(), batch["n"].to_numpy()
            at = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
            term, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 75 + 25 * n * documents // words
            scores = np.zeros((len(weights), len(batch)), np.int64)
            scores[term, at] = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[at]))
            for own, docs, found in zip(kept, *_best_rows(doc_ids, sums.scores(scores), k)):
                if found[0] > 0 and (len(own) < k or found[0] >= own[-1][0]):
                    own += [(s, d) for s, d in zip(found.tolist(), docs.tolist()) if s > 0]
                    own.sort(key=lambda pair: (-pair[0], pair[1]))
                    del own[k:]
        rows = [(q, d, s) for q, own in enumerate(kept) for s, d in own]
        if rows:
            yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)], names=["query", "doc", "score"])

    return matched.mapInArrow(run, "query long, doc long, score long")


def _rank_group(docs: DataFrame, queries: list[tuple], id_type: str, k: int) -> DataFrame:
    """The best documents of some queries, given as (id, text)."""
    spark = docs.sparkSession
    counted = [Counter(terms_of((text or "").encode())) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for own in counted for term in own))}
    matched = written(_matched(docs, vocabulary), "matched_terms")
    documents, words = matched.agg(F.count("*"), F.sum("n")).first()
    held = dict(matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    sums = share_sums([Counter({vocabulary[term]: n for term, n in own.items()}) for own in counted])
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    ranked = _candidates(matched, sums, weights, documents, words or 1, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, q[0]) for i, q in enumerate(queries)], f"query long, item {id_type}")
    return ranked.join(F.broadcast(names), "query").select("item", "rank", "doc", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The k best documents of each query: (query id, rank, document id, score).

    A term counts more the fewer documents hold it, and less the longer a document is;
    repeats add ever less. All sums are whole numbers, so results are exact. Equal scores
    rank by smaller id, and documents that share no term with a query have no row, like
    queries without terms. Repeated query rows count once; documents need whole-number ids,
    and those without one are left out. Null texts hold no terms.
    """
    corpus = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    asked = written(queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).alias("text")).distinct(), "queries")
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups, id_type = size // GROUP_BYTES + 1, asked.schema["item"].dataType.simpleString()
    group = F.pmod(F.xxhash64("item", "text"), F.lit(groups))
    found = [_rank_group(corpus, [tuple(r) for r in asked.where(group == g).collect()], id_type, k) for g in range(groups)]
    return reduce(DataFrame.union, found).select(F.col("item").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item, to find where its text may have leaked from."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
