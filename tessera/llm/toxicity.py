"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct lower-case words and their first letters, so that
inflected and compound forms share evidence. The machine adds a weight per term and the
inner product of two learned vectors per pair of terms; the pairs catch combinations,
such as an insult beside the mention of a group, whose parts alone are harmless.

Terms enter the machine in passes. The first takes those that stand in too many toxic documents. Each later
one looks at the toxic documents that the machine still misses and takes the terms that
set these apart from clean documents: both words of a toxic pair stand in all of them,
however harmless each is in the rest.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, written

#: At most so many labelled rows are learned from: those with the lowest hashed ids.
MAX_LABELS = 20_000
#: Terms fall into so many hash buckets.
BUCKETS = 2**20
#: At most so many passes add terms.
PASSES = 3
#: Least chi-square statistic (one degree of freedom) and number of toxic documents of a used term.
MIN_CHI_SQUARE = 20.0
MIN_DOCUMENTS = 3
PREFIXES = (3, 4, 5, 6, 8)
FACTORS = 4
TOXIC_FROM = 0.3
_WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 300_000


def word_buckets(word: str) -> list[int]:
    """Hash buckets of a word and of its prefixes."""
    marked = [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]
    return [zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in marked]


def words(text: str | None) -> set[str]:
    return {m[0] for m in _WORD.finditer((text or "").lower())}


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights of the used buckets; ``predict`` takes index lists into them."""

    buckets: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        margins = [self.bias + self.weights[i].sum() + ((self.factors[i].sum(axis=0) ** 2).sum() - (self.factors[i] ** 2).sum()) / 2 for i in rows]
        return 1 / (1 + np.exp(-np.clip(np.array(margins, dtype=float), -30, 30)))


def train(rows: list[list[int]], labels: np.ndarray, copies: np.ndarray, buckets: dict[int, int], steps: int = 200, rate: float = 0.05, decay: float = 1e-3) -> FactorizationMachine:
    """Minimise the logistic loss with Adam over all rows, each counted ``copies`` times.

    ``decay`` shrinks the weights.
    """
    size, n = len(buckets), max(1, copies.sum())
    lengths = np.array([len(r) for r in rows], dtype=np.int64)
    row, term = np.repeat(np.arange(len(rows)), lengths), np.array([i for r in rows for i in r], dtype=np.int64)
    share = ((labels * copies).sum() + 0.5) / (copies.sum() + 1)
    values = np.zeros((size + 1, FACTORS + 1))
    values[:size, 1:] = np.random.default_rng(0).normal(0, 0.05, (size, FACTORS))
    values[size, 0] = np.log(share / (1 - share))
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        w, v = values[term, 0], values[term, 1:]
        sums = np.stack([np.bincount(row, v[:, f], len(rows)) for f in range(FACTORS)], axis=1) if size else np.zeros((len(rows), FACTORS))
        pairs = ((sums**2).sum(axis=1) - np.bincount(row, (v**2).sum(axis=1), len(rows))) / 2
        margin = values[size, 0] + np.bincount(row, w, len(rows)) + pairs
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * copies / n
        slope = np.zeros_like(values)
        slope[:size, 0] = np.bincount(term, error[row], size)[:size]
        for f in range(FACTORS):
            slope[:size, f + 1] = np.bincount(term, error[row] * (sums[row, f] - v[:, f]), size)[:size]
        slope[:size] += decay * values[:size] / n
        slope[size, 0] = error.sum()
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        values = values - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(buckets, float(values[size, 0]), values[:size, 0], values[:size, 1:])


def _bucket_counts(rows: DataFrame) -> DataFrame:
    """(bucket, docs): in how many of the texts each bucket's terms stand."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b for text in batch["text"] for b in {b for w in words(text.as_py()) for b in word_buckets(w)}]
            buckets, docs = np.unique(np.array(found, dtype=np.int64), return_counts=True)
            yield pa.record_batch({"bucket": buckets, "docs": docs})

    return rows.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").cast("double").alias("docs"))


def _telling_buckets(clean: DataFrame, clean_rows: int, toxic: DataFrame) -> list[int]:
    """The buckets that stand in more of the ``toxic`` rows than chance explains, by chi-square.

    ``clean`` counts the buckets of the clean rows. Those that mark clean rows are left
    out: a long harmless text must not outvote an insult in it.
    """
    p = float(toxic.count())
    n = clean_rows + p
    counts = _bucket_counts(toxic).withColumnRenamed("docs", "toxic").join(clean, "bucket", "left")
    counts = counts.withColumn("docs", F.col("toxic") + F.coalesce("docs", F.lit(0.0)))
    spread = F.col("docs") * (n - F.col("docs")) * p * (n - p)
    excess = n * F.col("toxic") - p * F.col("docs")
    strength = F.when(spread > 0, n * F.pow(excess, 2) / spread).otherwise(0.0)
    best = counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (excess > 0) & (strength >= MIN_CHI_SQUARE))
    return sorted(r["bucket"] for r in best.select("bucket").collect())


def _indexer(buckets: dict[int, int]):
    """A function from a text to the sorted indexes of its used buckets."""
    known: dict[str, list[int]] = {}

    def indexes(text: str | None) -> np.ndarray:
        if len(known) > _CACHED_WORDS:
            known.clear()
        found: set[int] = set()
        for word in words(text):
            if (own := known.get(word)) is None:
                own = known[word] = [buckets[b] for b in word_buckets(word) if b in buckets]
            if own:
                found.update(own)
        return np.array(sorted(found), dtype=np.int64)

    return indexes


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labels: int = MAX_LABELS) -> FactorizationMachine:
    """Learn from the labelled documents; labels other than 0 and 1 are ignored.

    Without labelled documents, or without telling terms, every score is the share of
    toxic labels (0.5 if there are none).
    """
    chosen = written(labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64(id_col), "label").limit(max_labels), "labels")
    labelled = written(docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label"), "labelled")
    clean_rows, toxic = labelled.where("label = 0"), labelled.where("label = 1")
    clean, n_clean = written(_bucket_counts(clean_rows), "clean_terms"), clean_rows.count()
    buckets, missed = {}, toxic
    for step in range(PASSES):
        found = set(_telling_buckets(clean, n_clean, missed)) - set(buckets)
        if step and not found:
            break
        buckets = {b: i for i, b in enumerate([*buckets, *sorted(found)])}
        model = _trained(labelled, buckets)
        missed = _missed(toxic, model)
    return model


def _missed(toxic: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The toxic rows that the model takes for clean."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = _indexer(model.buckets)
        for batch in batches:
            yield batch.filter(pa.array(model.predict([indexes(t.as_py()) for t in batch["text"]]) < TOXIC_FROM))

    return toxic.mapInArrow(run, toxic.schema)


def _trained(labelled: DataFrame, buckets: dict[int, int]) -> FactorizationMachine:
    """The machine over these buckets; rows with the same terms and label are sent to the driver once."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = _indexer(buckets)
        for batch in batches:
            yield pa.record_batch([batch["label"], pa.array([indexes(t.as_py()) for t in batch["text"]], pa.list_(pa.int64()))], names=["label", "terms"])

    rows = labelled.mapInArrow(index, "label int, terms array<long>").groupBy("label", "terms").agg(F.count("*").alias("copies")).orderBy("label", "terms").collect()
    labels, copies = (np.array([r[c] for r in rows], dtype=float) for c in ("label", "copies"))
    return train([r["terms"] for r in rows], labels, copies, buckets)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score) per document; null and empty texts get the score of no terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = _indexer(model.buckets)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.predict([indexes(t.as_py()) for t in batch.column(1)]), pa.float64())], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that score at least ``TOXIC_FROM``, columns unchanged."""
    model = fit_toxicity(docs, labels, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = _indexer(model.buckets)
        for batch in batches:
            yield batch.filter(pa.array(model.predict([indexes(t.as_py()) for t in batch[text_col]]) < TOXIC_FROM))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels were left for measuring.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
