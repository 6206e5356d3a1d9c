"""Removing passages that stand earlier in the corpus, found in FM-indexes.

Every window of ``WINDOW`` words is filed under its anchor, the group of ``GRAM`` words in
it with the least hash, so equal windows share an anchor. Neighbouring windows with one
anchor form a run. Runs that repeat whole need no search. Runs that share an anchor but
differ, as at the edges of a copied passage, go to the anchor's shard: an FM-index of the
shard's texts in which backward search finds the first occurrence of each window. Where
very many differing runs share an anchor, as around a common passage, each window is filed
by itself under its own hash instead, so that no shard grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.fm_index import FMIndex
from tessera.llm.tables import read_table, written

WINDOW = 20
GRAM = 8
#: About so many runs make up one shard's index.
SHARD_RUNS = 3_000
#: Runs are cut into single windows if more different ones than this share their anchor.
CROWDED_RUNS = 3_000
#: Crowded anchors are looked for in one of so many documents.
SAMPLED = 16
#: A run's windows are numbered in the low digits of its position.
_RUN = 64
_BASE = 0x9E3779B97F4A7C15
_CACHED_WORDS = 500_000


class _WordHashes(dict):
    """64-bit hashes of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8", "replace").split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def runs_of(words: np.ndarray, crowded: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first window and number of windows of each run.

    Each window at a ``crowded`` anchor is a run of its own, with its content as anchor.
    """
    if len(words) < WINDOW:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    grams = np.zeros(len(words) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(_BASE) + words[i : i + len(grams)]
    grams = _mixed(grams)
    width = WINDOW - GRAM + 1
    anchor = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1) + np.arange(len(words) - WINDOW + 1)
    single = np.isin(grams, crowded)[anchor]
    start = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | single)
    count = np.diff(start, append=len(anchor))
    power = np.cumprod(np.full(len(words), _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(words), pow(_BASE, -1, 2**64), np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power)])
    content = (total[start + count + WINDOW - 1] - total[start]) * inverse[start] + count.astype(np.uint64)
    return np.where(single[start], _mixed(content), grams[anchor[start]]), content, start, count


def _file_runs(batches: Iterator[pa.RecordBatch], crowded: np.ndarray = np.zeros(0, np.uint64)) -> Iterator[pa.RecordBatch]:
    """Runs of (doc, text) rows; those that repeat within the batch are marked and spread out."""
    hashes = _WordHashes()
    for batch in batches:
        found = [runs_of(hashes.of(text.as_py()), crowded) for text in batch.column(1)]
        docs = np.repeat(batch.column(0).to_numpy(), [len(f[2]) for f in found])
        anchor, content, start, count = (np.concatenate(c) for c in zip(*found)) if found else runs_of(np.zeros(0))
        place = start * _RUN + count
        order = np.lexsort((place, docs, content, anchor))
        anchor, content, docs, place = anchor[order], content[order], docs[order], place[order]
        same = np.zeros(len(order), bool)
        same[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1]) & ((docs[1:] != docs[:-1]) | (place[1:] != place[:-1]))
        spread = docs.astype(np.uint64) * np.uint64(_BASE) + place.astype(np.uint64)
        yield pa.record_batch({"anchor": np.where(same, spread, anchor).view(np.int64), "content": content.view(np.int64), "doc": docs, "place": place, "repeated": same})


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of chosen runs, from rows (doc, text, runs)."""
    hashes = _WordHashes()
    for batch in batches:
        rows: list[tuple] = []
        for doc, text, runs in zip(batch["doc"].to_pylist(), batch["text"], batch["runs"].to_pylist()):
            words = hashes.of(text.as_py()).view(np.int64)
            for run in runs:
                start, count = divmod(run["place"], _RUN)
                rows.append((run["anchor"], doc, run["place"], words[start : start + count + WINDOW - 1]))
        if rows:
            anchor, doc, place, words = zip(*rows)
            yield pa.record_batch([pa.array(anchor, pa.int64()), pa.array(doc, pa.int64()), pa.array(place, pa.int64()), pa.array(words, pa.list_(pa.int64()))], names=["anchor", "doc", "place", "words"])


def _search_shard(shard: pa.Table) -> pa.Table:
    """The windows (a bit each) of a shard's runs that also start earlier."""
    shard = shard.sort_by([("doc", "ascending"), ("place", "ascending")])
    lengths = shard["words"].combine_chunks().value_lengths().to_numpy()
    words = np.unique(shard["words"].combine_chunks().flatten().to_numpy(), return_inverse=True)[1] + 1
    ends = np.cumsum(lengths)
    text = np.insert(words, ends, 0)
    begin = ends - lengths + np.arange(len(lengths))
    count = lengths - WINDOW + 1
    run = np.repeat(np.arange(len(lengths)), count)
    window = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    starts = begin[run] + window
    earlier = FMIndex(text, WINDOW).first_occurrence(starts, WINDOW) < starts
    bits = np.zeros(len(lengths), np.int64)
    np.bitwise_or.at(bits, run[earlier], np.int64(1) << window[earlier])
    return pa.table({"doc": shard["doc"], "start": shard["place"].to_numpy() // _RUN, "bits": bits}).filter(pa.array(bits != 0))


def crowded_anchors(docs: DataFrame) -> np.ndarray:
    """Anchors that more than about ``CROWDED_RUNS`` different runs share, judged by a sample.

    A missed or needless one changes how the work is spread, not what is found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for text in batch.column(0):
                anchor, content, *_ = runs_of(hashes.of(text.as_py()))
                yield pa.record_batch({"anchor": anchor.view(np.int64), "content": content.view(np.int64)})

    sample = docs.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(run, "anchor long, content long").distinct().groupBy("anchor").count()
    return np.array([r["anchor"] for r in counts.where(F.col("count") * SAMPLED > CROWDED_RUNS).select("anchor").collect()], np.int64).view(np.uint64)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Rows (doc, start, bits): window ``start`` + i of the document starts earlier if bit i is set.

    ``docs`` holds (doc, text) with whole-number ids.
    """
    docs = docs.where("doc is not null")
    crowded = crowded_anchors(docs)
    filed = docs.mapInArrow(lambda batches: _file_runs(batches, crowded), "anchor long, content long, doc long, place long, repeated boolean")
    by_anchor = Window.partitionBy("anchor", "repeated").orderBy("content", "doc", "place")
    by_content = Window.partitionBy("anchor", "repeated", "content").orderBy("doc", "place")
    runs = (
        filed.repartition("anchor")
        .withColumn("varied", F.first("content").over(by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) != F.last("content").over(by_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("again", F.col("repeated") | (F.first("doc").over(by_content) != F.col("doc")) | (F.first("place").over(by_content) != F.col("place")))
        .where("again or varied")
        .select("anchor", "doc", "place", "again")
    )
    runs = written(runs, "runs")
    whole = runs.where("again").select("doc", F.floor(F.col("place") / _RUN).alias("start"), (F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("place", F.lit(_RUN)).cast("int")) - 1).alias("bits"))
    open_runs = runs.where("not again").distinct()
    wanted = open_runs.groupBy("doc").agg(F.collect_list(F.struct("anchor", "place")).alias("runs"))
    cut = docs.dropDuplicates(["doc"]).join(wanted, "doc").select("doc", "text", "runs").mapInArrow(_cut_runs, "anchor long, doc long, place long, words array<long>")
    shards = open_runs.count() // SHARD_RUNS + 1
    found = cut.withColumn("shard", F.pmod("anchor", F.lit(shards))).groupBy("shard").applyInArrow(_search_shard, "doc long, start long, bits long")
    return whole.union(found)


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Kept text and word counts of rows (doc, text, gone)."""
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, gone in zip(batch["text"], batch["gone"]):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            covered = np.zeros(len(words) + 1, np.int64)
            if gone.is_valid and len(gone.values):
                start, bits = (gone.values.field(i).to_numpy() for i in range(2))
                for i in range(WINDOW - GRAM + 1):
                    at = start[(bits >> i) & 1 == 1] + i
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + WINDOW, -1)
            keep = np.cumsum(covered)[: len(words)] == 0
            texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]))
            totals.append(len(words))
            removed.append(len(words) - int(keep.sum()))
        yield pa.record_batch([batch["doc"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_removed and the text that is left.

    A word goes if one of the ``WINDOW``-word windows that cover it also starts earlier:
    in a document with a smaller id, or before it in its own. Windows are judged on the
    input. Words are separated by ASCII white space and compared as they are; those left
    are joined by single spaces. Null texts have no words, shorter texts lose none, and
    neither do documents without an id. Rows with the same id are copies of one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    gone = repeated_windows(rows).groupBy("doc").agg(F.collect_list(F.struct("start", "bits")).alias("gone"))
    left = rows.join(gone, "doc", "left").select("doc", "text", "gone").mapInArrow(_strip, "doc long, n_words long, n_removed long, text string")
    return left.withColumnRenamed("doc", id_col)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document, and a checksum of those kept."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
