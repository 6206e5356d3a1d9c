"""Packing tokenised documents into fixed windows by non-negative least squares.

Each document is cut into full windows and one rest. The histogram of rests has one bin
per length, whatever the corpus size, so a plan is solved on the driver: short length
combinations that fill a window exactly get repeat counts by non-negative least squares,
rounded down; what is left is laid end to end, cut at multiples of ``CUT`` where a window
ends. Spark then ranks the rests within their length and looks each up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, written
from tessera.llm.tokens import load_tokenizer, tokenizer_path

WINDOW = 1024
CUT = 32
END_ID = 0
#: Rests laid out explicitly at a time; more of them repeat the layout.
LAYOUT_ROWS = 4_096
_RANK_ROWS = 50_000


def document_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """Rows (id, start, length, crc, heads, tails, doc_tokens): full windows and the rest of each text.

    ``heads`` and ``tails`` are the checksums of a rest's two parts for every place where
    it may be cut.
    """
    crc = lambda ids, before=0: zlib.crc32(ids.astype("<u4").tobytes(), before)

    def cut(ids: np.ndarray) -> Iterator[tuple]:
        for start in range(0, len(ids), window):
            piece, heads, tails = ids[start : start + window], [], []
            if len(piece) < window:
                for at in range(CUT, len(piece), CUT):
                    heads.append(crc(piece[at - CUT : at], heads[-1] if heads else 0))
                    tails.append(crc(piece[at:]))
            yield start, len(piece), crc(piece), heads, tails, len(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_path(tokenizer)).encode
        for batch in batches:
            pieces = [(i, *piece) for i, text in enumerate(batch.column(1)) for piece in cut(np.append(encode(text.as_py()), np.uint32(END_ID)))]
            if pieces:
                row, *columns = zip(*pieces)
                types = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.int64()]
                yield pa.record_batch([batch.column(0).take(pa.array(row)), *map(pa.array, columns, types)], names=["id", "start", "length", "crc", "heads", "tails", "doc_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, start long, length long, crc long, heads array<long>, tails array<long>, doc_tokens long")


def combinations(window: int) -> list[list[int]]:
    """Shallow length combinations that fill a window: two lengths, or up to three equal ones and another."""
    return [[a] * n + [window - n * a] for n in (1, 2, 3) for a in range(1, (window - 1) // n + 1) if n > 1 or 2 * a <= window]


def solve_repeats(patterns: list[list[int]], histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Repeat counts x >= 0 that minimise ``|A x - histogram|``, by multiplicative updates.

    Column p of A counts the lengths in pattern p.
    """
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.concatenate(patterns)
    gather = lambda v: np.bincount(column, v[length], len(patterns))
    spread = lambda x: np.bincount(length, x[column], len(histogram))
    x = np.ones(len(patterns)) * histogram.sum() / len(patterns)
    wanted = gather(histogram.astype(float))
    for _ in range(rounds):
        x *= wanted / np.maximum(gather(spread(x)), 1e-12)
    return x


class Layout(NamedTuple):
    """A group of pieces placed in ``windows`` sequences, used ``repeats`` times.

    ``slots`` holds (length, window, offset, head): a head over 0 stays there and the
    piece's other part opens the next window.
    """

    repeats: int
    windows: int
    slots: list[tuple[int, int, int, int]]


def lay_end_to_end(lengths: list[int], window: int) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Windows used and slots for pieces laid one after another, cut where a window ends."""
    at, used, slots = 0, 0, []
    for length in lengths:
        room = window - used
        head = 0 if length <= room else room // CUT * CUT
        if length > room and not head:
            at, used, room = at + 1, 0, window
        slots.append((length, at, used, head))
        at, used = (at + 1, length - head) if head else (at, used + length)
    return at + 1, slots


def plan_windows(histogram: np.ndarray, window: int = WINDOW) -> list[Layout]:
    """Layouts that together hold every piece of a histogram of lengths 0 to ``window``."""
    left, plan = histogram.astype(np.int64).copy(), []
    if left[window]:
        plan.append(Layout(int(left[window]), 1, [(window, 0, 0, 0)]))
        left[window] = 0
    patterns = combinations(window)
    repeats = solve_repeats(patterns, left) if left.any() else np.zeros(len(patterns))
    for p in np.argsort(-repeats, kind="stable"):
        lengths, counts = np.unique(patterns[p], return_counts=True)
        times = int(min(repeats[p], *(left[lengths] // counts)))
        if times:
            left[lengths] -= times * counts
            plan.append(Layout(times, *lay_end_to_end(patterns[p], window)))
    while total := int(left.sum()):
        times = max(1, total // LAYOUT_ROWS)
        share = left // times
        if not share.any():
            times, share = 1, np.minimum(left, 1)
        left -= times * share
        plan.append(Layout(times, *lay_end_to_end(np.repeat(np.arange(window + 1), share)[::-1].tolist(), window)))
    return plan


class _Lookup:
    """Places of the pieces of each length, in the order of their ranks."""

    def __init__(self, plan: list[Layout], window: int) -> None:
        runs, slots, sequence, next_rank = [], [], 0, np.zeros(window + 1, np.int64)
        for layout in plan:
            by_length: dict[int, list] = {}
            for length, *place in layout.slots:
                by_length.setdefault(length, []).append(place)
            for length, places in by_length.items():
                runs.append((length, next_rank[length], len(places), len(slots), sequence, layout.windows))
                next_rank[length] += layout.repeats * len(places)
                slots += places
            sequence += layout.repeats * layout.windows
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 6)
        self.slots = np.array(slots, np.int64).reshape(-1, 3)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sequence, offset and head of each piece."""
        order = np.lexsort((rank, length))
        at = np.empty(len(length), np.int64)
        for value in np.unique(length):
            own, mine = self.runs[:, 0] == value, order[np.searchsorted(length[order], value) : np.searchsorted(length[order], value, "right")]
            at[mine] = np.flatnonzero(own)[np.searchsorted(self.runs[own, 1], rank[mine], "right") - 1]
        _, first, places, slot, sequence, windows = self.runs[at].T
        repeat, place = np.divmod(rank - first, places)
        window, offset, head = self.slots[slot + place].T
        return sequence + repeat * windows + window, offset, head


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, counted from 0 within each length.

    Ranks are counted in buckets of bounded size and then shifted, so that a length
    shared by most documents is not sorted in one task.
    """
    buckets = pieces.count() // _RANK_ROWS + 1
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "start"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy("length", "bucket").agg(F.count("*").alias("size")).select("length", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"))
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("id", "start", "crc"))
    return dealt.withColumn("own", own).join(shifts, ["length", "bucket"]).withColumn("rank", F.col("shift") + F.col("own") - 1)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document's ids are those of its whole text and a closing id 0, so a null or empty
    text is one token. Every id lies in one piece; the pieces of a sequence follow each
    other without gaps and hold at most ``window`` ids. An empty table gives no rows.
    """
    pieces = written(document_pieces(docs, id_col, text_col, tokenizer, window), "pieces")
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    lookup = _Lookup(plan_windows(histogram, window), window)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank, start, crc = (batch[c].to_numpy() for c in ("length", "rank", "start", "crc"))
            sequence, offset, head = lookup.find(length, rank)
            cut = np.flatnonzero(head)
            at = head[cut] // CUT - 1
            crc, tail_crc = crc.copy(), np.array([batch["tails"][i][j].as_py() for i, j in zip(cut.tolist(), at.tolist())], np.int64)
            crc[cut] = [batch["heads"][i][j].as_py() for i, j in zip(cut.tolist(), at.tolist())]
            first = np.where(head > 0, head, length)
            rows = np.concatenate([np.arange(len(length)), cut])
            join = lambda a, b: pa.array(np.concatenate([a, b]).astype(np.int64))
            yield pa.record_batch(
                [batch["id"].take(pa.array(rows)), join(start, start[cut] + head[cut]), join(first, (length - head)[cut]), join(crc, tail_crc), batch["doc_tokens"].take(pa.array(rows)), join(sequence, sequence[cut] + 1), join(offset, np.zeros(len(cut)))],
                names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    kind = pieces.schema["id"].dataType.simpleString()
    placed = ranked(pieces).select("id", "start", "length", "rank", "crc", "heads", "tails", "doc_tokens")
    return placed.mapInArrow(place, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
