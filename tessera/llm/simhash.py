"""Near-duplicate documents by SimHash fingerprints that meet at the anchors of a covering code.

Two fingerprints at most ``max_bits`` apart are at most one bit apart in one of
``max_bits // 2 + 1`` equal parts. The anchors of a part are the codewords of a Hamming
code, whose covering radius is 1: every value lies within one bit of exactly one anchor,
its home. A fingerprint is copied to every anchor within radius plus threshold (two
bits), so it meets each neighbour at that neighbour's home. The number of anchors is
fixed by the code (2^26 for a 32-bit part), the copies per fingerprint by its length (at
most 16 a part).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import read_table, written

SHINGLE_WORDS = 3
MAX_BITS = 2
_HASH_SEED = 42
#: Shingles hashed at once, so that a very long text needs no more memory than this.
_CHUNK = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit is set if most shingle hashes set it.

    Words are separated by ASCII white space and compared with A-Z in lower case;
    repeated shingles count each time. Fewer words than a shingle form one shingle; a
    null or blank text has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        part = words[start : min(start + _CHUNK, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, _HASH_SEED) for s in shingles), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (id, bits) per document; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], names=["id", "bits"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bits long")


def anchors(bits: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Home anchors (one a part) and all anchors within reach, for unsigned fingerprints.

    Both are arrays with a row per fingerprint; an anchor's key holds its part, and the
    home comes first among the part's anchors. Missing anchors repeat the home.
    """
    parts = max_bits // 2 + 1
    width = 64 // parts
    homes, reach = [], []
    for part in range(parts):
        size = width if part < parts - 1 else 64 - width * (parts - 1)
        length = 2 ** ((size + 1).bit_length() - 1) - 1
        value = (bits >> np.uint64(part * width)) & np.uint64(2**length - 1)
        syndrome = np.zeros(len(bits), dtype=np.uint64)
        for i in range(1, length + 1):
            syndrome ^= ((value >> np.uint64(i - 1)) & np.uint64(1)) * np.uint64(i)
        flip = lambda at: np.where(at > 0, np.uint64(1) << (np.maximum(at, 1) - np.uint64(1)), np.uint64(0))
        home = value ^ flip(syndrome)
        key = np.uint64(part) << np.uint64(width)
        homes.append(home | key)
        reach.append(home | key)
        for i in range(1, length + 1):
            other = syndrome ^ np.uint64(i)
            pair = (syndrome > 0) & (other > i)
            reach.append(np.where(pair, value ^ flip(np.full_like(other, i)) ^ flip(other), home) | key)
    return np.stack(homes, axis=1), np.stack(reach, axis=1)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (left, right) of ids whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` holds (id, bits), one row per distinct fingerprint.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, reach = anchors(batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64), max_bits)
            lists = [pa.array([np.unique(row) for row in keys.view(np.int64)], type=pa.list_(pa.int64())) for keys in (home, reach)]
            yield pa.record_batch([batch.column(0), batch.column(1), *lists], names=["id", "bits", "home", "reach"])

    rows = prints.select("id", "bits")
    at = written(rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, bits long, home array<long>, reach array<long>"), "anchors")
    homes = at.select(F.explode("home").alias("anchor"), F.col("id").alias("left"), F.col("bits").alias("left_bits"))
    guests = at.select(F.explode("reach").alias("anchor"), F.col("id").alias("right"), F.col("bits").alias("right_bits"))
    near = F.bit_count(F.col("left_bits").bitwiseXOR(F.col("right_bits"))).between(1, max_bits)
    return homes.join(guests, "anchor").where((F.col("left_bits") < F.col("right_bits")) & near).select("left", "right")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the least id that links of at most ``max_bits`` differing bits
    reach. Equal fingerprints form one row before any comparison, so exact copies cost
    no pairs. Null, blank and equal texts are documents like others; a document without
    an id has a null component. An empty table gives an empty result.
    """
    prints = written(document_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = written(prints.where("id is not null").groupBy("bits").agg(F.min("id").alias("id")), "fingerprints")
    roots = connected_components(fingerprint_links(first, max_bits), "left", "right")
    group = first.join(roots, first["id"] == roots["node"], "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    found = prints.join(group, "bits", "left")
    return found.select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.expr("if(id is null, null, component_id)").alias("component_id"))


def keep_first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller id, columns unchanged."""
    groups = near_duplicates(docs, id_col, text_col)
    dropped = groups.where(F.col(id_col) > F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
