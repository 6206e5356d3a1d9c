"""Dealing documents to storage shards down a tree of regions, racks and shards.

At every level each child draws a number from the document's key and its own name, scaled
by its weight, and the lowest draw wins. A child whose weight grows can only win keys and
one whose weight shrinks can only lose them, so documents move only into or out of the
subtrees whose weights changed. Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, written

#: Slots of a shard are counted in groups of about this many documents.
GROUP_ROWS = 10_000
LEVELS = 3


class Shard(NamedTuple):
    """A leaf of the tree: where it stands, its number and its share of the documents."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int = 3, racks: int = 2, shards: int = 4) -> list[Shard]:
    """Shards of one weight: ``racks`` racks in each region and ``shards`` shards in each rack."""
    return [Shard(f"region{n // (racks * shards)}", f"rack{n // shards % racks}", n) for n in range(regions * racks * shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, in a region of its own.

    No other region's weight changes, so the new shard takes documents from all others and
    nothing else moves. A shard added to an old region also moves documents within it.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(f"region-of-{number}", "rack0", number, weight)]


def _children(tree: list[Shard]) -> Column:
    """Map from a node's path to its children's paths and weights; the root's path is empty."""
    weights: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    for shard in tree:
        if shard.weight < 0:
            raise ValueError(f"shard {shard.number} has a negative weight")
        path = ["", shard.region, f"{shard.region}/{shard.rack}", f"{shard.region}/{shard.rack}/{shard.number}"]
        for parent, child in zip(path, path[1:]):
            weights[parent][child] += shard.weight
    if not weights[""] or not any(weights[""].values()):
        raise ValueError("a tree needs a shard with a weight above 0")
    node = lambda path, weight: F.struct(F.lit(path).alias("path"), F.lit(float(weight)).alias("weight"))
    entries = ((F.lit(parent), F.array(*(node(p, w) for p, w in sorted(children.items()) if w > 0))) for parent, children in weights.items() if any(children.values()))
    return F.create_map(*(part for entry in entries for part in entry))


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that holds ``key``, a 64-bit hash."""
    children, path = _children(tree), F.lit("")

    def draw(child: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.ln(even) / child["weight"]).alias("draw"), child["path"].alias("path"))

    for _ in range(LEVELS):
        path = F.array_min(F.transform(F.element_at(children, path), draw))["path"]
    return F.substring_index(path, "/", -1).cast("int")


def _with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` (id, size, text_crc32, shard, ...) with ``slot``, counted from 0 within each shard.

    Shards are counted in groups by hash, whose sizes are then added up, so that no task
    has to number a whole shard.
    """
    largest = rows.groupBy("shard").count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("id", "size", "text_crc32"), F.lit(-(-largest // GROUP_ROWS) or 1)))
    before = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("shard", "group").count().select("shard", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "group").orderBy("id", "size", "text_crc32"))
    return grouped.withColumn("place", place).join(starts, ["shard", "group"]).withColumn("slot", F.col("start") + F.col("place") - 1).drop("group", "place", "start")


def place_documents(docs: DataFrame, tree: list[Shard], changed: list[Shard] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``next_shard``.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has none and the checksum of an
    empty one. Slots count from 0 without gaps in each shard. ``next_shard`` is the place
    under the tree ``changed``, null without one. The id alone decides the shard, so
    repeated rows stay together; rows without an id are dealt by their text.
    """
    doc_id, text = F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))
    key = F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))
    sized = docs.select(doc_id.alias("id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key"))
    next_shard = shard_of(F.col("key"), changed) if changed else F.lit(None).cast("int")
    rows = written(sized.select("id", "size", "text_crc32", shard_of(F.col("key"), tree).alias("shard"), next_shard.alias("next_shard")), "shards")
    return _with_slots(rows).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot", "next_shard")


def write_shards(docs: DataFrame, tree: list[Shard], path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` to ``path``, one folder ``shard=<number>`` per shard; a column ``shard`` is replaced."""
    docs.withColumn("shard", shard_of(F.xxhash64(F.col(id_col)), tree)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 24 shards, and where it would lie with one shard more."""
    tree = even_tree()
    placed = place_documents(read_table(spark, folder, "documents"), tree, with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", F.col("next_shard").alias("grown_shard"))
