"""Dealing documents to shards: laws of movement, sizes and slots, on rows made up for the tests."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import shard_tree
from tessera.llm.shard_tree import Shard, even_tree, place_documents, shard_of, with_new_region, write_shards

TEXTS = ["", None, "Ünï 漢字", "plain words", "x" * 200_000]


def _moves(spark, before, after):
    """(old, new) places of the keys that move."""
    places = spark.range(20_000).select(shard_of(F.xxhash64("id"), before).alias("a"), shard_of(F.xxhash64("id"), after).alias("b"))
    return {(r.a, r.b) for r in places.where("a != b").distinct().collect()}


def test_a_new_region_takes_documents_from_all_shards_and_nothing_else_moves(spark):
    tree = even_tree()
    for _ in range(3):
        grown = with_new_region(tree)
        assert _moves(spark, tree, grown) == {(s.number, len(tree)) for s in tree}
        tree = grown


def test_a_heavier_shard_moves_documents_only_within_or_into_its_own_subtrees(spark):
    tree = even_tree()
    heavier = [s._replace(weight=3.0) if s.number == 5 else s for s in tree]
    place = {s.number: (s.region, s.rack) for s in tree}
    moved = _moves(spark, tree, heavier)
    assert moved and all(place[new][0] == place[5][0] for _, new in moved)
    assert all(place[new] == place[5] for old, new in moved if place[old][0] == place[5][0])
    assert all(new == 5 for old, new in moved if place[old] == place[5])


def test_shards_are_filled_by_weight(spark):
    tree = [Shard("a", "r", 0, 1.0), Shard("a", "r", 1, 2.0), Shard("b", "r", 2, 3.0), Shard("b", "s", 7, 0.0)]
    counts = dict(spark.range(60_000).select(shard_of(F.xxhash64("id"), tree).alias("s")).groupBy("s").count().collect())
    assert set(counts) == {0, 1, 2} and all(abs(counts[s] / 60_000 - w / 6) < 0.01 for s, w in ((0, 1), (1, 2), (2, 3)))


@pytest.mark.parametrize("tree", [[], [Shard("a", "r", 0, 0.0)], [Shard("a", "r", 0, -1.0)]])
def test_trees_without_weight_are_refused(tree):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), tree)


def test_every_row_gets_its_size_checksum_and_a_slot_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(shard_tree, "GROUP_ROWS", 7)
    rows = [(i % 300 if i else None, TEXTS[i % 5], 1, "other") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, size string")
    placed = place_documents(docs, even_tree(2, 2, 1)).collect()
    size = lambda text: (len((text or "").encode()) + 8, zlib.crc32((text or "").encode()))
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in placed) == sorted((d or 0, *size(t)) for d, t, _, _ in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots and slots == list(range(len(slots)))
    assert len({(r.doc_id, r.shard) for r in placed if r.doc_id is not None}) == 300
    assert place_documents(docs.limit(0), even_tree()).count() == 0


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = spark.range(500).selectExpr("id doc_id", "'t' text")
    write_shards(docs, even_tree(), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 500 and back.where(F.col("shard") != shard_of(F.xxhash64("doc_id"), even_tree())).count() == 0
