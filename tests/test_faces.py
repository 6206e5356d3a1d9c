"""Photos, embeddings and groups of close vectors, on bitmaps and vectors made up for the tests."""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pyarrow as pa

from tessera.operators import faces
from tessera.sources.files import read_file_folder


def _bitmap(pixels, top_down=False):
    """A bitmap file of rows x columns x (red, green, blue)."""
    height, width, _ = pixels.shape
    rows = b"".join(row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in (pixels if top_down else pixels[::-1]))
    return struct.pack("<2sIIIIiiHHIIiiII", b"BM", 54 + len(rows), 0, 54, 40, width, -height if top_down else height, 1, 24, 0, len(rows), 0, 0, 0, 0) + rows


def test_bitmaps_are_read_from_the_top_and_faults_are_named():
    pixels = np.random.default_rng(1).integers(0, 256, (5, 5, 3), np.uint8)
    for top_down in (False, True):
        assert (faces.bitmap_pixels(_bitmap(pixels, top_down), 5)[0] == pixels.reshape(-1)).all()
    faults = [b"", b"some text", _bitmap(pixels)[:-1], _bitmap(pixels[:, :4]), _bitmap(np.full((5, 5, 3), 7, np.uint8))]
    assert [faces.bitmap_pixels(f, 5)[1] for f in faults] == ["not a bitmap", "not a bitmap", "cut short", "4 by 5 pixels", "a single colour"]


def _photo_folder(spark, tmp_path, gallery=True):
    r = np.random.default_rng(2)
    people = {name: r.integers(0, 200, (24, 24, 3)) for name in ("Ann", "Zoë B", "New")}
    photo = lambda name: _bitmap((people[name] + r.integers(0, 3, (24, 24, 3))).astype(np.uint8))
    copied = photo("Ann")
    rows = [("val/Ann/1.bmp", photo("Ann")), ("val/Ann/copy.BMP", copied), ("val/Zoë B/1.bmp", photo("Zoë B")), ("val/New/1.bmp", photo("New")), ("val/New/notes.txt", b"text"), ("val/stray.bmp", photo("Ann"))]
    rows += [("train/Ann/b.bmp", copied), ("train/Ann/a.bmp", copied), ("train/Zoë B/1.bmp", photo("Zoë B"))] if gallery else []
    spark.createDataFrame([(p, bytearray(c)) for p, c in rows], "path string, content binary").write.parquet(str(tmp_path / "face_images.parquet"))
    units = [(1, u, 0.1, r.normal(0, 0.05, 1728).tolist()) for u in range(20)] + [(2, u, 0.0, r.normal(0, 2, 20).tolist()) for u in range(8)]
    spark.createDataFrame(units, "layer long, unit long, bias double, weights array<float>").write.parquet(str(tmp_path / "face_network.parquet"))
    return str(tmp_path)


def test_a_folder_of_files_reads_like_the_table(spark, tmp_path):
    for path in ("train/Zoë B/1.bmp", "train/stray.bmp", "val/Ann/a.txt"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(path.encode())
    files = read_file_folder(spark, str(tmp_path))
    assert {r.path: bytes(r.content).decode() for r in files.collect()} == {p: p for p in ("train/Zoë B/1.bmp", "train/stray.bmp", "val/Ann/a.txt")}
    assert {(r.split, r.label) for r in faces.labelled_photos(files).collect()} == {("train", "Zoë B"), ("val", "Ann")}


def test_pixels_of_a_large_batch_are_held_a_few_photos_at_a_time():
    pixels = np.random.default_rng(3).integers(0, 256, (5, 5, 3), np.uint8)
    n = 2 * faces.PHOTOS_AT_ONCE + 1
    batch = pa.record_batch([pa.array([str(i) for i in range(n)]), pa.array(["val"] * n), pa.array(["Ann"] * n), pa.array([_bitmap(pixels)] * n)], names=["path", "split", "label", "content"])
    parts = list(faces.scaled_photos(iter([batch]), 5))
    assert max(part.num_rows for part in parts) <= faces.PHOTOS_AT_ONCE
    assert [path for part in parts for path in part["path"].to_pylist()] == batch["path"].to_pylist()
