"""From a table of photo files to embeddings, and naming people by their nearest photo.

Photos are uncompressed 24-bit bitmaps. Each is scaled to mean 0 and deviation 1, so that
light and contrast don't matter, and run through a network whose weights are a table.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import vectors as vec

#: The weights travel with every task, so larger networks are refused.
MAX_UNITS = 100_000
#: Photos whose pixels a task holds at once.
PHOTOS_AT_ONCE = 500


def labelled_photos(images: DataFrame) -> DataFrame:
    """(path, split, label, content) of files at ``<split>/<label>/<file>``; stray files are skipped."""
    parts = F.split("path", "/")
    return images.where(F.size(parts) == 3).select("path", F.get(parts, F.lit(0)).alias("split"), F.get(parts, F.lit(1)).alias("label"), "content")


def bitmap_pixels(content: bytes, side: int) -> tuple[np.ndarray | None, str | None]:
    """(pixels, None), row by row from the top as red, green, blue; or (None, what is wrong)."""
    if content[:2] != b"BM" or len(content) < 34:
        return None, "not a bitmap"
    (start,) = struct.unpack_from("<I", content, 10)
    width, height, _, bits, packing = struct.unpack_from("<iihHI", content, 18)
    if (bits, packing) != (24, 0):
        return None, "not 24-bit and uncompressed"
    if (width, abs(height)) != (side, side):
        return None, f"{width} by {abs(height)} pixels"
    row = -(-3 * width // 4) * 4
    if len(content) < start + row * side:
        return None, "cut short"
    rows = np.frombuffer(content, np.uint8, row * side, start).reshape(side, row)[:, : 3 * side].reshape(side, side, 3)
    pixels = (rows[::-1] if height > 0 else rows)[:, :, ::-1].reshape(-1)
    return (pixels, None) if pixels.min() < pixels.max() else (None, "a single colour")


def scaled_photos(batches: Iterator[pa.RecordBatch], side: int) -> Iterator[pa.RecordBatch]:
    """Photos with their scaled ``pixels`` or an ``error``, a few at a time: pixels take far more room than files."""
    for whole in batches:
        for start in range(0, whole.num_rows, PHOTOS_AT_ONCE):
            batch = whole.slice(start, PHOTOS_AT_ONCE)
            read = [bitmap_pixels(c.as_py() or b"", side) for c in batch["content"]]
            scaled = [None if p is None else (p - p.mean()) / p.std() for p, _ in read]
            yield pa.record_batch([batch["path"], batch["split"], batch["label"], pa.array(scaled, pa.list_(pa.float32())), pa.array([e for _, e in read], pa.string())], names=["path", "split", "label", "pixels", "error"])


def read_photos(photos: DataFrame, side: int = 24) -> tuple[DataFrame, DataFrame]:
    """(photos with their scaled ``pixels``, rejected files with an ``error``)."""
    read = photos.mapInArrow(lambda batches: scaled_photos(batches, side), "path string, split string, label string, pixels array<float>, error string")
    return read.where("error is null").drop("error"), read.where("error is not null").drop("pixels")


def network_model(units: DataFrame) -> tuple[Callable[[], Callable[[np.ndarray], np.ndarray]], int, int]:
    """(model maker, inputs, outputs) from one row (layer, unit, bias, weights) per unit.

    Negative sums become 0 in every layer but the last.
    """
    rows = units.select("layer", "unit", "bias", "weights").distinct().orderBy("layer", "unit").limit(MAX_UNITS + 1).collect()
    if not rows or len(rows) > MAX_UNITS:
        raise ValueError(f"a network needs 1 to {MAX_UNITS} units")
    layers = [(np.array([r.weights for r in rows if r.layer == n]), np.array([r.bias for r in rows if r.layer == n])) for n in sorted({r.layer for r in rows})]

    def embed(pixels: np.ndarray) -> np.ndarray:
        values = pixels.astype(float)
        for i, (weights, bias) in enumerate(layers):
            values = weights @ values + bias
            values = np.maximum(values, 0) if i + 1 < len(layers) else values
        return values.astype(np.float32)

    # One photo at a time: the sums, and so the results of equal photos, don't depend on the batch.
    return lambda: lambda batch: np.stack([embed(row) for row in batch]), layers[0][0].shape[1], len(layers[-1][1])


def embed_photos(photos: DataFrame, units: DataFrame) -> DataFrame:
    """(path, split, label, embedding) of photos read by :func:`read_photos`."""
    maker, inputs, outputs = network_model(units)
    return vec.embed_rows(photos, "pixels", maker, inputs, outputs).select("path", "split", "label", "embedding")


def name_by_nearest(gallery: DataFrame, photos: DataFrame, max_distance: float = 30.0) -> DataFrame:
    """Each photo with its nearest gallery photo, whose label it gets if that is close enough.

    A photo is ``correct`` if it got its own label, or none while the gallery lacks its person.
    """
    queries = photos.select(F.col("path").alias("query_id"), "embedding", F.lit(1).alias("k"))
    nearest = vec.knn_exact(gallery.select(F.col("path").alias("id"), "embedding"), queries).select(F.col("query_id").alias("path"), F.col("id").alias("matched_path"), "distance")
    names = gallery.select(F.col("path").alias("matched_path"), F.col("label").alias("found"))
    known = gallery.select("label").distinct().withColumn("known", F.lit(True))
    joined = photos.select("path", "label").join(nearest, "path", "left").join(names, "matched_path", "left").join(known, "label", "left")
    predicted = F.when(F.col("distance") < max_distance, F.col("found"))
    correct = F.when(predicted.isNull(), F.col("known").isNull()).otherwise(predicted == F.col("label"))
    return joined.select("path", "label", predicted.alias("predicted_label"), "matched_path", "distance", correct.alias("correct"))
