"""Reading embedding columns as NumPy blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether an array column is present, not empty and free of null, NaN and infinite values."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def most_common_length(vectors: DataFrame, vector: str) -> int:
    """The length most vectors share (the smaller on a tie); 0 for an empty table."""
    top = vectors.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return top["size"] if top else 0


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A list column whose rows have one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)
