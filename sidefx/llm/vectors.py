"""Vectors in tables as rows of NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str, below: float = float("inf")) -> Column:
    """True for vectors that are not null and whose components are all numbers smaller than `below` in size."""
    return F.coalesce(F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < below)), F.lit(False))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    """The vectors as rows of `width` numbers; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), width), kind)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out
