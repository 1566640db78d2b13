"""Embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector): each component x as the integer floor(scale * x).

    Rows whose vector is NULL or has a NULL or non-finite component are left out. Components
    must stay below 2**20 after scaling, so that sums of their products fit 64 bits.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * scale))
    return embeddings.where(x.isNotNull() & finite).select("vec_id", "label", scaled.alias("vector"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The rows of a column of equally long integer lists."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
