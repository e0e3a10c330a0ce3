"""Vector validation and normalization helpers shared by the embedding operators."""

from __future__ import annotations

from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_vectors(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per ``vec_id`` with a valid ``embedding``: all components finite and at least one nonzero.

    Rows with a null id are dropped. Duplicates are resolved by keeping the minimum valid row, ordered by
    ``embedding`` and then ``passthrough_cols``.
    """
    is_finite = F.forall("embedding", lambda component: F.abs(component) < inf)
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated_df = valid_df.groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    ).agg(F.min(F.struct("embedding", *passthrough_cols)).alias("least"))
    return deduplicated_df.select("vec_id", "least.*")


def normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix of L2-normalized rows. Requires one or more valid vectors of the same dimension."""
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    matrix = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    # Scaling by a power of two is lossless and avoids overflow or underflow when squaring extreme components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
