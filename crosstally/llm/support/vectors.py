"""Helpers for validating, deduplicating and L2-normalising embeddings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, isnotnull, struct

from crosstally.llm.support.batches import to_ragged


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one labelled, finite, non-zero vector per non-null id.

    Duplicate ids keep the smallest valid ``(label, embedding)``.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists(embedding, lambda value: value != 0)
    return (
        vectors.filter(
            isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(struct("label", "embedding")).alias("vector"))
        .select("vec_id", "vector.*")
    )


def unit_vectors(embeddings: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension and yield each group's row indices and L2-normalised matrix."""
    dims = np.diff(to_ragged(embeddings)[1])
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        matrix = (
            embeddings.take(rows).flatten().to_numpy().astype(float).reshape(-1, dim)
        )
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
