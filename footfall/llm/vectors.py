"""Vectors as scaled integers, for operators whose results must not depend on rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27  # scaled components up to here keep all sums of products within 64 bits


def finite_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vector holds finite numbers only and has the commonest length, and that length (0 without such rows)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.withColumn(vector, F.col(vector).cast("array<double>")).filter(
        F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0))
    commonest = kept.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = commonest["size"] if commonest else 0
    return kept.filter(F.size(vector) == size), size


def scaled(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """One row of integers ``floor(scale * x)`` for each vector."""
    whole = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST / scale:g} of zero")
    return whole.astype(np.int64).reshape(-1, size)
