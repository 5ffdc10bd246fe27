"""Embedding vectors as whole numbers, exact in every sum and product."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

# Products and their sums over up to 64 components are exact in floating point below this size.
EXACT = 1 << 22


def finite(vector: str) -> Column:
    """Whether a vector column is set and all its components are set and finite."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` for every component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))


def workable(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in a type whose sums of products are exact: fast if small, else of any size."""
    return values.astype(np.float64 if np.abs(values).max(initial=0) < EXACT else object)
