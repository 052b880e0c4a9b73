"""Embeddings as columns and as matrices."""

from __future__ import annotations

import math
from operator import add, mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rentalmart.llm.arrays import to_contiguous_array, list_lengths


def is_valid_vector(vector: Column) -> Column:
    """Whether a vector has a direction: it isn't null, empty or zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.coalesce(
        finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def inner_product(left: Column | str, right: Column | str) -> Column:
    """The inner product of two vectors of one size."""
    return F.aggregate(F.zip_with(left, right, mul), F.lit(0.0), add)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows of doubles. Those with fewer than `dimensions` components are padded with zeros."""
    rows = np.zeros((len(vectors), dimensions))
    rows[np.arange(dimensions) < list_lengths(vectors)[:, None]] = (
        to_contiguous_array(vectors).flatten().to_numpy()
    )
    return rows


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow or underflow at extreme magnitudes."""
    scaled = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
