"""Embeddings as columns and as matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_BATCH_ELEMENTS = 2**18


def filter_valid_vectors(rows: DataFrame, dimension: int | None = None) -> DataFrame:
    """The rows whose ``vector`` has a direction: not null or zero, and finite throughout."""
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    usable = rows.filter(is_finite & F.exists("vector", lambda x: x != 0))
    return usable if dimension is None else usable.filter(F.size("vector") == dimension)


def infer_dimension(rows: DataFrame) -> int:
    """The length that most usable vectors have; the shorter on a tie, and 1 if there are none."""
    lengths = (
        filter_valid_vectors(rows).groupBy(F.size("vector").alias("length")).count()
    )
    commonest = lengths.orderBy(F.desc("count"), "length").first()
    return commonest.length if commonest else 1


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of doubles. Scaling by powers of two is exact, and keeps squares finite."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def inner_products(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Of each ``left[i]`` with ``right[j]``. Unlike in a matrix product, equal rows tie exactly."""
    parts = 1 + len(i) * left.shape[1] // _MAX_BATCH_ELEMENTS
    pairs = zip(np.array_split(i, parts), np.array_split(j, parts))
    return np.concatenate([(left[a] * right[b]).sum(axis=1) for a, b in pairs])


def cosine_similarities(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    squares = (left * left).sum(axis=1)[i] * (right * right).sum(axis=1)[j]
    return inner_products(left, right, i, j) / np.sqrt(squares)
