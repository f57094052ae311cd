"""Shared steps for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """True for arrays whose components are all numbers; false for null."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, number), F.lit(False))


def longest(vectors: DataFrame, vector_col: str) -> int:
    """The largest number of components; shorter vectors count as filled up with zeros."""
    return vectors.agg(F.max(F.size(vector_col))).first()[0] or 0


def matrix(vectors: pd.Series, width: int, kind: type = np.float64) -> np.ndarray:
    """One row a vector, filled up with zeros."""
    rows = np.zeros((len(vectors), width), kind)
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


def sample_vectors(vectors: DataFrame, id_col: str, vector_col: str, most: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows of at most ``most`` vectors, spread by a hash of the id and the same on every run."""
    rows = vectors.select(id_col, vector_col).orderBy(F.xxhash64(id_col), id_col).limit(most).collect()
    return np.array([row[0] for row in rows], np.int64), matrix(pd.Series([row[1] for row in rows], dtype=object), width)
