"""Vectors from table columns: which ones count, and how they get into arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Steps of the grid between 0 and 1 that components are rounded down to where sums must be exact.
GRID = 256


def finite(vector: str) -> Column:
    """Whether every component is a finite number; false for a NULL or empty vector."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) if len(vectors) else np.zeros((0, dims))


def on_grid(vectors: pd.Series, dims: int) -> np.ndarray:
    """The same, with every component c as the integer floor(``GRID`` * c)."""
    return np.floor(matrix(vectors, dims) * GRID).astype(np.int64)
