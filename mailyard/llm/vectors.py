"""Vectors as rows of a numpy matrix, and the test of which vectors can be compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether the vector has components and all of them are finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def matrix(vectors: pd.Series, dtype: type) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    rows = vectors.tolist()
    width = max(len(r) for r in rows)
    if all(len(r) == width for r in rows):
        return np.array(rows, dtype=dtype)
    out = np.zeros((len(rows), width), dtype=dtype)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out
