"""Shared steps of the operators on embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null, empty or zero and has only finite components, with
    the vector as doubles. Vectors of another length than the rest are the caller's error."""
    v = F.col(vector_col).cast("array<double>")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.withColumn(vector_col, v).filter(whole & F.exists(v, lambda x: x != 0))


def forest(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the first row of each row's component."""
    root = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while len(root):
        lowest = np.where(linked, root[None, :], len(root)).min(axis=1)
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == root).all():
            break
        root = lowest
    return root
