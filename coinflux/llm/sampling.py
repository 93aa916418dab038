"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` distinct non-null keys, in the order of their hash: the same keys on
    every run, wherever the rows lie. Only the key column is read."""
    keys = rows.select(key).filter(F.col(key).isNotNull()).distinct()
    return keys.orderBy(F.xxhash64(key), key).limit(size)
