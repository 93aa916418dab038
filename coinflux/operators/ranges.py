"""Balanced, deterministic cuts of a sort order into contiguous ranges.

Ordered scans (running maxima, running counts, gaps and islands) are split into ranges
that each fit one task, with a small per-range summary carrying state across range
edges. The range of a row must be the same wherever the plan is evaluated, since the rows
and the summary are computed in different branches; so the cut points are computed once,
as approximate quantiles of the sort value (``n - 1`` numbers), and each row's range is
found by a binary search over them.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.config import checkpoint_root


_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def minus(t, d: int):
    """t - d clamped to the BIGINT range."""
    if d > 0:
        return F.when(t >= F.lit(_LONG_MIN + d), t - F.lit(d)).otherwise(F.lit(_LONG_MIN))
    if d < 0:
        return F.when(t <= F.lit(_LONG_MAX + d), t - F.lit(d)).otherwise(F.lit(_LONG_MAX))
    return t


def cut_points(df: DataFrame, value: Column, ranges: int) -> list[int]:
    """Up to ``ranges - 1`` increasing BIGINT cut points splitting ``value`` into ranges
    of at most about 1.5 times the mean row count, apart from equal values."""
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    q = df.select(value.cast("double").alias("_v")).approxQuantile("_v", probs, min(0.001, 0.25 / ranges))
    return sorted({int(b) for b in q if b is not None})


def range_index(value: Column, cuts: list[int]) -> Column:
    """The number of cut points <= ``value``: 0 .. len(cuts), a binary search written as
    nested conditions (depth log2 of the number of cuts)."""

    def build(lo: int, hi: int) -> Column:
        # index among cuts[lo:hi], offset by lo
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(cuts[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(cuts))


def with_range(df: DataFrame, value: Column, ranges: int | None = None,
               name: str = "_c") -> DataFrame:
    """``df`` with column ``name``: the index of the balanced range holding ``value``.

    Finding the cut points needs a pass over ``df``; so that the rows are not computed a
    second time for the scan itself, ``df`` is first checkpointed to the shared checkpoint
    folder (``spark.checkpoint.dir``), which also cuts its lineage.
    """
    checkpoint_root(df.sparkSession)
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.checkpoint(eager=True)
    cuts = cut_points(df, value, n)
    if not cuts:
        return df.withColumn(name, F.lit(0))
    # conditions for more than a hundred cuts make a method too long for the JVM to compile
    found = Bucketizer(splits=[-math.inf, *map(float, cuts), math.inf], inputCol="_value", outputCol=name).transform(
        df.withColumn("_value", F.coalesce(value.cast("double"), F.lit(math.inf))))
    return found.withColumn(name, F.col(name).cast("int")).drop("_value")


def in_reach(df: DataFrame, t: str, cuts: list[int], before: int, after: int) -> DataFrame:
    """Each row once in every range that holds an instant from ``before`` ahead of its time ``t``
    to ``after`` behind it. ``_c`` is the range, ``_own`` tells whether the time itself is in it,
    ``_shared`` whether the row is in several."""
    at = F.col(t)
    first, last = range_index(minus(at, before), cuts), range_index(minus(at, -after), cuts)
    return (df.withColumn("_home", range_index(at, cuts)).withColumn("_all", F.sequence(first, last))
            .withColumn("_shared", F.size("_all") > 1).withColumn("_c", F.explode("_all"))
            .withColumn("_own", F.col("_c") == F.col("_home")).drop("_home", "_all"))
