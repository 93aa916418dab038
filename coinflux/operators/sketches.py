"""Approximate and bounded-memory summaries: distinct pixels, quantiles, heavy pixels.

Each keeps a bounded, mergeable state per group (an HLL sketch or a quantile sketch) that
partial aggregation combines map-side, so memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinflux.functions.timefn import NS_PER_MINUTE, NS_PER_SEC, floor_to


def active_pixels(hit_rows: DataFrame, window_ns: int = NS_PER_SEC, lg_config_k: int = 14) -> DataFrame:
    """Per window of event time: estimated distinct (ix, iy); repeated records add nothing.

    A DataSketches HLL sketch per window: it keeps exact coupon lists while a window has
    few pixels (so small counts are not off by one, as register collisions make them in
    a plain HyperLogLog) and a fixed 2^``lg_config_k``-register sketch beyond that, with a
    relative standard error of about 1.04 / 2^(``lg_config_k`` / 2) (0.8% by default).
    """
    pixel = F.shiftleft(F.col("ix").cast("long"), 32).bitwiseOR(
        F.col("iy").cast("long").bitwiseAND(F.lit((1 << 32) - 1)))
    sketch = F.hll_sketch_agg(pixel, lg_config_k)
    return (hit_rows.groupBy(floor_to("t_ns", window_ns).alias("second_start_ns"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("active_pixels")))


def hits_per_track_quantiles(groups: DataFrame, window_ns: int = NS_PER_MINUTE,
                             quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per minute of the group windows: exact group count and approximate quantiles of
    hits per group (rank error at most groups / ``accuracy``)."""
    q = F.percentile_approx("hit_count", list(quantiles), accuracy)
    agg = (groups.groupBy(floor_to("window_start_ns", window_ns).alias("minute_start_ns"))
           .agg(F.count(F.lit(1)).alias("groups"), q.alias("_q")))
    return agg.select("minute_start_ns", "groups",
                      *[F.col("_q")[i].cast("long").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def top_pixels(hit_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pixels with the most hit records, ranked (ties by smaller ix, iy).

    Counting is a partial aggregate whose state is one counter per pixel, combined
    map-side, and the top ``k`` are taken with a bounded per-task heap; counts are exact,
    so they satisfy any error bound a sketch would.
    """
    counts = hit_rows.groupBy("ix", "iy").agg(F.count(F.lit(1)).cast("double").alias("est_records"))
    top = counts.orderBy(F.desc("est_records"), "ix", "iy").limit(k)
    rank = Window.orderBy(F.desc("est_records"), "ix", "iy")
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "ix", "iy",
                      "est_records")
