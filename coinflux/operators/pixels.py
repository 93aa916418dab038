"""Pixel-plane analytics: occupancy, hot and dead pixels, bursts, live maps and displays.

The plane is a ``grid`` x ``grid`` array of pixels (240 x 240 by default). Pixels outside
it are kept wherever an operator does not say otherwise. One pixel may hold a large share
of all hits, so per-pixel work is either a partial aggregate (combined map-side) or, for
ordered scans, partitioned by pixel *and* a time chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS
from coinflux.functions.timefn import NS_PER_SEC, floor_to
from coinflux.operators.runs import assign_runs
from coinflux.schemas import HIT_KEY


def in_grid(grid: int = DEFAULTS.grid) -> Column:
    return F.col("ix").between(0, grid - 1) & F.col("iy").between(0, grid - 1)


def grid_pixels(spark: SparkSession, grid: int = DEFAULTS.grid) -> DataFrame:
    """Every pixel of the plane, generated from the grid size (grid * grid rows)."""
    return spark.range(grid * grid).select((F.col("id") / grid).cast("int").alias("ix"),
                                           (F.col("id") % grid).cast("int").alias("iy"))


def pixel_occupancy(labelled: DataFrame) -> DataFrame:
    """Per pixel: hit keys, signal keys and the first and last ``t_ns``."""
    return labelled.groupBy("ix", "iy").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if("is_signal").alias("signal"),
        F.min("t_ns").alias("first_t_ns"), F.max("t_ns").alias("last_t_ns"))


def hot_pixels(labelled: DataFrame, grid: int = DEFAULTS.grid, min_noise: int = 100,
               factor: float = 10.0) -> DataFrame:
    """Grid pixels whose noise hits are at least ``min_noise`` and exceed ``factor`` times
    the median over all grid pixels (pixels without hits count as 0).

    The median is over the fixed grid (``grid * grid`` values) and enters the filter as a
    scalar subquery.
    """
    spark = labelled.sparkSession
    noise = (labelled.filter(~F.col("is_signal") & in_grid(grid))
             .groupBy("ix", "iy").agg(F.count(F.lit(1)).alias("noise_hits")))
    per_pixel = (grid_pixels(spark, grid).join(noise, ["ix", "iy"], "left")
                 .select("ix", "iy", F.coalesce("noise_hits", F.lit(0)).alias("noise_hits")))
    median = per_pixel.select(F.percentile(F.col("noise_hits").cast("double"), 0.5)).scalar()
    hot = per_pixel.filter((F.col("noise_hits") >= min_noise)
                           & (F.col("noise_hits") > F.lit(factor) * median))
    return hot.select("ix", "iy", F.col("noise_hits").cast("long"),
                      median.alias("median_noise"),
                      F.when(median != 0, F.col("noise_hits") / median).alias("ratio"))


def dead_pixels(hit_rows: DataFrame, spark: SparkSession | None = None,
                grid: int = DEFAULTS.grid) -> DataFrame:
    """Grid pixels without a single valid hit record."""
    spark = spark or hit_rows.sparkSession
    fired = hit_rows.filter(in_grid(grid)).groupBy("ix", "iy").agg(F.count(F.lit(1)).alias("_n"))
    return grid_pixels(spark, grid).join(fired, ["ix", "iy"], "left_anti")


def label_counts_per_window(labelled: DataFrame, window_ns: int = NS_PER_SEC) -> DataFrame:
    """Per window of ``t_ns``: hit keys, signal keys and noise keys."""
    return (labelled.groupBy(floor_to("t_ns", window_ns).alias("second_start_ns"))
            .agg(F.count(F.lit(1)).alias("hits"), F.count_if("is_signal").alias("signal"))
            .withColumn("noise", F.col("hits") - F.col("signal")))


def hit_key_aliases(hit_keys: DataFrame) -> DataFrame:
    """Pixel and instant groups written with two or more (time_sec, time_nanosec) spellings."""
    return (hit_keys.groupBy("ix", "iy", "t_ns")
            .agg(F.count(F.lit(1)).alias("spellings"), F.min("time_sec").alias("min_time_sec"))
            .filter(F.col("spellings") >= 2))


def pixel_bursts(hit_keys: DataFrame, max_gap_ns: int = 1_000_000, min_hits: int = 3,
                 chunk_ns: int = NS_PER_SEC // 10) -> DataFrame:
    """Runs of a pixel's hits in which each follows the previous by at most ``max_gap_ns``,
    with at least ``min_hits`` hit keys; see :func:`coinflux.operators.runs.assign_runs`."""
    rows = assign_runs(hit_keys.select("ix", "iy", "t_ns", "time_sec"), ["ix", "iy"], "t_ns",
                       max_gap_ns, chunk_ns, ["time_sec"])
    bursts = rows.groupBy("ix", "iy", F.col("run_start_ns").alias("start_ns")).agg(
        F.max("t_ns").alias("end_ns"), F.count(F.lit(1)).alias("hits"))
    return bursts.filter(F.col("hits") >= min_hits)


def live_hits(labelled: DataFrame, ttl_ns: int = DEFAULTS.live_ttl_ns,
              step_ns: int = DEFAULTS.live_step_ns) -> DataFrame:
    """Per frame end E (a multiple of ``step_ns``) and pixel: labelled hits with
    E - ttl <= t_ns < E, and how many of them are signal.

    Each hit is copied into the ttl/step frames that show it, then counted with a partial
    aggregate.
    """
    frames = -(-ttl_ns // step_ns)
    first_end = floor_to("t_ns", step_ns) + F.lit(step_ns)
    ends = F.transform(F.sequence(F.lit(0), F.lit(frames - 1)),
                       lambda k: first_end + k.cast("long") * F.lit(step_ns))
    exploded = labelled.select("ix", "iy", "t_ns", "is_signal",
                               F.explode(ends).alias("frame_end_ns"))
    shown = exploded.filter(F.col("frame_end_ns") - F.lit(ttl_ns) <= F.col("t_ns"))
    return shown.groupBy("frame_end_ns", "ix", "iy").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if("is_signal").alias("signal"))


def canvas_xy(grid: int = DEFAULTS.grid, canvas: int = DEFAULTS.canvas) -> list[Column]:
    """Pixel scaled from the grid to the canvas, in double: ix / grid * canvas."""
    return [(F.col("ix").cast("double") / F.lit(float(grid)) * F.lit(float(canvas))).alias("x"),
            (F.col("iy").cast("double") / F.lit(float(grid)) * F.lit(float(canvas))).alias("y")]


def display_points(labelled: DataFrame, grid: int = DEFAULTS.grid,
                   canvas: int = DEFAULTS.canvas) -> DataFrame:
    """Canvas points of labelled hits: red for signal, grey for noise. None are dropped."""
    return labelled.select(*HIT_KEY, *canvas_xy(grid, canvas),
                           F.when(F.col("is_signal"), F.lit("red")).otherwise(F.lit("grey"))
                           .alias("color"))


def live_view(frames: DataFrame, grid: int = DEFAULTS.grid,
              canvas: int = DEFAULTS.canvas) -> DataFrame:
    """Live-map frames with canvas coordinates per pixel."""
    return frames.select("frame_end_ns", "ix", "iy", *canvas_xy(grid, canvas), "hits", "signal")


def sample_points(points: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli sampling)."""
    return points.sample(withReplacement=False, fraction=fraction, seed=seed)
