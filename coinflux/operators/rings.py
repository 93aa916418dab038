"""Cherenkov ring fit per track from the pixels of its matched hits.

An algebraic (Kasa) circle fit: minimise sum (x^2 + y^2 + D x + E y + F)^2 over the hit
pixels. The normal equations need only per-track sums of monomials up to degree three, so
the fit is one partial aggregate (combined map-side, whatever the number of hits of a
track) followed by a closed-form 3 x 3 solve in column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS
from coinflux.operators.tracks import PAIR_TRACK, TRACK_OUT


def _det3(a, b, c, d, e, f, g, h, i):
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def ring_fit(pairs: DataFrame, min_hits: int = 3, grid: int = DEFAULTS.grid) -> DataFrame:
    """Per track identity with at least ``min_hits`` distinct hit keys inside the
    grid: ring centre (in pixel units) and radius, null when the pixels are collinear."""
    inside = F.col("ix").between(0, grid - 1) & F.col("iy").between(0, grid - 1)
    hits = pairs.filter(inside).select(
                        *PAIR_TRACK, F.col("ix").cast("double").alias("x_"),
                        F.col("iy").cast("double").alias("y_"), "ix", "iy",
                        "hit_time_sec", "hit_time_nanosec").dropDuplicates(
        [*PAIR_TRACK, "ix", "iy", "hit_time_sec", "hit_time_nanosec"])
    x, y = F.col("x_"), F.col("y_")
    s = hits.groupBy(*PAIR_TRACK).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
        F.sum(x * x * x).alias("sxxx"), F.sum(y * y * y).alias("syyy"),
        F.sum(x * x * y).alias("sxxy"), F.sum(x * y * y).alias("sxyy"))
    c = {k: F.col(k) for k in ["n", "sx", "sy", "sxx", "syy", "sxy", "sxxx", "syyy", "sxxy", "sxyy"]}
    n = c["n"].cast("double")
    r1 = -(c["sxxx"] + c["sxyy"])
    r2 = -(c["sxxy"] + c["syyy"])
    r3 = -(c["sxx"] + c["syy"])
    det = _det3(c["sxx"], c["sxy"], c["sx"], c["sxy"], c["syy"], c["sy"], c["sx"], c["sy"], n)
    d = _det3(r1, c["sxy"], c["sx"], r2, c["syy"], c["sy"], r3, c["sy"], n) / det
    e = _det3(c["sxx"], r1, c["sx"], c["sxy"], r2, c["sy"], c["sx"], r3, n) / det
    f = _det3(c["sxx"], c["sxy"], r1, c["sxy"], c["syy"], r2, c["sx"], c["sy"], r3) / det
    solved = s.filter(F.col("n") >= min_hits).select(
        *[F.col(p).alias(o) for p, o in zip(PAIR_TRACK, TRACK_OUT)], "n",
        F.when(F.abs(det) > 1e-9, -d / 2).alias("centre_ix"),
        F.when(F.abs(det) > 1e-9, -e / 2).alias("centre_iy"),
        F.when(F.abs(det) > 1e-9, f).alias("_f"))
    radius2 = F.col("centre_ix") ** 2 + F.col("centre_iy") ** 2 - F.col("_f")
    return solved.select(*TRACK_OUT, F.col("n").alias("hits"), "centre_ix", "centre_iy",
                         F.when(radius2 >= 0, F.sqrt(radius2)).alias("radius"))
