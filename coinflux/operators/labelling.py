"""Signal/noise labelling of hits and hit-level collapsing of repeated records.

A hit is identified by ``(ix, iy, time_sec, time_nanosec)`` exactly as decoded, so two
spellings of one instant are two keys. A hit is signal when at least one track lies within
the coincidence tolerance of it; repeated copies and arrival order never change the label
(signal wins), and each key leaves exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS
from coinflux.operators.matching import flag_covered
from coinflux.schemas import HIT_KEY


def label_hits(hits: DataFrame, tracks: DataFrame, lower_ns: int = DEFAULTS.lower_ns,
               upper_ns: int = DEFAULTS.upper_ns, *, with_time: bool = False) -> DataFrame:
    """One row per distinct hit key with ``is_signal``.

    ``hits`` need the key columns and ``t_ns``; ``tracks`` need ``t_ns``. Tracks are
    summed up per bucket of time, so a hit meets at most one row and no (hit, track) pairs
    are formed, however many tracks pile up. Repeated
    hit rows need no prior deduplication: they collapse in the labelling aggregate, which
    runs on the partitioning of the join. ``with_time`` keeps ``t_ns``.
    """
    keys = HIT_KEY + ["t_ns"]
    labelled = flag_covered(hits, "t_ns", tracks, "t_ns", keys, lower_ns, upper_ns,
                            flag="is_signal")
    cols = HIT_KEY + (["t_ns"] if with_time else []) + ["is_signal"]
    return labelled.select(*cols)


def signal_hits(pairs: DataFrame) -> DataFrame:
    """The hit of every track-hit pair, flagged as signal: one row per pair."""
    return pairs.select("ix", "iy", F.col("hit_time_sec").alias("time_sec"),
                        F.col("hit_time_nanosec").alias("time_nanosec"),
                        F.col("hit_t_ns").alias("t_ns"), F.lit(True).alias("is_signal"))


def distinct_hits(hit_records: DataFrame) -> DataFrame:
    """One row per hit key with ``t_ns``, the number of records holding it and
    ``is_signal = false``.

    ``hit_records`` may still contain repeated rows of one record (same partition and
    offset): the copy count is distinct over (partition, offset), so those count once
    while producer retries at other offsets count separately. Spark plans the distinct
    count as one shuffle on the hit key with map-side combining.
    """
    return (hit_records.groupBy(*HIT_KEY)
            .agg(F.first("t_ns").alias("t_ns"),
                 F.count_distinct("partition", "offset").alias("copies"))
            .withColumn("is_signal", F.lit(False)))


def distinct_hit_keys(hit_rows: DataFrame) -> DataFrame:
    """Distinct hit keys with their ``t_ns``."""
    return hit_rows.select(*HIT_KEY, "t_ns").dropDuplicates(HIT_KEY)


def debounce_hits(hits: DataFrame, tracks: DataFrame, hold: str = "1 second") -> DataFrame:
    """Each hit once per burst of arrivals, with its label.

    Copies of a hit key whose broker times follow each other by less than ``hold`` leave as
    one row (``arrived_from``, the first arrival, and ``leaves_at``, ``hold`` after the
    last); a copy after a longer pause leaves again. Only recorded times count, so a replay
    gives the same rows. ``hits`` need the key columns, ``t_ns`` and ``timestamp``.
    """
    keys = HIT_KEY + ["t_ns"]
    bursts = (hits.groupBy(*keys, F.session_window("timestamp", hold).alias("_w")).agg(
        F.count_distinct("partition", "offset").alias("copies"))
        .select(*keys, "copies", F.col("_w.start").alias("arrived_from"), F.col("_w.end").alias("leaves_at")))
    shown = ["arrived_from", "leaves_at", "copies"]
    return flag_covered(bursts, "t_ns", tracks, "t_ns", keys + shown, flag="is_signal").select(
        *HIT_KEY, "is_signal", *shown)
