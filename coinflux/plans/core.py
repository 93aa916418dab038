"""The detector job's core queries over a folder of tables: decode, pair, label, group.

Each function takes a SparkSession and the folder holding the tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS
from coinflux.operators import ingest, labelling, matching, tracks
from coinflux.plans import inputs
from coinflux.schemas import HIT_KEY


# --- decoded inputs -----------------------------------------------------------------------

def ingest_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed hits, one row per valid hit record."""
    return ingest.ingest_hits(inputs.hit_messages(spark, base_dir))


def ingest_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed tracks, one row per valid track record."""
    return ingest.ingest_tracks(inputs.track_messages(spark, base_dir))


def rejected_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undecodable hit and track records with the reason."""
    return ingest.rejected_payloads(inputs.hit_messages(spark, base_dir),
                                    inputs.track_messages(spark, base_dir))


def hit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.valid_hit_rows(inputs.hit_messages(spark, base_dir))


def track_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.valid_track_rows(inputs.track_messages(spark, base_dir))


# --- pairing and labelling ----------------------------------------------------------------

def pairs(spark: SparkSession, base_dir: str, lower_ns: int = DEFAULTS.lower_ns,
          upper_ns: int = DEFAULTS.upper_ns) -> DataFrame:
    """Record-level track-hit pairs within the tolerance."""
    return matching.pair_tracks_hits(track_rows(spark, base_dir), hit_rows(spark, base_dir),
                                     lower_ns, upper_ns, distinct_records=True)


def record_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track-hit pairs with the record ids of both sides, repeated rows not yet collapsed,
    for queries that group pairs and count each record pair once in that aggregate."""
    return matching.pair_tracks_hits(track_rows(spark, base_dir), hit_rows(spark, base_dir),
                                     keep_ids=True)


def interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every track record paired with every hit record within +-70 us."""
    return pairs(spark, base_dir)


def signal_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hit of every pair, flagged as signal."""
    return labelling.signal_hits(pairs(spark, base_dir))


def labels(spark: SparkSession, base_dir: str, *, with_time: bool = False) -> DataFrame:
    return labelling.label_hits(hit_rows(spark, base_dir), track_rows(spark, base_dir),
                                with_time=with_time)


def label_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct hit key, signal when a track lies within +-70 us."""
    return labels(spark, base_dir)


def distinct_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hit key with the number of records holding it."""
    d = labelling.distinct_hits(hit_rows(spark, base_dir))
    return d.select(*HIT_KEY, "t_ns", "copies", "is_signal")


def debounce_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hit once per burst of its arrivals (pauses under a second), with its label."""
    return labelling.debounce_hits(hit_rows(spark, base_dir), track_rows(spark, base_dir))


# --- per-track groups and statistics -----------------------------------------------------

def hits_per_track(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit lists per track and millisecond of pair time."""
    return tracks.hits_per_track(record_pairs(spark, base_dir), anchor="pair")


def hits_per_track_by_track(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit lists per track, windowed on the track's own time."""
    return tracks.hits_per_track(record_pairs(spark, base_dir), anchor="track")


def counted_groups(spark: SparkSession, base_dir: str, anchor: str = "pair") -> DataFrame:
    """Number of hits per track and millisecond, without forming pairs."""
    return tracks.counted_groups(hit_rows(spark, base_dir), track_rows(spark, base_dir), anchor=anchor)


def track_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per second: track groups and mean hits per group (pair-time windows)."""
    return tracks.track_stats(counted_groups(spark, base_dir))


def track_stats_by_track(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per second: tracks with hits and their mean hits (track-time windows)."""
    return tracks.track_stats(counted_groups(spark, base_dir, anchor="track"))


def stats_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report line of each per-second statistics row."""
    return tracks.stats_report(track_stats(spark, base_dir))


def labelled_with_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled hits with ``t_ns``."""
    return labels(spark, base_dir, with_time=True)


def out_of_grid_hits(spark: SparkSession, base_dir: str, grid: int = DEFAULTS.grid) -> DataFrame:
    """Labelled hits whose pixel lies outside the grid."""
    lab = labels(spark, base_dir)
    inside = F.col("ix").between(0, grid - 1) & F.col("iy").between(0, grid - 1)
    return lab.filter(~inside)
