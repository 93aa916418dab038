"""Analytic and monitoring queries over a folder of tables.

Each function takes a SparkSession and the folder holding the tables and returns a lazy
DataFrame with the query's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS
from coinflux.functions.timefn import NS_PER_MINUTE, floor_to
from coinflux.operators.labelling import label_hits
from coinflux.operators import (coincidence, feed, ingest, monitoring, pixels, sketches,
                                store, tracks)
from coinflux.operators.matching import flag_covered
from coinflux.plans import core, inputs
from coinflux.schemas import HIT_KEY, TRACK_KEY
from coinflux.sources.messages import distinct_records


def _hit_records(spark, base_dir) -> DataFrame:
    return distinct_records(core.hit_rows(spark, base_dir))


def _track_records(spark, base_dir) -> DataFrame:
    return distinct_records(core.track_rows(spark, base_dir))


def _both_records(spark, base_dir, cols) -> DataFrame:
    return _hit_records(spark, base_dir).select(*cols).unionByName(
        _track_records(spark, base_dir).select(*cols))


# --- pixels -------------------------------------------------------------------------------

def pixel_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.pixel_occupancy(core.labelled_with_time(spark, base_dir))


def hot_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.hot_pixels(core.labelled_with_time(spark, base_dir))


def dead_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.dead_pixels(core.hit_rows(spark, base_dir), spark)


def label_counts_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.label_counts_per_window(core.labelled_with_time(spark, base_dir))


def pixel_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.pixel_bursts(coincidence.distinct_hit_keys(core.hit_rows(spark, base_dir)))


def hit_key_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.hit_key_aliases(coincidence.distinct_hit_keys(core.hit_rows(spark, base_dir)))


def display_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.display_points(core.label_hits(spark, base_dir))


def sampled_display_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.sample_points(display_points(spark, base_dir), 0.01)


def live_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.live_hits(core.labelled_with_time(spark, base_dir))


def live_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return pixels.live_view(live_hits(spark, base_dir))


# --- coincidence diagnostics --------------------------------------------------------------

def tracks_without_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return coincidence.tracks_without_hits(core.track_rows(spark, base_dir),
                                           core.hit_rows(spark, base_dir))


def shared_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return coincidence.shared_hits(core.track_rows(spark, base_dir), core.hit_rows(spark, base_dir))


def nearest_track_per_hit(spark: SparkSession, base_dir: str) -> DataFrame:
    return coincidence.nearest_track_per_hit(core.track_rows(spark, base_dir),
                                             core.hit_rows(spark, base_dir))


def time_residual_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return coincidence.time_residual_histogram(core.pairs(spark, base_dir))


def hit_multiplicity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return coincidence.hit_multiplicity_histogram(core.track_rows(spark, base_dir),
                                                  core.hit_rows(spark, base_dir))


def track_pileup_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    return coincidence.track_pileup_per_second(core.track_rows(spark, base_dir))


def accidental_coincidences(spark: SparkSession, base_dir: str) -> DataFrame:
    return coincidence.accidental_coincidences(core.track_rows(spark, base_dir),
                                               core.hit_rows(spark, base_dir))


def tolerance_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return coincidence.tolerance_scan(core.track_rows(spark, base_dir),
                                      core.hit_rows(spark, base_dir))


def spill_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beam spills found from gaps in track times, with tracks and signal hits per spill."""
    return coincidence.spill_summary(core.track_rows(spark, base_dir),
                                     core.labelled_with_time(spark, base_dir))


def pixel_time_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return coincidence.pixel_time_offsets(core.track_rows(spark, base_dir),
                                          core.hit_rows(spark, base_dir))


def track_position_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct tracks per one-centimetre cell of (x, y), and those matched by a hit."""
    hits = core.hit_rows(spark, base_dir).select("t_ns")
    dt = coincidence.distinct_tracks(core.track_rows(spark, base_dir))
    finite = ~F.isnan("x") & ~F.isnan("y") & (F.abs("x") != float("inf")) & (F.abs("y") != float("inf"))
    dt = dt.filter(finite)
    flagged = flag_covered(dt, "t_ns", hits, "t_ns", TRACK_KEY + ["t_ns"], -DEFAULTS.upper_ns,
                           -DEFAULTS.lower_ns)
    return (flagged.groupBy(F.floor(F.col("x").cast("double")).cast("int").alias("cell_x"),
                            F.floor(F.col("y").cast("double")).cast("int").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("tracks"), F.count_if("matched").alias("matched")))


def run_summary_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of event time: hit and track volumes, signal hits and matched tracks."""
    minute = floor_to("t_ns", NS_PER_MINUTE).alias("minute_start_ns")
    metrics = ["hit_records", "distinct_hits", "signal_hits", "track_records",
               "distinct_tracks", "matched_tracks"]

    def part(df, **cols):
        return df.select("minute_start_ns", *[
            (cols[m] if m in cols else F.lit(0)).cast("long").alias(m) for m in metrics])

    hit_recs = (_hit_records(spark, base_dir).groupBy(minute)
                .agg(F.count(F.lit(1)).alias("n")))
    labelled = (core.labelled_with_time(spark, base_dir).groupBy(minute)
                .agg(F.count(F.lit(1)).alias("d"), F.count_if("is_signal").alias("s")))
    track_recs = (_track_records(spark, base_dir).groupBy(minute)
                  .agg(F.count(F.lit(1)).alias("n")))
    dt = coincidence.distinct_tracks(core.track_rows(spark, base_dir))
    matched = flag_covered(dt, "t_ns", core.hit_rows(spark, base_dir).select("t_ns"), "t_ns",
                           TRACK_KEY + ["t_ns"], -DEFAULTS.upper_ns, -DEFAULTS.lower_ns)
    track_sets = (matched.groupBy(minute)
                  .agg(F.count(F.lit(1)).alias("d"), F.count_if("matched").alias("m")))
    union = (part(hit_recs, hit_records=F.col("n"))
             .unionByName(part(labelled, distinct_hits=F.col("d"), signal_hits=F.col("s")))
             .unionByName(part(track_recs, track_records=F.col("n")))
             .unionByName(part(track_sets, distinct_tracks=F.col("d"), matched_tracks=F.col("m"))))
    return union.groupBy("minute_start_ns").agg(*[F.sum(m).alias(m) for m in metrics])


# --- monitoring ---------------------------------------------------------------------------

def time_field_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["topic", "partition", "offset", "time_sec", "time_nanosec", "t_ns"]
    return monitoring.time_field_checks(_both_records(spark, base_dir, cols))


def track_quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return monitoring.track_quality_flags(core.ingest_tracks(spark, base_dir))


def arrival_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["topic", "partition", "offset", "timestamp", "t_ns"]
    return monitoring.arrival_delay_stats(_both_records(spark, base_dir, cols))


def approx_arrival_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["topic", "partition", "offset", "timestamp", "t_ns"]
    return monitoring.arrival_delay_quantiles(_both_records(spark, base_dir, cols))


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["topic", "partition", "offset", "timestamp", "t_ns"]
    return monitoring.late_records(_both_records(spark, base_dir, cols))


def partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    decoded = (ingest.decode_hits(inputs.hit_messages(spark, base_dir))
               .select("topic", "partition", "offset", "timestamp", "value_length", "reason")
               .unionByName(ingest.decode_tracks(inputs.track_messages(spark, base_dir))
                            .select("topic", "partition", "offset", "timestamp",
                                    "value_length", "reason")))
    return monitoring.partition_profile(decoded)


def duplicate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = inputs.hit_messages(spark, base_dir).unionByName(inputs.track_messages(spark, base_dir))
    return monitoring.duplicate_payloads(msgs)


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = (inputs.hit_messages(spark, base_dir).select("topic", "partition", "offset")
            .unionByName(inputs.track_messages(spark, base_dir).select("topic", "partition", "offset")))
    return monitoring.consumer_lag(inputs.consumer_offsets(spark, base_dir), msgs)


# --- feed ---------------------------------------------------------------------------------

def feed_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_validate(inputs.feed_messages(spark, base_dir))


def feed_rejects_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_rejects_by_reason(inputs.feed_messages(spark, base_dir))


def session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.session_activity(inputs.feed_messages(spark, base_dir))


def feed_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_export(core.label_hits(spark, base_dir))


# --- sketches -----------------------------------------------------------------------------

def approx_active_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.active_pixels(core.hit_rows(spark, base_dir))


def approx_hits_per_track_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    groups = core.counted_groups(spark, base_dir)
    return sketches.hits_per_track_quantiles(groups)


def approx_top_pixels(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.top_pixels(core.hit_rows(spark, base_dir).dropDuplicates(["partition", "offset"]))


# --- store --------------------------------------------------------------------------------

def store_label_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.label_changes(inputs.hit_store(spark, base_dir), core.label_hits(spark, base_dir))


def replay_time_range(spark: SparkSession, base_dir: str,
                      from_ns: int = 1772413200 * 10 ** 9,
                      to_ns: int = 1772416800 * 10 ** 9) -> DataFrame:
    """Relabel the hits with from_ns <= t_ns < to_ns against all tracks.

    The hit side is filtered before the join; tracks are kept only where they can reach a
    hit of the range (within the tolerance of its edges), which prunes the scan.
    """
    hits = core.hit_rows(spark, base_dir).filter(F.col("t_ns").between(from_ns, to_ns - 1))
    # a track at t pairs with hits in [t + lower, t + upper]
    trks = core.track_rows(spark, base_dir).filter(
        F.col("t_ns").between(from_ns - DEFAULTS.upper_ns, to_ns - 1 - DEFAULTS.lower_ns))
    return label_hits(hits, trks).select(*HIT_KEY, "is_signal")
