"""Per-track hit collection and per-second track statistics.

Tracks carry no id: a track is its eight decoded fields, so identical payloads at several
offsets form one track and pool their pairs. Spark's grouping normalises floating keys,
so -0.0 groups with 0.0 and NaN with NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS
from coinflux.functions.text import report_line
from coinflux.functions.timefn import floor_div, floor_to
from coinflux.operators.matching import PAIR_IDS
from coinflux.operators.sweep import minus, sweep
from coinflux.sources.messages import RECORD_ID

PAIR_TRACK = ["x", "y", "z", "vx", "vy", "vz", "track_time_sec", "track_time_nanosec"]
TRACK_OUT = ["x", "y", "z", "vx", "vy", "vz", "time_sec", "time_nanosec"]


def _window_column(anchor: str, window_ns: int):
    if anchor == "pair":
        return floor_to("pair_t_ns", window_ns)
    if anchor == "track":
        return floor_to("track_t_ns", window_ns)
    raise ValueError(f"anchor must be 'pair' or 'track', not {anchor!r}")


def hits_per_track(pairs: DataFrame, window_ns: int = DEFAULTS.group_window_ns,
                   anchor: str = "pair") -> DataFrame:
    """Hits of each track per tumbling window, repeats kept.

    ``anchor="pair"`` windows on the pair time (the later of track and hit), so a track
    whose pairs straddle a window edge gives two rows; ``anchor="track"`` windows on the
    track's own time, one row per track. Lists are sorted by (t_ns, ix, iy, time_sec).

    Pairs carrying record ids (``keep_ids`` of the pairing) are collected as a set over
    (hit, record ids), so a record pair repeated by repeated input rows counts once while
    equal payloads at different offsets still count separately.
    """
    with_ids = all(c in pairs.columns for c in PAIR_IDS)
    elem = F.struct(F.col("hit_t_ns").alias("t_ns"), "ix", "iy",
                    F.col("hit_time_sec").alias("time_sec"),
                    F.col("hit_time_nanosec").alias("time_nanosec"),
                    *([F.struct(*PAIR_IDS).alias("ids")] if with_ids else []))
    collect = F.collect_set(elem) if with_ids else F.collect_list(elem)
    grouped = (pairs.withColumn("window_start_ns", _window_column(anchor, window_ns))
               .groupBy(*PAIR_TRACK, "window_start_ns")
               .agg(F.sort_array(collect).alias("_hits")))
    hits = F.transform("_hits", lambda h: F.struct(h["ix"].alias("ix"), h["iy"].alias("iy"),
                                                   h["time_sec"].alias("time_sec"),
                                                   h["time_nanosec"].alias("time_nanosec")))
    return grouped.select(
        *[F.col(c).alias(o) for c, o in zip(PAIR_TRACK, TRACK_OUT)],
        "window_start_ns",
        F.size("_hits").cast("long").alias("hit_count"),
        hits.alias("hits"),
    )


def group_sizes(pairs: DataFrame, window_ns: int = DEFAULTS.group_window_ns,
                anchor: str = "pair", track_cols: list[str] | None = None) -> DataFrame:
    """(track, window) groups with their pair counts, without building hit lists.

    The statistics only need list sizes, so this counts pairs with a partial aggregate
    instead of collecting them; pairs carrying record ids are counted once per record pair.
    """
    cols = track_cols or PAIR_TRACK
    count = (F.count_distinct(*[F.col(c) for c in PAIR_IDS]) if all(c in pairs.columns for c in PAIR_IDS)
             else F.count(F.lit(1)))
    return (pairs.withColumn("window_start_ns", _window_column(anchor, window_ns))
            .groupBy(*cols, "window_start_ns")
            .agg(count.alias("hit_count")))


def counted_groups(hits: DataFrame, tracks: DataFrame, window_ns: int = DEFAULTS.group_window_ns,
                   anchor: str = "pair", lower_ns: int = DEFAULTS.lower_ns,
                   upper_ns: int = DEFAULTS.upper_ns) -> DataFrame:
    """The groups of :func:`group_sizes` without forming pairs, from hit and track records that
    may repeat rows.

    A pair's time is the later of its two times, so a track's hits fall into its own window up
    to the next edge, and beyond it into the windows of the hits. Each (track, window) is a
    stretch of hit time with its own bounds, whose hits one pass over time counts.
    """
    events = hits.select(*RECORD_ID, "t_ns").dropDuplicates(RECORD_ID)
    t = F.col("t_ns")
    own = (tracks.groupBy(*TRACK_OUT, "t_ns").agg(F.count_distinct("partition", "offset").alias("_copies"))
           .withColumns({"_first": minus(t, -lower_ns), "_last": minus(t, -upper_ns)}))
    if anchor == "pair":
        start = floor_to("t_ns", window_ns)
        later = F.greatest(F.lit(0), floor_div(F.try_subtract("_last", start), window_ns))
        own = own.withColumn("_n", F.explode(F.sequence(F.lit(0).cast("long"), later)))
        own = own.withColumn("window_start_ns", start + F.col("_n") * window_ns)
        own = own.withColumns({
            "_first": F.when(F.col("_n") == 0, F.col("_first")).otherwise(F.greatest("_first", "window_start_ns")),
            "_last": F.least("_last", minus(F.col("window_start_ns"), 1 - window_ns))})
    elif anchor == "track":
        own = own.withColumn("window_start_ns", floor_to("t_ns", window_ns))
    else:
        raise ValueError(f"anchor must be 'pair' or 'track', not {anchor!r}")
    keys = [*TRACK_OUT, "window_start_ns"]
    counted = sweep(own, "t_ns", events, "t_ns", [*keys, "_copies"], between={"_hits": (F.col("_first"), F.col("_last"))})
    return counted.filter("_hits > 0").select(*keys, (F.col("_hits") * F.col("_copies")).alias("hit_count"))


def track_stats(groups: DataFrame, window_ns: int = DEFAULTS.stats_window_ns) -> DataFrame:
    """Per epoch-aligned window of the group windows: group count and mean hits per group.

    ``groups`` has ``window_start_ns`` and ``hit_count`` (rows of :func:`hits_per_track`
    or :func:`group_sizes`). Windows without groups give no row.
    """
    return (groups.groupBy(floor_to("window_start_ns", window_ns).alias("window_start_ns"))
            .agg(F.count(F.lit(1)).alias("track_count"),
                 F.sum("hit_count").alias("_total"))
            .select("window_start_ns", "track_count",
                    (F.col("_total") / F.col("track_count")).alias("avg_hits_per_track")))


def with_report_line(stats: DataFrame) -> DataFrame:
    """Add ``line``: 'Tracks: <n> | Avg hits per track: <mean>'."""
    return stats.withColumn("line", report_line("track_count", "avg_hits_per_track"))


def stats_report(stats: DataFrame) -> DataFrame:
    """``window_start_ns, line`` per statistics row."""
    return stats.select("window_start_ns",
                        report_line("track_count", "avg_hits_per_track").alias("line"))
