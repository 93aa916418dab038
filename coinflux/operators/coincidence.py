"""Diagnostics of the time pairing: ambiguity, residuals, tolerance choice, background.

All functions take decoded hits and tracks (see :mod:`coinflux.operators.ingest`) and work
on *distinct* hit keys and *distinct* tracks (the eight decoded fields, -0.0 equal to 0.0
and NaN equal to NaN) unless stated otherwise. Every join is the bucketed range join of
:mod:`coinflux.operators.matching`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS, checkpoint_root
from coinflux.functions.timefn import NS_PER_MINUTE, NS_PER_SEC, floor_div, floor_to, gap_ns
from coinflux.operators.matching import flag_covered, range_join
from coinflux.operators.runs import assign_runs
from coinflux.operators.sweep import count_within, nearest_events, sweep
from coinflux.schemas import HIT_KEY, TRACK_KEY


def distinct_tracks(track_rows: DataFrame) -> DataFrame:
    """One row per track identity with its ``t_ns``.

    Grouping on the float fields normalises -0.0 to 0.0 and NaN to NaN, so a group mixing
    them shows either spelling.
    """
    return track_rows.select(*TRACK_KEY, "t_ns").dropDuplicates(TRACK_KEY)


def distinct_hit_keys(hit_rows: DataFrame) -> DataFrame:
    """One row per hit key with its ``t_ns``."""
    return hit_rows.select(*HIT_KEY, "t_ns").dropDuplicates(HIT_KEY)


def tracks_without_hits(track_rows: DataFrame, hit_rows: DataFrame,
                        lower_ns: int = DEFAULTS.lower_ns,
                        upper_ns: int = DEFAULTS.upper_ns) -> DataFrame:
    """Distinct tracks with no hit within ``lower <= hit - track <= upper``.

    Hits are summed up per bucket of time, so each track meets at most one
    segment (no track-hit pairs are formed).
    """
    flagged = flag_covered(distinct_tracks(track_rows), "t_ns", hit_rows, "t_ns",
                           [*TRACK_KEY, "t_ns"], -upper_ns, -lower_ns)
    return flagged.filter(~F.col("matched")).select(*TRACK_KEY, "t_ns")


def shared_hits(track_rows: DataFrame, hit_rows: DataFrame,
                lower_ns: int = DEFAULTS.lower_ns, upper_ns: int = DEFAULTS.upper_ns,
                min_tracks: int = 2) -> DataFrame:
    """Hit keys within the tolerance of ``min_tracks`` or more distinct tracks, counted by
    a sweep over time (no hit-track pairs are formed)."""
    counted = count_within(distinct_hit_keys(hit_rows), "t_ns", distinct_tracks(track_rows),
                           "t_ns", HIT_KEY, {"tracks": (lower_ns, upper_ns)})
    return counted.filter(F.col("tracks") >= min_tracks)


def nearest_track_per_hit(track_rows: DataFrame, hit_rows: DataFrame,
                          lower_ns: int = DEFAULTS.lower_ns,
                          upper_ns: int = DEFAULTS.upper_ns) -> DataFrame:
    """For each matched hit key: the closest track time (ties to the earlier), the time
    difference hit - track and the number of distinct track times in range.

    The closest track before and after each hit and the candidate count come from sweeps
    over time, so no hit-track pairs are formed however many tracks pile up. The window
    must contain zero (lower <= 0 <= upper), so the closest track in range is the closest
    before or after the hit.
    """
    if not lower_ns <= 0 <= upper_ns:
        raise ValueError("the tolerance window must contain zero")
    keys = distinct_hit_keys(hit_rows)
    track_times = track_rows.select("t_ns").distinct()
    near = sweep(keys, "t_ns", track_times, "t_ns", [*HIT_KEY, "t_ns"],
                 {"candidates": (lower_ns, upper_ns)}, nearest=True)
    d_prev, d_next = gap_ns("t_ns", "prev_t"), gap_ns("next_t", "t_ns")
    ok_prev = F.col("prev_t").isNotNull() & (d_prev <= upper_ns) & (d_prev >= lower_ns)
    ok_next = F.col("next_t").isNotNull() & (-d_next >= lower_ns) & (-d_next <= upper_ns)
    best = (F.when(ok_prev & ok_next, F.when(d_prev <= d_next, F.col("prev_t"))
                   .otherwise(F.col("next_t")))
            .when(ok_prev, F.col("prev_t")).when(ok_next, F.col("next_t")))
    chosen = near.withColumn("track_t_ns", best)
    return (chosen.filter(F.col("candidates") > 0)
            .select(*HIT_KEY, "track_t_ns", (F.col("t_ns") - F.col("track_t_ns")).alias("delta_ns"),
                    "candidates"))


def time_residual_histogram(pairs: DataFrame, bin_ns: int = 1_000) -> DataFrame:
    """Pairs per bin of hit - track time; bin = floor(delta / bin_ns)."""
    delta = F.col("hit_t_ns") - F.col("track_t_ns")
    return (pairs.groupBy(floor_div(delta, bin_ns).cast("int").alias("bin_us"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def hit_multiplicity_histogram(track_rows: DataFrame, hit_rows: DataFrame,
                               lower_ns: int = DEFAULTS.lower_ns,
                               upper_ns: int = DEFAULTS.upper_ns) -> DataFrame:
    """How many distinct tracks have n distinct hit keys in range, for each n (0 too);
    the per-track counts come from a sweep over time."""
    per_track = count_within(distinct_tracks(track_rows), "t_ns", distinct_hit_keys(hit_rows),
                             "t_ns", TRACK_KEY, {"n": (-upper_ns, -lower_ns)})
    return (per_track.groupBy(F.col("n").alias("hits_per_track"))
            .agg(F.count(F.lit(1)).alias("tracks")))


def track_pileup_per_second(track_rows: DataFrame, tolerance_ns: int = DEFAULTS.upper_ns,
                            window_ns: int = NS_PER_SEC) -> DataFrame:
    """Per second: distinct tracks, and those with another distinct track within
    ``tolerance_ns`` (equal times count). Each track counts the distinct tracks around it
    with a sweep over time, itself included, so no track pairs are formed."""
    tracks = distinct_tracks(track_rows)
    counted = count_within(tracks, "t_ns", tracks, "t_ns", [*TRACK_KEY, "t_ns"],
                           {"_around": (-tolerance_ns, tolerance_ns)})
    return (counted.groupBy(floor_to("t_ns", window_ns).alias("second_start_ns"))
            .agg(F.count(F.lit(1)).alias("tracks"),
                 F.count_if(F.col("_around") > 1).alias("piled_up")))


def accidental_coincidences(track_rows: DataFrame, hit_rows: DataFrame,
                            tolerance_ns: int = DEFAULTS.upper_ns,
                            shift_ns: int = 1_000_000,
                            window_ns: int = NS_PER_MINUTE) -> DataFrame:
    """Per minute of track time: distinct tracks, on-time pairs, and pairs in windows
    shifted by +-``shift_ns``, whose mean estimates random coincidences.

    Pairs are counted per track by one sweep over time with three windows, so no pairs
    are formed, then summed per minute.
    """
    # windows on track - hit; a hit shifted by +d after the track has track - hit = -d
    windows = {"on_time": (-tolerance_ns, tolerance_ns),
               "off_plus": (-shift_ns - tolerance_ns, -shift_ns + tolerance_ns),
               "off_minus": (shift_ns - tolerance_ns, shift_ns + tolerance_ns)}
    per_track = count_within(distinct_tracks(track_rows), "t_ns", distinct_hit_keys(hit_rows),
                             "t_ns", [*TRACK_KEY, "t_ns"], windows)
    return (per_track.groupBy(floor_to("t_ns", window_ns).alias("minute_start_ns"))
            .agg(F.count(F.lit(1)).alias("tracks"),
                 *[F.sum(k).alias(k) for k in windows])
            .withColumn("accidental", (F.col("off_plus") + F.col("off_minus")) / 2.0))


def tolerance_scan(track_rows: DataFrame, hit_rows: DataFrame,
                   tolerances: list[int] | None = None) -> DataFrame:
    """Pairs, signal hits and matched tracks for each coincidence tolerance.

    All pair-free: pairs per tolerance are summed from window counts of the tracks (one sweep
    with a window per tolerance); a hit is signal at a tolerance when its nearest track is
    within it, and a track matched when its nearest hit is (nearest-event sweeps). Tracks of one
    time have the same hits around them, so each track time is looked up once, and one aggregate
    takes all figures of the tracks from that sweep. The per-tolerance figures are unpivoted to
    one row each.
    """
    tols = sorted(tolerances or [10_000 * k for k in range(1, 11)])
    tracks = distinct_tracks(track_rows)
    hits = distinct_hit_keys(hit_rows)
    track_times = tracks.groupBy("t_ns").agg(F.count(F.lit(1)).alias("_tracks"))
    trk_near = sweep(track_times, "t_ns", hits.select("t_ns"), "t_ns", ["t_ns", "_tracks"],
                     {f"_p{i}": (-t, t) for i, t in enumerate(tols)}, nearest=True)
    hit_near = nearest_events(hits, "t_ns", tracks.select("t_ns"), "t_ns", [*HIT_KEY, "t_ns"])

    distance = F.least(gap_ns("t_ns", "prev_t"), gap_ns("next_t", "t_ns")).alias("_d")
    trk_sums = trk_near.select("*", distance).agg(
        *[F.sum(F.col("_tracks") * F.col(f"_p{i}")).alias(f"_p{i}") for i in range(len(tols))],
        *[F.sum(F.when(F.col("_d") <= t, F.col("_tracks"))).alias(f"_m{i}") for i, t in enumerate(tols)])
    hit_sums = hit_near.select(distance).agg(
        *[F.count_if(F.col("_d") <= t).alias(f"_h{i}") for i, t in enumerate(tols)])
    # two one-row aggregates, combined by a union and a final aggregate (no join)
    row = trk_sums.unionByName(hit_sums, allowMissingColumns=True)
    row = row.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in row.columns])
    levels = F.array(*[F.struct(F.lit(t).cast("long").alias("tolerance_ns"),
                                F.col(f"_p{i}").alias("pairs"),
                                F.col(f"_h{i}").alias("signal_hits"),
                                F.col(f"_m{i}").alias("matched_tracks"))
                       for i, t in enumerate(tols)])
    return row.select(F.explode(levels).alias("_l")).select("_l.*")


def pixel_time_offsets(track_rows: DataFrame, hit_rows: DataFrame,
                       lower_ns: int = DEFAULTS.lower_ns, upper_ns: int = DEFAULTS.upper_ns,
                       iterations: int = 3, n_sigma: float = 3.0,
                       min_residuals: int = 5) -> DataFrame:
    """Per pixel timing offset from track-hit residuals with repeated sigma clipping.

    Residuals are hit - track over distinct (track, hit key) pairs, joined once and counted per
    pixel and difference. Each round computes mean and population standard deviation per
    pixel from the counts and keeps residuals within ``n_sigma`` of the mean.
    """
    tracks = distinct_tracks(track_rows).select(F.col("t_ns").alias("_t_t"),
                                                *[F.col(c).alias(f"_t_{c}") for c in TRACK_KEY])
    hits = distinct_hit_keys(hit_rows)
    pairs = range_join(tracks, hits, "_t_t", "t_ns", lower_ns, upper_ns)
    checkpoint_root(hit_rows.sparkSession)
    kept = (pairs.groupBy("ix", "iy", (F.col("t_ns") - F.col("_t_t")).alias("r")).agg(F.count(F.lit(1)).alias("n"))
            .checkpoint())
    n, r = F.col("n"), F.col("r").cast("double")

    def stats() -> DataFrame:
        mean = F.sum(n * r) / F.sum(n)
        spread = F.sqrt(F.greatest(F.lit(0.0), F.sum(n * r * r) / F.sum(n) - mean * mean))
        return kept.groupBy("ix", "iy").agg(mean.alias("offset_ns"), spread.alias("spread_ns"), F.sum("n").alias("kept"))

    kept = kept.join(stats().filter(F.col("kept") >= min_residuals).select("ix", "iy"), ["ix", "iy"], "left_semi")
    for _ in range(iterations):
        near = F.abs(r - F.col("offset_ns")) <= F.lit(n_sigma) * F.col("spread_ns")
        kept = kept.join(stats(), ["ix", "iy"]).filter(near).select("ix", "iy", "r", "n").checkpoint()
    return stats()


def signal_rows_per_window(hit_rows: DataFrame, track_rows: DataFrame,
                           lower_ns: int = DEFAULTS.lower_ns, upper_ns: int = DEFAULTS.upper_ns,
                           window_ns: int = NS_PER_SEC) -> DataFrame:
    """Per window of hit time: hit rows, and hit rows with a track within the tolerance.

    Every row counts, repeats included. Whether a hit is signal depends only on its time,
    so rows are first counted per distinct time (a partial aggregate) and each time is
    matched once.
    """
    per_time = hit_rows.groupBy("t_ns").agg(F.count(F.lit(1)).alias("_rows"))
    flagged = flag_covered(per_time, "t_ns", track_rows, "t_ns", ["t_ns", "_rows"],
                           lower_ns, upper_ns, flag="_sig")
    return (flagged.groupBy(floor_to("t_ns", window_ns).alias("second_start_ns"))
            .agg(F.sum("_rows").alias("hits"),
                 F.sum(F.when(F.col("_sig"), F.col("_rows")).otherwise(0)).alias("signal")))


def spill_summary(track_rows: DataFrame, labelled: DataFrame, max_gap_ns: int = 5 * NS_PER_SEC) -> DataFrame:
    """Beam spills: runs of distinct tracks and signal hits with gaps of at most
    ``max_gap_ns`` (a spill lasts a few seconds and spills are further apart than the
    default gap). Per spill: first and last time, distinct tracks and signal hit keys.

    Signal hits lie within the tolerance of a track, so adding them to the runs changes a
    spill's span by at most the tolerance and lets one scan count both.
    """
    tracks = distinct_tracks(track_rows).select("t_ns", F.lit(1).alias("_trk"), F.lit(0).alias("_sig"))
    signal = labelled.filter("is_signal").select("t_ns", F.lit(0).alias("_trk"), F.lit(1).alias("_sig"))
    rows = assign_runs(tracks.unionByName(signal), [], "t_ns", max_gap_ns, order_cols=["_sig"])
    return (rows.groupBy(F.col("run_start_ns").alias("spill_start_ns"))
            .agg(F.max("t_ns").alias("spill_end_ns"), F.sum("_trk").cast("long").alias("tracks"),
                 F.sum("_sig").cast("long").alias("signal_hits"))
            .filter(F.col("tracks") > 0))
