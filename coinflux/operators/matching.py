"""Time-coincidence (interval) join of tracks and hits.

A bare range condition plans as a nested-loop join. Instead the time axis is cut into
buckets as wide as the tolerance window: each hit falls into one bucket, and each track is
copied into the (at most two) buckets its window ``[t + lower, t + upper]`` touches. The
join is then an equi-join on the bucket plus the exact nanosecond range, which Spark plans
as a shuffled hash or sort-merge join (or a broadcast join when adaptive execution measures
one side small). No pair can appear twice because hits are never copied.

Buckets are tiny (140 us by default), so the key spreads evenly over the cluster; a burst
that makes one bucket heavy is split by adaptive skew-join handling.

Where only the existence of a window matters (labels, matched tracks), :func:`flag_covered`
joins points to a summary of each bucket instead, so no pairs are formed at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS
from coinflux.functions.timefn import floor_div

BUCKET = "_bucket"


def bucket_width(lower_ns: int, upper_ns: int) -> int:
    if lower_ns > upper_ns:
        raise ValueError(f"empty tolerance window [{lower_ns}, {upper_ns}]")
    return max(upper_ns - lower_ns, 1)


def point_bucket(t_ns, width: int) -> Column:
    """The bucket of an instant."""
    return floor_div(t_ns, width)


def window_buckets(t_ns, lower_ns: int, upper_ns: int, width: int) -> Column:
    """Array of the buckets touched by ``[t + lower, t + upper]``, without overflow.

    With t = q * width + r (0 <= r < width), floor((t + d) / width) = q + floor((r + d) /
    width), so the offsets are added to the small remainder, never to ``t`` itself.
    """
    t = F.col(t_ns) if isinstance(t_ns, str) else t_ns
    q = floor_div(t, width)
    r = F.pmod(t, F.lit(width))
    first = q + floor_div(r + F.lit(lower_ns), width)
    last = q + floor_div(r + F.lit(upper_ns), width)
    return F.sequence(first, last)


def range_join(left: DataFrame, right: DataFrame, left_t: str, right_t: str,
               lower_ns: int = DEFAULTS.lower_ns, upper_ns: int = DEFAULTS.upper_ns, *,
               how: str = "inner", extra: Column | None = None,
               keep_bucket: bool = False) -> DataFrame:
    """Join rows with ``lower_ns <= right[right_t] - left[left_t] <= upper_ns``.

    ``left`` rows are copied into the buckets their window touches; ``right`` rows are
    never copied, so each qualifying pair appears once and ``how`` may be ``inner`` or
    ``right_outer``. Column names of the two sides must not collide. ``extra`` adds a
    condition, such as an event-time bound that lets a streaming join evict state.
    ``keep_bucket`` keeps the right row's bucket as ``_bucket``: the join output is
    partitioned by it, so a following aggregate that groups by it shuffles nothing.
    """
    width = bucket_width(lower_ns, upper_ns)
    lb = left.withColumn(BUCKET, F.explode(window_buckets(left_t, lower_ns, upper_ns, width)))
    rb = right.withColumn(BUCKET, point_bucket(F.col(right_t), width))
    delta = rb[right_t] - lb[left_t]
    cond = (lb[BUCKET] == rb[BUCKET]) & delta.between(lower_ns, upper_ns)
    if extra is not None:
        cond = cond & extra
    joined = lb.join(rb, cond, how)
    if keep_bucket:
        return joined.drop(lb[BUCKET])
    return joined.drop(lb[BUCKET]).drop(rb[BUCKET])


PAIR_COLUMNS = ["x", "y", "z", "vx", "vy", "vz", "track_time_sec", "track_time_nanosec",
                "track_t_ns", "ix", "iy", "hit_time_sec", "hit_time_nanosec", "hit_t_ns",
                "pair_t_ns"]
# Broker record ids of the two sides of a pair: track partition and offset, hit partition
# and offset.
PAIR_IDS = ["_tp", "_to", "_hp", "_ho"]


def pair_tracks_hits(tracks: DataFrame, hits: DataFrame,
                     lower_ns: int = DEFAULTS.lower_ns,
                     upper_ns: int = DEFAULTS.upper_ns, *,
                     distinct_records: bool = False, keep_ids: bool = False) -> DataFrame:
    """Every (track, hit) with lower <= hit t_ns - track t_ns <= upper, both ends inclusive.

    ``tracks`` carry ``x, y, z, vx, vy, vz, time_sec, time_nanosec, t_ns`` and ``hits``
    carry ``ix, iy, time_sec, time_nanosec, t_ns``; each input row counts, so a payload at
    two offsets pairs twice. Output columns follow :data:`PAIR_COLUMNS`: the track fields,
    ``track_time_sec, track_time_nanosec, track_t_ns``, the hit fields,
    ``hit_time_sec, hit_time_nanosec, hit_t_ns`` and ``pair_t_ns``, the later of the two
    times.

    ``distinct_records=True`` takes inputs that may repeat rows of one broker record
    (both need ``partition`` and ``offset``) and counts each record once. Instead of a
    deduplication shuffle of each input before the join, repeated pairs are dropped after
    it, grouped by the hit's bucket and the two record ids, which reuses the join's
    partitioning.

    ``keep_ids=True`` instead keeps repeated pairs together with the record ids
    (:data:`PAIR_IDS`), for consumers that group the pairs anyway and can count each
    record pair once inside their own aggregate.
    """
    ids = distinct_records or keep_ids
    t = tracks.select("x", "y", "z", "vx", "vy", "vz",
                      F.col("time_sec").alias("track_time_sec"),
                      F.col("time_nanosec").alias("track_time_nanosec"),
                      F.col("t_ns").alias("track_t_ns"),
                      *([F.col("partition").alias("_tp"), F.col("offset").alias("_to")]
                        if ids else []))
    h = hits.select("ix", "iy",
                    F.col("time_sec").alias("hit_time_sec"),
                    F.col("time_nanosec").alias("hit_time_nanosec"),
                    F.col("t_ns").alias("hit_t_ns"),
                    *([F.col("partition").alias("_hp"), F.col("offset").alias("_ho")]
                      if ids else []))
    pairs = range_join(t, h, "track_t_ns", "hit_t_ns", lower_ns, upper_ns,
                       keep_bucket=distinct_records)
    if distinct_records:
        pairs = pairs.dropDuplicates([BUCKET, *PAIR_IDS])
    pairs = pairs.withColumn("pair_t_ns", F.greatest("track_t_ns", "hit_t_ns"))
    return pairs.select(*PAIR_COLUMNS, *(PAIR_IDS if keep_ids else []))


def flag_covered(points: DataFrame, point_t: str, windows: DataFrame, window_t: str,
                 keys: list[str], lower_ns: int = DEFAULTS.lower_ns,
                 upper_ns: int = DEFAULTS.upper_ns, flag: str = "matched") -> DataFrame:
    """One row per distinct ``keys`` of ``points`` with ``flag`` true when some ``windows``
    row lies within ``lower <= point - window <= upper``.

    Time is cut into buckets as wide as the tolerance window, so the window times that match
    a point lie in the end of one bucket and the beginning of the next. The latest time of
    the one and the earliest of the other, kept in one row, therefore decide: each point
    meets at most one row, however many windows pile up. Times are compared by their offset
    in the bucket, which cannot overflow. The point's bucket is a function of its time, so
    the aggregate over (bucket, keys) reuses the join's partitioning.
    """
    width = upper_ns - lower_ns + 1
    bucket, offset = floor_div(window_t, width), F.pmod(F.col(window_t), F.lit(width))
    none = F.lit(None).cast("long")
    ends = windows.select(F.explode(F.array(
        F.struct(bucket.alias(BUCKET), offset.alias("last"), none.alias("first")),
        F.struct(F.try_subtract(bucket, F.lit(1)).alias(BUCKET), none.alias("last"),
                 offset.alias("first")))).alias("_e"))
    ends = (ends.groupBy(F.col("_e")[BUCKET].alias(BUCKET))
            .agg(F.max("_e.last").alias("_last"), F.min("_e.first").alias("_first")))
    rest = F.pmod(F.col(point_t), F.lit(width)) - F.lit(upper_ns)
    p = points.select(*keys, F.try_add(floor_div(point_t, width), floor_div(rest, width)).alias(BUCKET),
                      F.pmod(rest, F.lit(width)).alias("_from"))
    hit = (F.coalesce(F.col("_last") >= F.col("_from"), F.lit(False))
           | F.coalesce(F.col("_first") < F.col("_from"), F.lit(False)))
    return (p.join(ends, BUCKET, "left_outer").groupBy(BUCKET, *keys).agg(F.max(hit).alias(flag))
            .drop(BUCKET))
