"""Structured Streaming forms of the detector job.

Every input carries a one-second disorder bound (``withWatermark`` on its event time), and
state is released once the watermark passes it. Pairs, labels, groups, statistics and live
frames are worked out in slots of event time (:mod:`coinflux.streaming.slots`). All outputs are
append-mode, so a row, once written, is final.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS, Defaults
from coinflux.operators import ingest
from coinflux.operators.matching import PAIR_COLUMNS
from coinflux.schemas import HIT_KEY, TRACK_FLOATS, TRACK_KEY
from coinflux.sources.messages import RECORD_ID
from coinflux.streaming import slots


def with_lateness(df: DataFrame, delay: str = DEFAULTS.disorder,
                  column: str = "event_time") -> DataFrame:
    """Declare the input's disorder bound: rows later than ``delay`` behind the largest
    event time seen are dropped by stateful operators, and their state is released."""
    return df.withWatermark(column, delay)


def _event_time(t_ns: Column) -> Column:
    return F.timestamp_micros(F.call_function("div", t_ns, F.lit(1000))
                              - F.when(t_ns % 1000 < 0, 1).otherwise(0))


def hit_stream(messages: DataFrame, params: Defaults = DEFAULTS, *,
               distinct_records: bool = True) -> DataFrame:
    """Valid decoded hits of a message stream, with ``event_time`` watermarked.

    Repeated rows of one broker record are dropped (keyed on the record id and its event
    time, so the state is released with the watermark); a copy arriving later than the
    disorder bound is late and dropped anyway.
    """
    hits = ingest.valid_hit_rows(messages).withColumn("event_time", _event_time(F.col("t_ns")))
    hits = with_lateness(hits, params.disorder)
    if distinct_records:
        hits = hits.dropDuplicates([*RECORD_ID, "event_time"])
    return hits


def track_stream(messages: DataFrame, params: Defaults = DEFAULTS, *,
                 distinct_records: bool = True) -> DataFrame:
    """Valid decoded tracks of a message stream, ``event_time`` watermarked, repeated
    rows of a record dropped as in :func:`hit_stream`."""
    trks = ingest.valid_track_rows(messages).withColumn("event_time", _event_time(F.col("t_ns")))
    trks = with_lateness(trks, params.disorder)
    if distinct_records:
        trks = trks.dropDuplicates([*RECORD_ID, "event_time"])
    return trks


def stream_pairs(tracks: DataFrame, hits: DataFrame, params: Defaults = DEFAULTS) -> DataFrame:
    """Each track-hit pair of two streams of decoded records, as soon as both have arrived."""
    names = {"track": [*TRACK_KEY, "t_ns"], "hit": [*HIT_KEY, "t_ns"]}

    def work(slot: int, rows: np.ndarray, old: int) -> Iterator[pd.DataFrame]:
        h_rows, t_rows, h, t, later = slots.pairs(slot, rows, old, params)
        sides = {"track": t_rows[t], "hit": h_rows[h]}
        yield pd.DataFrame({f"{side}_{c}": rows[c] for side, rows in sides.items() for c in names[side]} | {"pair_t_ns": later})

    schema = ", ".join([f"{side}_{c} {slots.SQL[slots.TYPES[c]]}" for side in names for c in names[side]] + ["pair_t_ns long"])
    found = slots.by_slot(hits, tracks, work, schema, params, columns=list(slots.TYPES), at_once=True, **_pair_reach(params))
    short = {f"track_{c}": c for c in TRACK_FLOATS} | {"hit_ix": "ix", "hit_iy": "iy"}
    return _with_nan(found.withColumnsRenamed(short)).select(*PAIR_COLUMNS)


def _pair_reach(params: Defaults) -> dict[str, tuple[int, int]]:
    """How far the later time of a pair can lie behind its hit and behind its track."""
    return {"hit_reach": (0, max(0, -params.lower_ns)), "track_reach": (0, max(0, params.upper_ns))}


def _with_nan(rows: DataFrame) -> DataFrame:
    """Track fields as decoded: they are never null, but Arrow turns NaN into null."""
    return rows.withColumns({c: F.coalesce(c, F.lit(float("nan")).cast("float")) for c in TRACK_FLOATS})


def stream_labels(hits: DataFrame, tracks: DataFrame, params: Defaults = DEFAULTS) -> DataFrame:
    """One labelled row per hit key, emitted once no track in time can still match it. Signal
    wins, and repeated copies collapse."""

    def work(slot: int, rows: np.ndarray, old: int) -> Iterator[pd.DataFrame]:
        yield slots.labelled(rows, params)

    return slots.by_slot(hits, tracks, work, "ix int, iy int, time_sec long, time_nanosec long, t_ns long, is_signal boolean",
                         params, columns=slots.TIMED_HIT, hit_reach=(0, 0), track_reach=(params.lower_ns, params.upper_ns))


def stream_pair_groups(tracks: DataFrame, hits: DataFrame,
                       params: Defaults = DEFAULTS) -> DataFrame:
    """Hit lists per track and window of pair time (the later of the two times), each emitted
    once its window closes."""

    def work(slot: int, rows: np.ndarray, old: int) -> Iterator[pd.DataFrame]:
        found, hits, begins = slots.groups(slot, rows, params)
        if len(found):
            yield found.assign(**{f"_{c}": pd.Series(np.split(hits[c], begins[1:]), dtype=object) for c in HIT_KEY})

    schema = (", ".join(f"{c} float" for c in TRACK_FLOATS) + ", time_sec long, time_nanosec long, window_start_ns long, "
              "hit_count long, _ix array<int>, _iy array<int>, _time_sec array<long>, _time_nanosec array<long>")
    found = slots.by_slot(hits, tracks, work, schema, params, columns=list(slots.TYPES), **_pair_reach(params))
    lists = F.transform(F.arrays_zip(*[f"_{c}" for c in HIT_KEY]),
                        lambda h: F.struct(*[h[f"_{c}"].alias(c) for c in HIT_KEY]))
    return _with_nan(found).select(*TRACK_KEY, "window_start_ns", "hit_count", lists.alias("hits"))


def stream_stats(tracks: DataFrame, hits: DataFrame, params: Defaults = DEFAULTS) -> DataFrame:
    """Groups of :func:`stream_pair_groups` and their hits per statistics window, in parts: all
    parts of a window leave in one micro-batch, once the window closes. Sum them up with
    :func:`whole_stats`."""

    def work(slot: int, rows: np.ndarray, old: int) -> Iterator[pd.DataFrame]:
        found = slots.groups(slot, rows, params)[0]
        window = found["window_start_ns"] // params.stats_window_ns * params.stats_window_ns
        yield found.groupby(window)["hit_count"].agg(track_count="size", total="sum").reset_index()

    return slots.by_slot(hits, tracks, work, "window_start_ns long, track_count long, total long", params,
                         columns=list(slots.TYPES), whole_ns=params.stats_window_ns, **_pair_reach(params))


def whole_stats(parts: DataFrame) -> DataFrame:
    """Group count and mean hits per statistics window, from a micro-batch of parts."""
    sums = parts.groupBy("window_start_ns").agg(F.sum("track_count").alias("track_count"), F.sum("total").alias("total"))
    return sums.select("window_start_ns", "track_count", (F.col("total") / F.col("track_count")).alias("avg_hits_per_track"))


def stream_live(hits: DataFrame, tracks: DataFrame, params: Defaults = DEFAULTS) -> DataFrame:
    """Live-map frames: every ``step`` a frame of the labelled hits of the last ``ttl`` of event
    time per pixel, emitted once the frame closes."""
    steps = -(-params.live_ttl_ns // params.live_step_ns) - 1

    def work(slot: int, rows: np.ndarray, old: int) -> Iterator[pd.DataFrame]:
        yield slots.frames(slot, rows, params)

    shown = steps * params.live_step_ns
    return slots.by_slot(hits, tracks, work, "frame_end_ns long, ix int, iy int, hits long, signal long", params,
                         columns=slots.TIMED_HIT, hit_reach=(0, shown), track_reach=(params.lower_ns, params.upper_ns + shown))


def stream_dedup(hits: DataFrame) -> DataFrame:
    """Each hit key once: deduplication keyed on the key and its event time under the
    watermark, so state for old times is released and late copies are dropped."""
    return (hits.dropDuplicates([*HIT_KEY, "event_time"])
            .select(*HIT_KEY, "t_ns", F.lit(False).alias("is_signal")))
