"""Holding hits back until their copies have stopped, then sending each out once.

Producers retry, so a hit can arrive several times. It is held until ``hold`` has passed
since its last copy and leaves labelled: signal when a track within the coincidence tolerance
arrived before it left, whatever came first. Tracks never prolong a hold.

Time is cut into slots and a slot's hits and tracks share one row of state, so Python runs
once a slot and micro-batch instead of once a hit. The clock is the broker's: a hold ends
when the arrival times of both topics have passed it. When they stand still, because a topic
is silent, a wall-clock timer ends it instead. A replay therefore gives the same holds as the
live topics did, and no hit waits for further input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coinflux.config import DEFAULTS, Defaults
from coinflux.functions.timefn import floor_div
from coinflux.operators import ingest
from coinflux.operators.matching import window_buckets

#: A held record, all BIGINT; hits and tracks sort by key and arrival.
RECORD = ["is_track", "ix", "iy", "time_sec", "time_nanosec", "t_ns", "arrived", "partition", "offset"]
HIT_TIME, ARRIVED = RECORD.index("t_ns"), RECORD.index("arrived")
OUT = "ix int, iy int, time_sec long, time_nanosec long, released_at timestamp, copies long, is_signal boolean"
SECOND_US = 1_000_000


def released(records: np.ndarray, clock: int, hold: int, params: Defaults) -> tuple[pd.DataFrame, np.ndarray]:
    """The holds that ended by ``clock`` (microseconds), and a mask of the records in them.

    ``records`` are distinct rows of :data:`RECORD` in sorted order.
    """
    hits, tracks = records[records[:, 0] == 0], records[records[:, 0] == 1]
    gone = np.zeros(len(records), dtype=bool)
    if not len(hits):
        return pd.DataFrame(), gone
    other = (hits[1:, 1:5] != hits[:-1, 1:5]).any(axis=1)
    first = np.flatnonzero(np.r_[True, other | (np.diff(hits[:, ARRIVED]) >= hold)])
    copies = np.diff(np.r_[first, len(hits)])
    end = hits[first + copies - 1, ARRIVED] + hold
    ended = end <= clock
    gone[:len(hits)] = np.repeat(ended, copies)

    # the earliest arrival among the tracks in reach of each hold decides
    tracks = tracks[np.argsort(tracks[:, HIT_TIME])]
    low = np.searchsorted(tracks[:, HIT_TIME], hits[first, HIT_TIME] - params.upper_ns, "left")
    high = np.searchsorted(tracks[:, HIT_TIME], hits[first, HIT_TIME] - params.lower_ns, "right")
    never = np.iinfo(np.int64).max
    earliest = np.minimum.reduceat(np.r_[tracks[:, ARRIVED], never], np.c_[low, high].ravel())[::2]
    signal = (low < high) & (earliest < end)
    keys = hits[first[ended], 1:5]
    return pd.DataFrame({
        "ix": keys[:, 0].astype(np.int32), "iy": keys[:, 1].astype(np.int32), "time_sec": keys[:, 2],
        "time_nanosec": keys[:, 3], "released_at": pd.to_datetime(end[ended], unit="us"), "copies": copies[ended],
        "is_signal": signal[ended]}), gone


def debounced(hits: DataFrame, tracks: DataFrame, params: Defaults = DEFAULTS, *, hold_ms: int = 1000,
              track_memory_ms: int = 10_000, slot_ns: int = 100_000_000) -> DataFrame:
    """Streams of hit and track records in, one row for each hold of a hit out.

    ``released_at`` is the arrival of the hold's last copy plus ``hold_ms``, ``copies`` its
    number of records. A copy that arrives later starts a new hold. Tracks are remembered for
    ``track_memory_ms`` for hits that arrive after them. Denser streams want smaller slots.
    Rows without a broker timestamp, which no broker delivers, are left out.
    """
    hold = hold_ms * 1000

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, moved = state.getOption or (b"", -1)
        clock = state.getCurrentWatermarkMs() * 1000
        silent = state.hasTimedOut and clock == moved
        records = np.unique(np.concatenate([np.frombuffer(held, dtype=np.int64).reshape(-1, len(RECORD)),
                                            *[b[RECORD].to_numpy(np.int64) for b in batches]]), axis=0)
        now = np.iinfo(np.int64).max if silent else clock
        out, gone = released(records, now, hold, params)
        forgotten = (records[:, 0] == 1) & (records[:, ARRIVED] < now - track_memory_ms * 1000)
        rest = records[~gone & ~forgotten]
        if len(rest):
            state.update((rest.tobytes(), clock))
            state.setTimeoutDuration(hold_ms)
        elif state.exists:
            state.remove()
        if len(out):
            yield out

    def arrivals(rows: DataFrame, is_track: int, slots) -> DataFrame:
        fields = {"is_track": F.lit(is_track), "arrived": F.unix_micros("timestamp")}
        if is_track:
            fields |= {c: F.lit(0) for c in ("ix", "iy")}
        return (rows.filter(F.col("timestamp").isNotNull()).withWatermark("timestamp", params.disorder)
                .select("timestamp", slots.alias("slot"), *[fields.get(c, F.col(c)).cast("long").alias(c) for c in RECORD]))

    hit_rows = arrivals(ingest.valid_hit_rows(hits), 0, floor_div("t_ns", slot_ns))
    reach = F.explode(window_buckets("t_ns", params.lower_ns, params.upper_ns, slot_ns))
    track_rows = arrivals(ingest.valid_track_rows(tracks), 1, reach)
    return hit_rows.unionByName(track_rows).groupBy("slot").applyInPandasWithState(
        step, OUT, "held binary, clock long", "append", GroupStateTimeout.ProcessingTimeTimeout)
