"""Coincidences of a hit and a track stream, found in slots of event time.

Joining two streams row by row keeps a row of state for every hit and track and for every
copy of them. Here time is cut into slots, and all records of a slot share one row of state;
what lies near an edge is copied into the next slot. A slot is worked out as a whole once the
watermark has passed it, and then forgotten. Spark has dropped records behind the watermark by
then, so no slot is seen again and every row that leaves is final.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from coinflux.config import Defaults
from coinflux.functions.timefn import event_time, floor_div
from coinflux.operators.matching import window_buckets
from coinflux.schemas import HIT_KEY, TRACK_FLOATS, TRACK_KEY

TIMED_HIT = ["is_track", "t_ns", *HIT_KEY]
#: Columns of a held record and their types; those that a hit or a track lacks are 0.
TYPES = {"is_track": "?", "partition": "i4", "offset": "i8", "t_ns": "i8", "time_sec": "i8", "time_nanosec": "i8",
         "ix": "i4", "iy": "i4", **{c: "f4" for c in TRACK_FLOATS}}
SQL = {"?": "boolean", "i4": "int", "i8": "long", "f4": "float"}
_LIMITS = np.iinfo(np.int64)

#: Slot, its records, and how many of them were there before: rows out.
Work = Callable[[int, np.ndarray, int], Iterator[pd.DataFrame]]


def by_slot(hits: DataFrame, tracks: DataFrame, work: Work, schema: str, params: Defaults, *, columns: list[str],
            hit_reach: tuple[int, int], track_reach: tuple[int, int], whole_ns: int = 1, at_once: bool = False) -> DataFrame:
    """Run ``work`` on each slot of ``params.slot_ns`` when it is complete.

    A record at t is in all slots that ``[t + reach[0], t + reach[1]]`` touches. Slots that share
    a window of ``whole_ns`` are worked out in the same micro-batch. ``at_once`` runs ``work``
    whenever records arrive instead, and at no other time.
    """
    slot_ns = params.slot_ns
    if max(slot_ns, whole_ns) % min(slot_ns, whole_ns):
        raise ValueError(f"slots of {slot_ns} ns do not fit windows of {whole_ns} ns")
    wait = -min(0, hit_reach[0], track_reach[0])
    fields = T.StructType.fromDDL(schema).fields
    names = [f.name for f in fields]
    record = np.dtype([(c, TYPES[c]) for c in columns])

    def packed(frame: pd.DataFrame) -> np.ndarray:
        rows = np.empty(len(frame), dtype=record)
        for c in columns:
            rows[c] = frame[c].to_numpy()
        return rows

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        slot = int(key[0])
        held = np.frombuffer(state.get[0] if state.exists else b"", dtype=record)
        rows = np.concatenate([held, *map(packed, batches)])
        if "offset" in columns:  # a repeated record counts once
            ids = pd.DataFrame({c: rows[c] for c in ("is_track", "partition", "offset")})
            rows = rows[~ids.duplicated().to_numpy()]
        end = -(-(slot + 1) * slot_ns // whole_ns) * whole_ns + wait
        last_ms = max(1, -(-end // 1_000_000))
        complete = last_ms < state.getCurrentWatermarkMs()
        if not complete:
            state.update((rows.tobytes(),))
            state.setTimeoutTimestamp(last_ms)
        elif state.exists:
            state.remove()
        if len(rows) > len(held) if at_once else complete:
            for out in work(slot, rows, len(held)):
                if len(out):  # one row of arrays: Spark adds a state column to every row it passes on
                    yield pd.DataFrame({c: pd.Series([out[c].to_numpy()], dtype=object) for c in names})

    def placed(rows: DataFrame, is_track: bool, reach: tuple[int, int]) -> DataFrame:
        slot = floor_div("t_ns", slot_ns) if reach == (0, 0) else F.explode(window_buckets("t_ns", *reach, slot_ns))
        value = lambda c: F.lit(is_track) if c == "is_track" else F.col(c) if c in rows.columns else F.lit(0)
        return (rows.withColumn("event_time", event_time("t_ns")).withWatermark("event_time", params.disorder)
                .select("event_time", slot.alias("slot"), *[value(c).cast(SQL[TYPES[c]]).alias(c) for c in columns]))

    both = placed(hits, False, hit_reach).unionByName(placed(tracks, True, track_reach))
    found = both.groupBy("slot").applyInPandasWithState(step, T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in fields]),
                                                        "held binary", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select(F.inline(F.arrays_zip(*names)))


def _plus(t: np.ndarray, d: int) -> np.ndarray:
    return np.clip(t, _LIMITS.min + abs(d), _LIMITS.max - abs(d)) + d


def _tracks_near(hit_times: np.ndarray, track_times: np.ndarray, params: Defaults) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last of the sorted track times that coincide with each hit."""
    return (np.searchsorted(track_times, _plus(hit_times, -params.upper_ns), "left"),
            np.searchsorted(track_times, _plus(hit_times, -params.lower_ns), "right"))


def labelled(rows: np.ndarray, params: Defaults) -> pd.DataFrame:
    """Each hit key once, with its time and label."""
    hits = pd.DataFrame({c: rows[c][~rows["is_track"]] for c in [*HIT_KEY, "t_ns"]}).drop_duplicates(HIT_KEY)
    first, end = _tracks_near(hits["t_ns"].to_numpy(), np.sort(rows["t_ns"][rows["is_track"]]), params)
    return hits.assign(is_signal=first < end)


def frames(slot: int, rows: np.ndarray, params: Defaults) -> pd.DataFrame:
    """Labelled hits per pixel and live frame, for the frames whose last step is in the slot."""
    hits, step = labelled(rows, params), params.live_step_ns
    t, shown = hits["t_ns"].to_numpy(), []
    for k in range(-(-params.live_ttl_ns // step)):
        last = (t // step + k) * step  # where the frame's last step begins
        inside = (last // params.slot_ns == slot) & (last + step - params.live_ttl_ns <= t)
        shown.append(hits[["ix", "iy", "is_signal"]][inside].assign(frame_end_ns=last[inside] + step))
    return (pd.concat(shown).groupby(["frame_end_ns", "ix", "iy"], sort=False)["is_signal"]
            .agg(hits="size", signal="sum").reset_index())


def pairs(slot: int, rows: np.ndarray, old: int, params: Defaults) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hits in the order of time and key, tracks, and of every pair whose later time is in the
    slot the hit's place, the track's place and that time. Pairs of two of the first ``old``
    rows are left out."""
    new = np.arange(len(rows)) >= old
    hits, tracks = np.flatnonzero(~rows["is_track"]), np.flatnonzero(rows["is_track"])
    hits = hits[np.lexsort([rows[c][hits] for c in ("time_nanosec", "time_sec", "iy", "ix", "t_ns")])]
    tracks = tracks[np.argsort(rows["t_ns"][tracks], kind="stable")]
    hit_times, track_times = rows["t_ns"][hits], rows["t_ns"][tracks]
    first, end = _tracks_near(hit_times, track_times, params)
    count = np.maximum(end - first, 0)
    h = np.repeat(np.arange(len(hits)), count)
    t = np.arange(len(h)) - np.repeat(np.cumsum(count) - count - first, count)
    later = np.maximum(hit_times[h], track_times[t])
    mine = (later // params.slot_ns == slot) & (new[hits[h]] | new[tracks[t]])
    return rows[hits], rows[tracks], h[mine], t[mine], later[mine]


def groups(slot: int, rows: np.ndarray, params: Defaults) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """One row for each track and window of pair time, all their hits in order, and where the
    hits of each row begin. Equal tracks are one; -0.0 is 0.0 and NaN is NaN."""
    hits, tracks, h, t, later = pairs(slot, rows, 0, params)
    known = pd.DataFrame({c: tracks[c] + tracks[c].dtype.type(0) for c in TRACK_KEY})
    track = known.groupby(TRACK_KEY, sort=False, dropna=False).ngroup().to_numpy()[t]
    window = later // params.group_window_ns * params.group_window_ns
    order = np.lexsort((h, track, window))
    h, t, track, window = h[order], t[order], track[order], window[order]
    begins = np.flatnonzero((np.diff(window, prepend=-1) != 0) | (np.diff(track, prepend=-1) != 0))
    out = known.iloc[t[begins]].assign(window_start_ns=window[begins], hit_count=np.diff(begins, append=len(h)))
    return out.reset_index(drop=True), hits[h], begins
