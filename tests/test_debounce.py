"""Streaming debounce: holds by broker time, labels, timers, restarts and freed state."""

import datetime
import os
import time


from coinflux.sources.messages import stream_files
from coinflux.streaming import jobs, runner
from tests.fixtures import hit_payload, track_payload
from tests.test_streaming import _write

START = datetime.datetime(2024, 1, 1)


def at(ms):
    return START + datetime.timedelta(milliseconds=ms)


def hit(offset, arrived_ms, pixel, ns=0):
    return "det.hits", 0, offset, at(arrived_ms), hit_payload(pixel, pixel, ns)


def track(offset, arrived_ms, ns):
    return "det.tracks", 0, offset, at(arrived_ms), track_payload(offset, ns)


def start(spark, root, **kw):
    streams = [stream_files(spark, f"{root}/in/{name}", max_files_per_trigger=1) for name in ("hits", "tracks")]
    return jobs.debounced_hits(*streams, jobs.StreamFolders(f"{root}/out", f"{root}/ck"), **kw)[0]


def released(spark, root):
    rows = spark.read.parquet(f"{root}/out/released").collect()
    ms = lambda t: round((t - START).total_seconds() * 1000)
    return sorted((r.ix, ms(r.released_at), r.copies, r.is_signal) for r in rows)


def test_holds_follow_raw_copies_and_signal_wins(spark, scratch_dir):
    hits = [
        hit(1, 0, 1), hit(2, 900, 1), hit(3, 1899, 1), hit(3, 1899, 1),  # each copy moves the deadline; one row repeated
        hit(4, 0, 2, 10 ** 6), hit(5, 1000, 2, 10 ** 6),  # a copy exactly at the deadline starts anew
        hit(6, 0, 3, 5 * 10 ** 8),  # its track arrives just before it leaves
        hit(7, 0, 4, 6 * 10 ** 8),  # its track arrives as it leaves, too late
        hit(8, 500, 5, 7 * 10 ** 8), hit(9, 900, 5, 7 * 10 ** 8),  # a copy after the track changes nothing
        hit(10, 0, 6, 8 * 10 ** 8 - 30_000),  # its track lies in the next slot of time
    ]
    tracks = [track(1, 999, 5 * 10 ** 8 + 70_000), track(2, 1000, 6 * 10 ** 8), track(3, 600, 7 * 10 ** 8 - 70_000),
              track(4, 100, 8 * 10 ** 8 + 30_000), track(5, 0, 9 * 10 ** 8)]  # the last has no hit
    _write(f"{scratch_dir}/in/hits", "a.parquet", hits, time.time() - 50)
    _write(f"{scratch_dir}/in/tracks", "a.parquet", tracks, time.time() - 50)
    query = start(spark, scratch_dir)
    runner.drain(query, 60)  # nothing else arrives, and yet all hits leave and no state stays
    assert released(spark, scratch_dir) == [
        (1, 2899, 3, False), (2, 1000, 1, False), (2, 2000, 1, False), (3, 1000, 1, True), (4, 1000, 1, False),
        (5, 1900, 2, True), (6, 1000, 1, True)]


def test_a_restart_keeps_held_hits_and_repeats_none(spark, scratch_dir):
    _write(f"{scratch_dir}/in/hits", "a.parquet", [hit(1, 0, 1), hit(2, 5000, 2, 10 ** 9)], time.time() - 50)
    _write(f"{scratch_dir}/in/tracks", "a.parquet", [track(1, 5000, 10 ** 9)], time.time() - 50)
    query = start(spark, scratch_dir, trigger={"processingTime": "1 hour"})  # one micro-batch, then a stop
    while query.isActive and not query.recentProgress:
        time.sleep(0.1)
    query.stop()
    before = released(spark, scratch_dir) if os.path.isdir(f"{scratch_dir}/out/released") else []
    assert (2, 6000, 1, True) not in before
    _write(f"{scratch_dir}/in/hits", "b.parquet", [hit(3, 5600, 2, 10 ** 9)], time.time())
    runner.drain(start(spark, scratch_dir), 60)
    assert released(spark, scratch_dir) == [(1, 1000, 1, False), (2, 6600, 2, True)]
