"""Streams equal batch on timely data, survive a restart, and drop late rows."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from coinflux.operators import ingest, labelling
from coinflux.sources.messages import stream_files
from coinflux.streaming import jobs, runner
from tests.fixtures import (HIT_TIMES, golden_hit_rows, golden_track_rows,
                            hit_payload, track_payload, _ts, messages)

ARROW_SCHEMA = pa.schema([("topic", pa.string()), ("partition", pa.int32()),
                          ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
                          ("value", pa.binary())])
CLOSE_NS = 10 ** 12  # closing rows live far after the golden case


def _write(folder, name, rows, mtime):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in range(5)]
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, ARROW_SCHEMA)],
                                 schema=ARROW_SCHEMA)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _closing(kind, k):
    t = 10_000_000_000 * k
    if kind == "hit":
        return [("det.hits", 9, 10_000 + k, _ts(t + 1_000_000), hit_payload(-7, -7, t + 1_000_000))]
    return [("det.tracks", 9, 10_000 + k, _ts(t), track_payload(99, t))]


def _stage(root, parts, closing=True):
    """parts: list of (hit rows, track rows); each becomes one file per topic."""
    now = time.time() - 1000
    for i, (h, t) in enumerate(parts):
        _write(f"{root}/hits", f"part-{i:03d}.parquet", h, now + i)
        _write(f"{root}/tracks", f"part-{i:03d}.parquet", t, now + i)
    if closing:
        for k in (1, 2):
            _write(f"{root}/hits", f"close-{k}.parquet", _closing("hit", k), now + 100 + k)
            _write(f"{root}/tracks", f"close-{k}.parquet", _closing("track", k), now + 100 + k)


def _streams(spark, root):
    return (stream_files(spark, f"{root}/hits", max_files_per_trigger=1),
            stream_files(spark, f"{root}/tracks", max_files_per_trigger=1))


def _batch_labels(spark):
    hits = ingest.valid_hit_rows(messages(spark, golden_hit_rows()))
    trks = ingest.valid_track_rows(messages(spark, golden_track_rows()))
    return sorted(tuple(r) for r in labelling.label_hits(hits, trks).collect())


def _real(df):
    return df.filter(F.col("ix") != -7)


def test_split_batches_equal_batch(spark, scratch_dir):
    first_hits = [r for r in golden_hit_rows() if r[2] - 100 <= 6]
    rest_hits = [r for r in golden_hit_rows() if r[2] - 100 > 6]
    first_trk = [r for r in golden_track_rows() if r[2] == 201]
    rest_trk = [r for r in golden_track_rows() if r[2] != 201]
    _stage(f"{scratch_dir}/in", [(first_hits, first_trk), (rest_hits, rest_trk)])
    hits, trks = _streams(spark, f"{scratch_dir}/in")
    out = jobs.StreamFolders(f"{scratch_dir}/out", f"{scratch_dir}/ck")
    for q in jobs.hit_labels(hits, trks, out) + jobs.track_stats(*_streams(spark, f"{scratch_dir}/in"), out):
        runner.finish(q)
    labels = _real(spark.read.parquet(out.sink("labels"))).select(
        "ix", "iy", "time_sec", "time_nanosec", "is_signal")
    assert sorted(tuple(r) for r in labels.collect()) == _batch_labels(spark)
    stats = runner.read_batches(spark, out.sink("stats")).filter(
        F.col("window_start_ns") < CLOSE_NS + 1704067200 * 10 ** 9)
    report = {r.value for r in runner.read_batches(spark, out.sink("report"), fmt="text").collect()}
    assert {"Tracks: 5 | Avg hits per track: 1.8", "Tracks: 1 | Avg hits per track: 1.0"} <= report
    got = sorted((r.track_count, r.avg_hits_per_track, r.line) for r in stats.collect())
    assert got == [(1, 1.0, "Tracks: 1 | Avg hits per track: 1.0"),
                   (5, 1.8, "Tracks: 5 | Avg hits per track: 1.8")]


def test_restart_loses_and_repeats_nothing(spark, scratch_dir):
    rows_h, rows_t = golden_hit_rows(), golden_track_rows()
    _stage(f"{scratch_dir}/in", [(rows_h[:5], rows_t[:2])], closing=False)
    out = jobs.StreamFolders(f"{scratch_dir}/out", f"{scratch_dir}/ck")
    for q in jobs.hit_labels(*_streams(spark, f"{scratch_dir}/in"), out):
        runner.finish(q)
    # more data arrives while the job is down; the job restarts from its checkpoints
    now = time.time()
    _write(f"{scratch_dir}/in/hits", "part-101.parquet", rows_h[5:], now)
    _write(f"{scratch_dir}/in/tracks", "part-101.parquet", rows_t[2:], now)
    for k in (1, 2):
        _write(f"{scratch_dir}/in/hits", f"close-{k}.parquet", _closing("hit", k), now + k)
        _write(f"{scratch_dir}/in/tracks", f"close-{k}.parquet", _closing("track", k), now + k)
    for q in jobs.hit_labels(*_streams(spark, f"{scratch_dir}/in"), out):
        runner.finish(q)
    labels = _real(spark.read.parquet(out.sink("labels")))
    keys = [tuple(r) for r in labels.select("ix", "iy", "time_sec", "time_nanosec").collect()]
    assert len(keys) == len(set(keys)) == 10
    assert sorted(tuple(r) for r in labels.select(
        "ix", "iy", "time_sec", "time_nanosec", "is_signal").collect()) == _batch_labels(spark)


def test_late_hit_is_dropped_by_the_join(spark, scratch_dir):
    later = [("det.tracks", 0, 300, _ts(12_000_000_000), track_payload(7, 12_000_000_000))]
    later_hit = [("det.hits", 0, 300, _ts(12_000_000_000), hit_payload(8, 8, 12_000_000_000))]
    more = [("det.hits", 0, 301, _ts(12_500_000_000), hit_payload(9, 9, 12_500_000_000))]
    late = [("det.hits", 0, 302, _ts(12_600_000_000), hit_payload(3, 3, 120_000))]
    # Spark filters late join input against the previous batch's watermark, so one more
    # batch passes before the late copy arrives
    _stage(f"{scratch_dir}/in", [(golden_hit_rows(), golden_track_rows()), (later_hit, later),
                                 (more, []), (late, [])])
    out = jobs.StreamFolders(f"{scratch_dir}/out", f"{scratch_dir}/ck")
    for q in jobs.interval_join(*_streams(spark, f"{scratch_dir}/in"), out):
        runner.finish(q)
    pairs = spark.read.parquet(out.sink("pairs"))
    # the golden pairs plus the pair 12 s later; the late copy of hit 3 pairs with nothing
    assert pairs.count() == 11


def test_stream_ingest_and_quarantine(spark, scratch_dir):
    rows = golden_hit_rows() + [("det.hits", 0, 500, _ts(0), b"\x00" * 5),
                                ("det.hits", 0, 501, _ts(0), None)]
    _stage(f"{scratch_dir}/in", [(rows, []), (rows[:3], [])], closing=False)
    out = jobs.StreamFolders(f"{scratch_dir}/out", f"{scratch_dir}/ck")
    for q in jobs.ingest_hits(stream_files(spark, f"{scratch_dir}/in/hits", max_files_per_trigger=1), out):
        runner.finish(q)
    good = runner.read_batches(spark, out.sink("hits"))
    bad = runner.read_batches(spark, out.sink("quarantine"))
    assert good.count() == len(HIT_TIMES)
    assert sorted(r.reason for r in bad.collect()) == ["null", "short"]


def test_removing_repeats_keeps_each_hit_in_state_once(spark, scratch_dir):
    _stage(f"{scratch_dir}/in", [(golden_hit_rows(), [])], closing=False)
    out = jobs.StreamFolders(f"{scratch_dir}/out", f"{scratch_dir}/ck")
    query, = jobs.dedup_hits(_streams(spark, f"{scratch_dir}/in")[0], out)
    runner.finish(query)
    assert spark.read.parquet(out.sink("hits")).count() == 10
    assert max(sum(op.numRowsTotal for op in p.stateOperators) for p in query.recentProgress) <= 10


def test_state_has_no_more_partitions_than_the_cores_need(spark, scratch_dir):
    _stage(scratch_dir, [(golden_hit_rows(), golden_track_rows())])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        [query] = jobs.live_hits(*_streams(spark, scratch_dir), jobs.StreamFolders(f"{scratch_dir}/out", f"{scratch_dir}/ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    runner.finish(query)
    opened = {op.numShufflePartitions for p in query.recentProgress for op in p.stateOperators}
    assert opened == {2 * spark.sparkContext.defaultParallelism}
