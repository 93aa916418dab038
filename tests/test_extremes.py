"""Times and pixels at the ends of their ranges, and inputs that lag behind each other."""

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinflux.functions.timefn import nanos
from coinflux.operators import labelling, sketches
from coinflux.operators.matching import flag_covered
from coinflux.sources.messages import stream_files
from coinflux.streaming import jobs, runner
from tests import fixtures

LOW, HIGH = -2 ** 63, 2 ** 63 - 1


def test_nanoseconds_fit_whenever_the_sum_does(spark):
    cases = [(9223372037, -500_000_000), (-9223372037, 500_000_000), (9223372036, 854775807),
             (9223372036, 854775808), (-9223372037, 145224192), (-9223372037, 145224191), (0, LOW),
             (0, HIGH), (LOW, HIGH), (HIGH, LOW), (-1, 1), (1, -1), (None, 1), (1, None)]
    found = spark.createDataFrame(cases, "s bigint, n bigint").select("s", "n", nanos("s", "n")).collect()
    for s, n, t in found:
        exact = None if s is None or n is None else s * 10 ** 9 + n
        assert t == (exact if exact is not None and LOW <= exact <= HIGH else None)


@pytest.mark.parametrize("lower, upper", [(-70, 70), (0, 0), (5, 40), (-40, -5)])
def test_covered_points_equal_brute_force(spark, lower, upper):
    draw = np.random.default_rng(upper - lower)
    windows = [int(x) for x in draw.integers(-3000, 3000, 40)] * 2 + [LOW, LOW + 30, HIGH, HIGH - 30]
    points = sorted({w + d for w in windows for d in (lower - 1, lower, 0, upper, upper + 1)
                     if LOW <= w + d <= HIGH})
    found = flag_covered(spark.createDataFrame([(p,) for p in points * 2], "p bigint"), "p",
                         spark.createDataFrame([(w,) for w in windows], "w bigint"), "w", ["p"], lower, upper)
    assert {r.p: r.matched for r in found.collect()} == {
        p: any(lower <= p - w <= upper for w in windows) for p in points}


def test_pixels_at_the_ends_of_the_int_range(spark):
    rows = spark.createDataFrame([(-2 ** 31, -1, 0), (2 ** 31 - 1, 2 ** 31 - 1, 0), (-2 ** 31, -1, 1)],
                                 "ix int, iy int, t_ns bigint")
    assert [r.active_pixels for r in sketches.active_pixels(rows).collect()] == [2.0]


def test_hits_leave_again_after_a_pause(spark):
    at = lambda ms: F.timestamp_micros(F.lit(ms * 1000))
    copies = [(0, 0), (1, 900), (2, 1800), (3, 2801)]
    hits = None
    for offset, ms in copies:
        one = spark.range(1).select(F.lit(1).alias("ix"), F.lit(2).alias("iy"), F.lit(0).cast("long").alias("time_sec"),
                                    F.lit(5).cast("long").alias("time_nanosec"), F.lit(5).cast("long").alias("t_ns"),
                                    F.lit(0).alias("partition"), F.lit(offset).alias("offset"), at(ms).alias("timestamp"))
        hits = one if hits is None else hits.unionByName(one)
    tracks = spark.createDataFrame([(70_005,)], "t_ns bigint")
    found = labelling.debounce_hits(hits, tracks).orderBy("arrived_from").collect()
    assert [(r.copies, r.is_signal) for r in found] == [(3, True), (1, True)]


def test_a_lagging_partition_loses_no_record(spark, scratch_dir):
    """Ten minutes behind the other partition, in files of their own, one of them repeated."""
    row = lambda part, k, minute: ("det.hits", part, k, fixtures._ts(minute * 60 * 10 ** 9 + k * 1000),
                                   struct.pack(">iiqq", k, part, fixtures.BASE_SEC, k))
    files = [[row(0, k, 20) for k in range(50)], [row(1, k, 10) for k in range(50)],
             [row(1, k, 10) for k in range(40, 90)]]
    out = jobs.StreamFolders(f"{scratch_dir}/out", f"{scratch_dir}/ck")
    for k, rows in enumerate(files):  # a restart for every file
        fixtures.messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = lambda: stream_files(spark, f"{scratch_dir}/in", max_files_per_trigger=1)
        for q in jobs.raw_records(stream(), out) + jobs.ingest_hits(stream(), out):
            runner.finish(q)
    expected = sorted([(0, k) for k in range(50)] + [(1, k) for k in range(90)])
    for name in ("records", "hits"):
        found = runner.read_batches(spark, out.sink(name)).select("partition", "offset").collect()
        assert sorted(map(tuple, found)) == expected
