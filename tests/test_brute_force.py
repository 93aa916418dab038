"""Queries without reference SQL, checked against brute force, exact counts or held-out
accuracy."""

import math
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinflux.operators import clusters, coincidence, ingest, rings
from coinflux.operators.matching import pair_tracks_hits
from coinflux.plans import analytics, core
from tests.fixtures import messages


def _hit_rows(spark, hits):
    rows = [("det.hits", 0, i, None, struct.pack(">iiqq", ix, iy, t // 10 ** 9, t % 10 ** 9))
            for i, (ix, iy, t) in enumerate(hits)]
    return ingest.valid_hit_rows(messages(spark, rows))


def _components(hits, tol=70_000):
    parent = list(range(len(hits)))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, (xi, yi, ti) in enumerate(hits):
        for j, (xj, yj, tj) in enumerate(hits):
            if i < j and abs(xi - xj) <= 1 and abs(yi - yj) <= 1 and abs(ti - tj) <= tol:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(hits)):
        groups.setdefault(find(i), []).append(i)
    out = {}
    for members in groups.values():
        rep = min((hits[m][2], hits[m][0], hits[m][1]) for m in members)
        for m in members:
            out[hits[m]] = (rep[0], rep[1], rep[2], len(members))
    return out


def test_hit_clusters_match_union_find(spark):
    rnd = random.Random(11)
    base = 1_772_409_600 * 10 ** 9
    hits = set()
    # a chain that links only transitively, diagonal neighbours, extreme pixels, noise
    for k in range(12):
        hits.add((50 + k, 60, base + k * 60_000))
    hits |= {(10, 10, base), (11, 11, base + 70_000), (12, 12, base + 140_001)}
    hits |= {(2 ** 31 - 1, 5, base + 5), (2 ** 31 - 2, 6, base + 6), (-(2 ** 31), 0, base)}
    for _ in range(300):
        hits.add((rnd.randint(0, 20), rnd.randint(0, 20), base + rnd.randint(0, 3_000_000)))
    hits = sorted(hits)
    got = clusters.hit_clusters(coincidence.distinct_hit_keys(_hit_rows(spark, hits))).collect()
    expected = _components(hits)
    assert len(got) == len(hits)
    for r in got:
        assert (r.cluster_t_ns, r.cluster_ix, r.cluster_iy, r.size) == expected[(r.ix, r.iy, r.time_sec * 10 ** 9 + r.time_nanosec)]


def test_clusters_reach_over_ranges_of_time(spark):
    """Chains longer than the ranges that tasks cluster on their own stay whole."""
    rnd = random.Random(5)
    base = 1_772_409_600 * 10 ** 9
    hits = {(30 + k % 2, 40, base + k * 65_000) for k in range(90)}
    hits |= {(rnd.randint(0, 12), rnd.randint(0, 12), base + rnd.randint(0, 6_000_000)) for _ in range(500)}
    expected = _components(sorted(hits))
    keys = coincidence.distinct_hit_keys(_hit_rows(spark, sorted(hits)))
    got = clusters.hit_clusters(keys, ranges=120).collect()
    assert len(got) == len(hits)
    for r in got:
        assert (r.cluster_t_ns, r.cluster_ix, r.cluster_iy, r.size) == expected[(r.ix, r.iy, r.time_sec * 10 ** 9 + r.time_nanosec)]


def test_ring_fit_recovers_a_circle(spark):
    base = 1_772_409_600 * 10 ** 9
    cx, cy, r = 100.0, 80.0, 30.0
    angles = [0.3 * k for k in range(20)]
    hits = [(int(round(cx + r * math.cos(a))), int(round(cy + r * math.sin(a))), base + 1000 * k)
            for k, a in enumerate(angles)]
    hit_rows = _hit_rows(spark, sorted(set(hits)))
    track = struct.pack(">6f2q", 1.0, 2.0, 3.0, 0.0, 0.0, 1.0, base // 10 ** 9, base % 10 ** 9 + 10_000)
    trk_rows = ingest.valid_track_rows(messages(spark, [("det.tracks", 0, 0, None, track)]))
    fit = rings.ring_fit(pair_tracks_hits(trk_rows, hit_rows)).collect()
    assert len(fit) == 1
    pts = np.array([(h[0], h[1]) for h in sorted(set(hits))], dtype=float)
    a = np.c_[pts, np.ones(len(pts))]
    d, e, f = np.linalg.lstsq(a, -(pts ** 2).sum(axis=1), rcond=None)[0]
    assert fit[0].centre_ix == pytest.approx(-d / 2, rel=1e-9)
    assert fit[0].centre_iy == pytest.approx(-e / 2, rel=1e-9)
    assert fit[0].radius == pytest.approx(math.sqrt(d * d / 4 + e * e / 4 - f), rel=1e-9)
    assert abs(fit[0].radius - r) < 1.0


def test_sketches_within_their_bounds(spark, sf001):
    hits = core.hit_rows(spark, sf001)
    exact = {r.second_start_ns: r.n for r in hits.groupBy(
        (F.col("t_ns") - F.pmod("t_ns", F.lit(10 ** 9))).alias("second_start_ns")).agg(
        F.count_distinct("ix", "iy").alias("n")).collect()}
    approx = {r.second_start_ns: r.active_pixels for r in analytics.approx_active_pixels(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    records = analytics._both_records(spark, sf001, ["topic", "partition", "offset", "timestamp", "t_ns"])
    delays = {}
    for r in records.select("topic", (F.unix_micros("timestamp") - F.floor(F.col("t_ns") / 1000)).alias("d")).collect():
        delays.setdefault(r.topic, []).append(r.d)
    for r in analytics.approx_arrival_delay_quantiles(spark, sf001).collect():
        vals = sorted(delays[r.topic])
        n = len(vals)
        assert r.records == n
        for q, v in ((0.5, r.p50_us), (0.99, r.p99_us), (0.999, r.p999_us)):
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            assert lo - 1 <= q * n + 0.001 * n + 1 and hi + 1 >= q * n - 0.001 * n - 1

    counts = {(r.ix, r.iy): r.n for r in core.hit_rows(spark, sf001).dropDuplicates(["partition", "offset"])
              .groupBy("ix", "iy").agg(F.count(F.lit(1)).alias("n")).collect()}
    top = analytics.approx_top_pixels(spark, sf001).orderBy("rank").collect()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.ix, r.iy, r.est_records) for r in top] == [(k[0], k[1], float(v)) for k, v in ranked]


def test_sampling_is_a_bernoulli_subset(spark, sf001):
    points = analytics.display_points(spark, sf001)
    n = points.count()
    sample = analytics.sampled_display_points(spark, sf001)
    k = sample.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 5
    assert sample.subtract(points).count() == 0
    assert sample.distinct().count() == k


def test_spills_match_a_sorted_scan(spark, sf001):
    track_times = sorted(r.t_ns for r in coincidence.distinct_tracks(core.track_rows(spark, sf001)).collect())
    signal_times = [r.t_ns for r in core.labelled_with_time(spark, sf001).filter("is_signal").collect()]
    events = sorted([(t, 1, 0) for t in track_times] + [(t, 0, 1) for t in signal_times])
    spills, cur = [], None
    for t, trk, sig in events:
        if cur is None or t - cur[1] > 5 * 10 ** 9:
            cur = [t, t, 0, 0]
            spills.append(cur)
        cur[1] = t
        cur[2] += trk
        cur[3] += sig
    expected = sorted(tuple(s) for s in spills if s[2] > 0)
    got = sorted(tuple(r) for r in analytics.spill_summary(spark, sf001).collect())
    assert got == expected


def _timed(spark, times, floats=""):
    """Rows of distinct records at the given nanosecond times; equal times come as several records."""
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t_ns long")
    numbers = [f"cast(i AS float) AS {c}" for c in floats.split()] or ["i AS ix", "0 AS iy"]
    return rows.selectExpr(*numbers, "t_ns div 1000000000 AS time_sec", "t_ns % 1000000000 AS time_nanosec", "t_ns")


def test_tolerance_scan_counts_every_track_of_a_shared_time(spark):
    from coinflux.operators.coincidence import tolerance_scan
    rnd = random.Random(12)
    hits = [10 ** 18 + rnd.randint(0, 10 ** 6) for _ in range(80)]
    tracks = [10 ** 18 + rnd.randint(0, 10 ** 6) for _ in range(20)] + 15 * [10 ** 18 + 500_000] + [10 ** 18 - 10 ** 9]
    trk = _timed(spark, tracks, "x y z vx vy vz")
    got = sorted(tuple(r) for r in tolerance_scan(trk.union(trk), _timed(spark, hits), [0, 3_000, 40_000]).collect())
    assert got == [(d, sum(abs(h - t) <= d for h in hits for t in tracks),
                    sum(any(abs(h - t) <= d for t in tracks) for h in hits),
                    sum(any(abs(h - t) <= d for h in hits) for t in tracks)) for d in (0, 3_000, 40_000)]
    none = tolerance_scan(trk.limit(0), _timed(spark, hits), [0, 3_000])
    assert sorted(tuple(r) for r in none.collect()) == [(0, 0, 0, 0), (3_000, 0, 0, 0)]
