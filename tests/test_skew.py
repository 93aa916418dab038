"""A burst putting a third of all hits into one time bucket is split by adaptive skew
handling, and results stay exact."""

import bisect
import random
import struct

import pytest

from coinflux.operators import ingest, labelling, matching
from tests.fixtures import messages

BASE = 1_772_409_600 * 10 ** 9


@pytest.fixture()
def skew_settings(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _data(spark):
    rnd = random.Random(5)
    hits, tracks = [], []
    for i in range(6000):
        if i % 3 == 0:
            t = BASE + 10_000_000 + rnd.randint(0, 100_000)  # the burst
        else:
            t = BASE + rnd.randint(0, 2_000_000_000)
        hits.append(("det.hits", 0, i, None, struct.pack(">iiqq", rnd.randint(0, 239),
                                                          rnd.randint(0, 239), t // 10 ** 9, t % 10 ** 9)))
    for j in range(300):
        t = BASE + (10_000_000 + rnd.randint(0, 100_000) if j % 10 == 0 else rnd.randint(0, 2_000_000_000))
        tracks.append(("det.tracks", 0, j, None, struct.pack(">6f2q", 1.0, 2.0, 3.0, 0.0, 0.0, 1.0,
                                                              t // 10 ** 9, t % 10 ** 9)))
    return hits, tracks


def test_hot_bucket_is_split_and_exact(skew_settings):
    spark = skew_settings
    hit_rows, track_rows = _data(spark)
    hits = ingest.valid_hit_rows(messages(spark, hit_rows))
    trks = ingest.valid_track_rows(messages(spark, track_rows))
    pairs = matching.pair_tracks_hits(trks, hits)
    got = sorted((r.track_t_ns, r.hit_t_ns) for r in pairs.collect())
    h_times = [struct.unpack(">iiqq", r[4])[2] * 10 ** 9 + struct.unpack(">iiqq", r[4])[3] for r in hit_rows]
    t_times = [struct.unpack(">6f2q", r[4])[6] * 10 ** 9 + struct.unpack(">6f2q", r[4])[7] for r in track_rows]
    h_sorted = sorted(h_times)
    expected = sorted((t, h) for t in t_times
                      for h in h_sorted[bisect.bisect_left(h_sorted, t - 70_000):
                                        bisect.bisect_right(h_sorted, t + 70_000)])
    assert got == expected
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "skew" in plan.lower()
    labels = labelling.label_hits(hits, trks).collect()
    assert len(labels) == len({struct.unpack(">iiqq", r[4]) for r in hit_rows})
    tset = sorted(t_times)
    for r in labels:
        h = r.time_sec * 10 ** 9 + r.time_nanosec
        i = bisect.bisect_left(tset, h - 70_000)
        assert r.is_signal == (i < len(tset) and tset[i] <= h + 70_000)
