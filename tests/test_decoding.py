"""Decoding inverts struct.pack bit for bit, and bad payloads are set aside with a reason."""

import math
import random
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coinflux.functions.binary import be_float32, be_int32, be_int64
from coinflux.operators import ingest
from tests.fixtures import messages

INT32 = st.integers(-(2 ** 31), 2 ** 31 - 1)
INT64 = st.integers(-(2 ** 63), 2 ** 63 - 1)
FLOAT_BITS = st.integers(0, 2 ** 32 - 1)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(INT32, INT64, FLOAT_BITS), min_size=50, max_size=200))
def test_round_trip(spark, values):
    edge_bits = [0, 0x80000000, 0x7F800000, 0xFF800000, 0x7FC00000, 0x00000001, 0x807FFFFF,
                 0x7F7FFFFF, 0x3F800000]
    values = values + [(-(2 ** 31), -(2 ** 63), b) for b in edge_bits]
    rows = [(struct.pack(">iqI", i, q, b),) for i, q, b in values]
    df = spark.createDataFrame(rows, "value binary").select(
        be_int32("value", 0).alias("i"), be_int64("value", 4).alias("q"),
        be_float32("value", 12).alias("f"))
    got = df.collect()
    for (i, q, b), r in zip(values, got):
        assert r.i == i and r.q == q
        expected = struct.unpack(">f", struct.pack(">I", b))[0]
        if math.isnan(expected):
            assert math.isnan(r.f)
        else:
            assert r.f == expected and math.copysign(1, r.f) == math.copysign(1, expected)


def test_examples_from_layout(spark):
    hit = bytes.fromhex("0000000a00000014000000006592008000000000000186a0")
    trk = bytes.fromhex("3fc00000c00000003e80000000000000000000003f800000000000006592008000000000000186a0")
    h = ingest.decode_hits(messages(spark, [("det.hits", 0, 1, None, hit)])).first()
    assert (h.ix, h.iy, h.time_sec, h.time_nanosec, h.reason) == (10, 20, 1704067200, 100000, None)
    t = ingest.decode_tracks(messages(spark, [("det.tracks", 0, 1, None, trk)])).first()
    assert (t.x, t.y, t.z, t.vx, t.vy, t.vz) == (1.5, -2.0, 0.25, 0.0, 0.0, 1.0)
    assert t.t_ns == 1704067200 * 10 ** 9 + 100000


def test_bad_payloads_are_rejected_with_reason(spark):
    good = struct.pack(">iiqq", 1, 2, 3, 4)
    # made-up broken records for the test: null, empty, short, overflowing time, trailing junk
    rows = [("det.hits", 0, 0, None, None), ("det.hits", 0, 1, None, b""),
            ("det.hits", 0, 2, None, good[:19]), ("det.hits", 0, 3, None, good[:23]),
            ("det.hits", 0, 4, None, struct.pack(">iiqq", 1, 2, 9223372037, 0)),
            ("det.hits", 0, 5, None, good + b"junk"), ("det.hits", 0, 5, None, good + b"junk")]
    decoded = ingest.decode_hits(messages(spark, rows))
    reasons = {r.offset: r.reason for r in decoded.collect()}
    assert reasons == {0: "null", 1: "short", 2: "short", 3: "short", 4: "time_overflow", 5: None}
    valid = ingest.ingest_hits(messages(spark, rows)).collect()
    assert len(valid) == 1 and valid[0].ix == 1 and valid[0].t_ns == 3 * 10 ** 9 + 4
    rejected = ingest.rejected_payloads(messages(spark, rows), messages(spark, [])).collect()
    assert len(rejected) == 5


def test_time_near_the_end_of_the_range(spark):
    sec, nsec = 9223372036, 854775807
    rows = [("det.hits", 0, 0, None, struct.pack(">iiqq", 0, 0, sec, nsec)),
            ("det.hits", 0, 1, None, struct.pack(">iiqq", 0, 0, -9223372036, -854775808))]
    got = ingest.ingest_hits(messages(spark, rows)).orderBy("offset").collect()
    assert [r.t_ns for r in got] == [2 ** 63 - 1, -(2 ** 63)]
    assert got[1].event_time is not None


def test_random_hits_match_struct(spark):
    rnd = random.Random(3)
    vals = [(rnd.randint(-5, 300), rnd.randint(-5, 300), rnd.randint(0, 2 * 10 ** 9),
             rnd.randint(-10 ** 9, 2 * 10 ** 9)) for _ in range(300)]
    rows = [("det.hits", 0, i, None, struct.pack(">iiqq", *v)) for i, v in enumerate(vals)]
    got = ingest.ingest_hits(messages(spark, rows)).orderBy("offset").collect()
    assert [(r.ix, r.iy, r.time_sec, r.time_nanosec) for r in got] == vals
    assert all(r.t_ns == r.time_sec * 10 ** 9 + r.time_nanosec for r in got)
