"""Small hand-built inputs: the golden case of hits and tracks around one epoch second.

Times are nanoseconds after epoch second 1704067200. Track n sits at (n, 0, 0) pointing
along z; hit n is at pixel (n, n), except hit 8, an exact copy of hit 3 at another offset.
"""

import struct

from coinflux.schemas import MESSAGE_SCHEMA

BASE_SEC = 1704067200
TRACK_TIMES = {1: 100_000, 2: 150_000, 3: 990_000, 4: 5_000_000, 5: 999_990_000}
HIT_TIMES = {1: 30_000, 2: 29_999, 3: 120_000, 4: 220_000, 5: 220_001, 6: 980_000,
             7: 1_010_000, 8: 120_000, 9: 3_000_000, 10: 999_980_000, 11: 1_000_020_000}


def t_ns(offset_ns):
    return BASE_SEC * 10 ** 9 + offset_ns


def hit_payload(ix, iy, ns_after_base):
    sec, nsec = divmod(t_ns(ns_after_base), 10 ** 9)
    return struct.pack(">iiqq", ix, iy, sec, nsec)


def track_payload(x, ns_after_base):
    sec, nsec = divmod(t_ns(ns_after_base), 10 ** 9)
    return struct.pack(">6f2q", float(x), 0.0, 0.0, 0.0, 0.0, 1.0, sec, nsec)


def golden_hit_rows(numbers=None):
    rows = []
    for n in sorted(numbers or HIT_TIMES):
        pix = 3 if n == 8 else n
        rows.append(("det.hits", n % 3, 100 + n, _ts(HIT_TIMES[n]), hit_payload(pix, pix, HIT_TIMES[n])))
    return rows


def golden_track_rows(numbers=None):
    return [("det.tracks", 0, 200 + n, _ts(TRACK_TIMES[n]), track_payload(n, TRACK_TIMES[n]))
            for n in sorted(numbers or TRACK_TIMES)]


def _ts(ns_after_base):
    import datetime
    return (datetime.datetime(2024, 1, 1) + datetime.timedelta(microseconds=ns_after_base // 1000 + 500))


def messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
