"""The golden case worked out by hand: boundaries, a shared hit, a duplicate, windows that
a track straddles, and a track without hits."""

from coinflux.functions.text import report_line
from coinflux.operators import ingest, labelling, matching, pixels, tracks
from tests.fixtures import (BASE_SEC, HIT_TIMES, TRACK_TIMES, golden_hit_rows,
                            golden_track_rows, messages)

BASE_NS = BASE_SEC * 10 ** 9


def _inputs(spark):
    hits = ingest.valid_hit_rows(messages(spark, golden_hit_rows()))
    trks = ingest.valid_track_rows(messages(spark, golden_track_rows()))
    return hits, trks


def test_pairs_and_signal_hits(spark):
    hits, trks = _inputs(spark)
    pairs = matching.pair_tracks_hits(trks, hits, distinct_records=True)
    assert pairs.count() == 10
    got = sorted((int(r.x), r.ix, r.hit_t_ns - BASE_NS) for r in pairs.collect())
    assert got == sorted([(1, 1, 30_000), (1, 3, 120_000), (1, 3, 120_000), (2, 3, 120_000),
                          (2, 3, 120_000), (2, 4, 220_000), (3, 6, 980_000),
                          (3, 7, 1_010_000), (5, 10, 999_980_000), (5, 11, 1_000_020_000)])
    assert labelling.signal_hits(pairs).count() == 10


def test_labels(spark):
    hits, trks = _inputs(spark)
    labels = {(r.ix, r.time_nanosec): r.is_signal for r in labelling.label_hits(hits, trks).collect()}
    assert len(labels) == 10
    noise = {k for k, v in labels.items() if not v}
    assert {k[0] for k in noise} == {2, 5, 9}


def test_distinct_hits_counts_copies(spark):
    hits, _ = _inputs(spark)
    d = {r.ix: r.copies for r in labelling.distinct_hits(hits).collect()}
    assert len(d) == 10 and d[3] == 2 and d[1] == 1


def test_groups_by_pair_time_split_straddling_tracks(spark):
    hits, trks = _inputs(spark)
    pairs = matching.pair_tracks_hits(trks, hits, distinct_records=True)
    g = tracks.hits_per_track(pairs)
    got = sorted((int(r.x), (r.window_start_ns - BASE_NS) // 1_000_000, r.hit_count) for r in g.collect())
    assert got == [(1, 0, 3), (2, 0, 3), (3, 0, 1), (3, 1, 1), (5, 999, 1), (5, 1000, 1)]
    # lists are sorted by hit time, repeats kept
    tr1 = [r for r in g.collect() if int(r.x) == 1][0]
    assert [h.ix for h in tr1.hits] == [1, 3, 3]


def test_stats_pair_and_track_anchor(spark):
    hits, trks = _inputs(spark)
    pairs = matching.pair_tracks_hits(trks, hits, distinct_records=True)
    stats = tracks.track_stats(tracks.group_sizes(pairs, anchor="pair"))
    got = sorted(((r.window_start_ns - BASE_NS) // 10 ** 9, r.track_count, r.avg_hits_per_track)
                 for r in stats.collect())
    assert got == [(0, 5, 1.8), (1, 1, 1.0)]
    by_track = tracks.track_stats(tracks.group_sizes(pairs, anchor="track"))
    assert [(r.track_count, r.avg_hits_per_track) for r in by_track.collect()] == [(4, 2.5)]
    same = tracks.track_stats(tracks.hits_per_track(pairs))
    assert sorted(r.track_count for r in same.collect()) == [1, 5]
    line = stats.orderBy("window_start_ns").select(
        report_line("track_count", "avg_hits_per_track").alias("l")).first().l
    assert line == "Tracks: 5 | Avg hits per track: 1.8"


def test_live_hits_frames(spark):
    hits, trks = _inputs(spark)
    labelled = labelling.label_hits(hits, trks, with_time=True)
    frames = pixels.live_hits(labelled)
    per_frame = {}
    for r in frames.collect():
        e = (r.frame_end_ns - BASE_NS) // 1_000_000
        h, s = per_frame.get(e, (0, 0))
        per_frame[e] = (h + r.hits, s + r.signal)
    for e in (100, 200, 300, 400, 500):
        assert per_frame[e] == (8, 5)
    assert per_frame[1000] == (1, 1)
    for e in (1100, 1200, 1300, 1400):
        assert per_frame[e] == (2, 2)
    assert per_frame[1500] == (1, 1)


def test_bounds_are_inclusive_and_asymmetric(spark):
    hits, trks = _inputs(spark)
    pairs = matching.pair_tracks_hits(trks, hits, 0, 120_000)
    got = sorted((int(r.x), r.hit_t_ns - BASE_NS) for r in pairs.collect())
    expected = sorted((n, h) for n, t in TRACK_TIMES.items() for h in HIT_TIMES.values()
                      if 0 <= h - t <= 120_000)
    assert got == expected
