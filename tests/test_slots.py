"""Streams that work in slots of event time: little state, and nothing lost at the edges."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from coinflux.config import DEFAULTS
from coinflux.operators import ingest, tracks
from coinflux.operators.matching import PAIR_COLUMNS, pair_tracks_hits
from coinflux.streaming import jobs, runner
from tests.fixtures import _ts, hit_payload, messages, track_payload
from tests.test_streaming import _stage, _streams

HITS, TRACKS, SPAN_NS = 600, 150, 20_000_000


def _records():
    """Made-up hits and tracks, dense enough that many lie near an edge; some records come twice."""
    r = np.random.default_rng(5)
    times = lambda n: [int(t) for t in r.integers(0, SPAN_NS, n)]
    hits = [("det.hits", 0, i, _ts(t), hit_payload(int(r.integers(0, 9)), 1, t)) for i, t in enumerate(times(HITS))]
    trks = [("det.tracks", 0, i, _ts(t), track_payload(i % 9, t)) for i, t in enumerate(times(TRACKS))]
    return hits + hits[:50], trks + trks[:20]


def _run(spark, folder, start, params):
    hits, trks = _records()
    _stage(f"{folder}/in", [(hits[::2], trks[::2]), (hits[1::2], trks[1::2])])
    out = jobs.StreamFolders(f"{folder}/out", f"{folder}/ck")
    queries = start(*_streams(spark, f"{folder}/in"), out, params)
    for q in queries:
        runner.finish(q)
    return out, queries[0]


def _rows(df, columns):
    return Counter(repr([r[c] for c in columns]) for r in df.collect())


@pytest.mark.parametrize("start", [jobs.hit_labels, jobs.fan_out, jobs.hits_per_track, jobs.live_hits, jobs.track_stats, jobs.interval_join])
def test_state_has_a_row_for_each_slot_and_not_for_each_record(spark, scratch_dir, start):
    _, query = _run(spark, scratch_dir, start, DEFAULTS)
    held = max(op.numRowsTotal for p in query.recentProgress for op in p.stateOperators)
    assert 0 < held <= 6  # slots of 1 s: one with all records, and those of the closing rows


def test_pairs_and_groups_across_slots_equal_the_batch_result(spark, scratch_dir):
    params = replace(DEFAULTS, slot_ns=1_000_000)
    hits, trks = _records()
    expected = pair_tracks_hits(ingest.ingest_tracks(messages(spark, trks)), ingest.ingest_hits(messages(spark, hits)))
    out, _ = _run(spark, f"{scratch_dir}/pairs", jobs.interval_join, params)
    assert _rows(spark.read.parquet(out.sink("pairs")), PAIR_COLUMNS) == _rows(expected, PAIR_COLUMNS)
    groups = tracks.hits_per_track(expected)
    out, _ = _run(spark, f"{scratch_dir}/groups", jobs.hits_per_track, params)
    assert _rows(spark.read.parquet(out.sink("groups")), groups.columns) == _rows(groups, groups.columns)
