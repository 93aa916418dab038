"""Every query with reference SQL returns the same rows as DuckDB running that SQL over the
raw tables (decoded by DuckDB itself, ranges joined with plain BETWEEN)."""

import pytest

from coinflux.plans import analytics, core, reference_sql
from tests.compare import assert_same_rows, duck_with_tables, rows_of_duck, rows_of_spark

QUERIES = {
    "ingest_hits": core.ingest_hits,
    "ingest_tracks": core.ingest_tracks,
    "interval_join": core.interval_join,
    "signal_hits": core.signal_hits,
    "label_hits": core.label_hits,
    "distinct_hits": core.distinct_hits,
    "hits_per_track": core.hits_per_track,
    "hits_per_track_by_track": core.hits_per_track_by_track,
    "track_stats": core.track_stats,
    "track_stats_by_track": core.track_stats_by_track,
    "out_of_grid_hits": core.out_of_grid_hits,
    "pixel_occupancy": analytics.pixel_occupancy,
    "dead_pixels": analytics.dead_pixels,
    "label_counts_per_second": analytics.label_counts_per_second,
    "tracks_without_hits": analytics.tracks_without_hits,
    "shared_hits": analytics.shared_hits,
    "nearest_track_per_hit": analytics.nearest_track_per_hit,
    "time_residual_histogram": analytics.time_residual_histogram,
    "hit_multiplicity_histogram": analytics.hit_multiplicity_histogram,
    "track_pileup_per_second": analytics.track_pileup_per_second,
    "accidental_coincidences": analytics.accidental_coincidences,
    "tolerance_scan": analytics.tolerance_scan,
    "hot_pixels": analytics.hot_pixels,
    "live_hits": analytics.live_hits,
    "time_field_checks": analytics.time_field_checks,
    "display_points": analytics.display_points,
    "duplicate_payloads": analytics.duplicate_payloads,
    "arrival_delay_stats": analytics.arrival_delay_stats,
    "consumer_lag": analytics.consumer_lag,
    "partition_profile": analytics.partition_profile,
    "store_label_changes": analytics.store_label_changes,
    "hit_key_aliases": analytics.hit_key_aliases,
    "replay_time_range": analytics.replay_time_range,
    "track_position_map": analytics.track_position_map,
    "track_quality_flags": analytics.track_quality_flags,
    "run_summary_per_minute": analytics.run_summary_per_minute,
    "pixel_bursts": analytics.pixel_bursts,
    "late_rows": analytics.late_rows,
    "pixel_time_offsets": analytics.pixel_time_offsets,
    "live_view": analytics.live_view,
}

# Residual statistics go through different summation orders in the two engines.
DIGITS = {"pixel_time_offsets": 9, "arrival_delay_stats": 12}


def test_every_reference_query_is_tested():
    assert set(reference_sql.ALL) == set(QUERIES)


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_with_tables(sf001)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, duck, name):
    df = QUERIES[name](spark, sf001)
    expected = rows_of_duck(duck, reference_sql.ALL[name], df.columns)
    got = rows_of_spark(df)
    assert len(expected) > 0, "the reference returns no rows, so the check would be empty"
    assert_same_rows(got, expected, DIGITS.get(name, 12))
