"""Physical plans: hash joins instead of nested loops, no Python in the core path, pruned
scans, and aggregates that reuse the join's partitioning."""

import pytest
from pyspark.sql import functions as F

from coinflux.plans import analytics, core


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def shuffle_joins(spark):
    """Plans as on a cluster, where the track side is too large to broadcast."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                           "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("query", [core.interval_join, core.label_hits, analytics.shared_hits,
                                   analytics.tracks_without_hits, analytics.nearest_track_per_hit,
                                   analytics.track_pileup_per_second, analytics.tolerance_scan,
                                   analytics.accidental_coincidences])
def test_range_joins_are_hash_joins(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("query", [core.ingest_hits, core.interval_join, core.label_hits,
                                   core.hits_per_track, core.track_stats,
                                   analytics.pixel_occupancy, analytics.live_hits,
                                   analytics.late_rows, analytics.pixel_bursts])
def test_no_python_in_core_queries(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_label_scan_reads_only_the_payload(spark, sf001):
    plan = _plan(core.label_hits(spark, sf001))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and all(s == "struct<value:binary>" for s in schemas)


def test_label_aggregate_reuses_the_join_partitioning(shuffle_joins, sf001):
    lines = _plan(core.label_hits(shuffle_joins, sf001)).split("\n")
    top = next(i for i, line in enumerate(lines) if "HashAggregate" in line)
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert top < join
    assert not any("Exchange" in line for line in lines[top:join])


def test_record_pairs_dedup_on_the_join_partitioning(shuffle_joins, sf001):
    plan = _plan(core.interval_join(shuffle_joins, sf001))
    assert plan.count("Exchange") == 2


def test_nearest_tracks_take_one_sort_of_evenly_dealt_ranges(spark, sf001):
    lines = _plan(analytics.nearest_track_per_hit(spark, sf001)).split("\n")
    sorts = [i for i, line in enumerate(lines) if "Sort [" in line and "_t#" in line]
    assert len(sorts) == 1
    shuffle = next(line for line in lines[sorts[0]:] if "Exchange" in line)
    assert "direct_shuffle_partition_id(_c#" in shuffle


def test_tolerance_scan_evaluates_each_sweep_once(spark, sf001):
    plan = _plan(analytics.tolerance_scan(spark, sf001))
    assert plan.count("Scan ExistingRDD") == 4  # two sweeps, each with its rows and their summary


def test_many_ranges_keep_the_plan_short_and_the_order(spark):
    from coinflux.operators.ranges import with_range
    times = [10 ** 18 + 1000 * i for i in range(3000)] + 50 * [10 ** 18 + 700_000] + [None, -2 ** 63, 2 ** 63 - 1]
    found = with_range(spark.createDataFrame([(t,) for t in times], "t long"), F.col("t"), 300)
    assert _plan(found).count("CASE WHEN") == 0
    rows = sorted(found.collect(), key=lambda r: 2 ** 63 if r.t is None else r.t)
    in_order = [r["_c"] for r in rows]
    assert in_order == sorted(in_order) and in_order[-1] == in_order[-2]  # rows without a time are in the last range
    assert 200 < len(set(in_order)) <= 300 and len({r["_c"] for r in rows if r.t == 10 ** 18 + 700_000}) == 1
