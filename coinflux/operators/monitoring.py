"""Broker-side monitoring: delays, lateness, partition profiles, duplicates and lag.

These read the raw record tables (``topic, partition, offset, timestamp, value``) and the
decoded records, and never hold a whole topic or partition in one task: ordered scans are
split into balanced ranges whose summaries carry state across range edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS
from coinflux.functions.timefn import NS_PER_US, floor_div, gap_ns, minute_of
from coinflux.operators.ranges import with_range
from coinflux.schemas import TRACK_FLOATS
from coinflux.sources.messages import RECORD_ID, distinct_records

US_PER_SEC = 1_000_000


def delay_us() -> F.Column:
    """Broker time in microseconds minus floor(t_ns / 1000); negative when the broker
    stamped a record before its event time."""
    return F.unix_micros("timestamp") - floor_div("t_ns", NS_PER_US)


def arrival_delay_stats(records: DataFrame, late_us: int = US_PER_SEC) -> DataFrame:
    """Per topic, partition and UTC minute of arrival: records, mean and max delay, and
    records delayed more than ``late_us``."""
    d = records.select("topic", "partition", minute_of("timestamp").alias("minute_start"),
                       delay_us().alias("delay_us"))
    return d.groupBy("topic", "partition", "minute_start").agg(
        F.count(F.lit(1)).alias("records"), F.avg("delay_us").alias("mean_delay_us"),
        F.max("delay_us").alias("max_delay_us"),
        F.count_if(F.col("delay_us") > late_us).alias("late_records"))


def arrival_delay_quantiles(records: DataFrame, quantiles=(0.5, 0.99, 0.999),
                            accuracy: int = 100_000) -> DataFrame:
    """Per topic: exact record count and approximate delay quantiles.

    ``percentile_approx`` keeps a bounded-size sketch per group, merged across tasks; its
    rank error is at most records / ``accuracy``.
    """
    q = F.percentile_approx(delay_us(), list(quantiles), accuracy)
    names = ["p50_us", "p99_us", "p999_us"]
    agg = records.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return agg.select("topic", "records", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def late_records(records: DataFrame, delay_ns: int = DEFAULTS.disorder_ns,
                 chunks: int | None = None) -> DataFrame:
    """Records arriving more than ``delay_ns`` behind the largest event time already seen
    on their topic, in arrival order (broker timestamp, partition, offset).

    Arrival time is cut into ``chunks`` ranges of balanced size at approximate quantiles
    (:mod:`coinflux.operators.ranges`), so neither a busy second nor one dominant topic
    lands in a single task. Each range computes its running maximum;
    the maximum of all earlier ranges is carried in from a window over the per-range
    summary, whose size is the number of ranges.
    """
    spark = records.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["topic", "timestamp", "partition", "offset"]
    r = with_range(records.select("topic", "partition", "offset", "timestamp", "t_ns"),
                   F.unix_micros("timestamp"), n)
    # a range may end in one topic and start the next, so ranges are split by topic
    in_range = Window.partitionBy("_c", "topic").orderBy(*order)
    r = r.withColumn("_seen_in_chunk",
                     F.max("t_ns").over(in_range.rowsBetween(Window.unboundedPreceding, -1)))
    summary = r.groupBy("_c", "topic").agg(F.max("t_ns").alias("_range_max"))
    earlier = Window.partitionBy("topic").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("_c", "topic", F.max("_range_max").over(earlier).alias("_carry"))
    # one summary row per range and topic: bounded by the number of ranges
    r = r.join(F.broadcast(summary), ["_c", "topic"])
    seen = F.greatest("_seen_in_chunk", "_carry")
    late = (r.withColumn("seen_max_ns", seen)
            .filter((F.col("t_ns") < F.col("seen_max_ns")) & (gap_ns("seen_max_ns", "t_ns") > delay_ns)))
    return late.select("topic", "partition", "offset", "t_ns", "seen_max_ns",
                       gap_ns("seen_max_ns", "t_ns").alias("lateness_ns"))


def partition_profile(decoded: DataFrame) -> DataFrame:
    """Per topic partition: rows (repeats included), records, payload bytes, rejected
    records, first and last broker time. Repeated rows are first collapsed per record
    (counting them), so every figure comes from one pass."""
    per_record = decoded.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("_rows"), F.first("value_length").alias("_len"),
        F.first("reason").alias("_reason"), F.min("timestamp").alias("_ts"))
    return per_record.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce("_len", F.lit(0))).cast("long").alias("bytes"),
        F.count_if(F.col("_reason").isNotNull()).alias("rejected"),
        F.min("_ts").alias("first_timestamp"), F.max("_ts").alias("last_timestamp"))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads (whole byte strings) held by two or more records of a topic."""
    recs = distinct_records(messages.filter(F.col("value").isNotNull()))
    return (recs.groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .filter(F.col("copies") >= 2))


def consumer_lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Per consumer group and topic partition: committed offset (null if never
    committed), end offset and records not yet consumed.

    The group list comes from the committed-offsets table (one row per group and
    partition, independent of the data volume) as a scalar subquery, and every partition
    row is expanded to one row per group. Records are checked against their group's
    position through a broadcast of the positions table, which has that same bound.
    """
    recs = messages.select(*RECORD_ID).dropDuplicates(RECORD_ID)
    parts = recs.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset"))
    groups = offsets.select(F.array_sort(F.collect_set("group_id"))).scalar()
    commits = offsets.groupBy("group_id", "topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"))
    positions = (parts.withColumn("group_id", F.explode(groups))
                 .join(commits, ["group_id", "topic", "partition"], "left"))
    pending = (recs.join(F.broadcast(positions.drop("end_offset")), ["topic", "partition"])
               .filter(F.col("committed_offset").isNull()
                       | (F.col("offset") >= F.col("committed_offset")))
               .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("pending")))
    return (positions.join(pending, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                    F.coalesce("pending", F.lit(0)).cast("long").alias("pending")))


def time_field_checks(records: DataFrame) -> DataFrame:
    """Records whose nanosecond field lies outside [0, 10^9), with the normalised time."""
    norm_sec = floor_div("t_ns", 1_000_000_000)
    return (records.filter((F.col("time_nanosec") < 0) | (F.col("time_nanosec") >= 1_000_000_000))
            .select("topic", "partition", "offset", "time_sec", "time_nanosec", "t_ns",
                    norm_sec.alias("norm_sec"),
                    F.pmod("t_ns", F.lit(1_000_000_000)).alias("norm_nanosec")))


def _direction_norm() -> Column:
    return F.sqrt(sum((F.col(c).cast("double") * F.col(c).cast("double") for c in ["vx", "vy", "vz"]), F.lit(0.0)))


def _non_finite() -> Column:
    bad = F.lit(False)
    for c in TRACK_FLOATS:
        d = F.col(c).cast("double")
        bad = bad | F.isnan(d) | (F.abs(d) == F.lit(float("inf")))
    return bad


def well_measured(unit_tolerance: float = 1e-3) -> Column:
    """Whether a track has finite coordinates and a direction of length 1."""
    return ~_non_finite() & (F.abs(_direction_norm() - 1.0) <= unit_tolerance)


def track_quality_flags(tracks: DataFrame, unit_tolerance: float = 1e-3) -> DataFrame:
    """Tracks with a non-finite coordinate or a direction whose norm is not 1."""
    non_finite, norm = _non_finite(), _direction_norm()
    flagged = tracks.select("partition", "offset", "t_ns", non_finite.alias("non_finite"),
                            norm.alias("direction_norm"))
    norm_finite = ~F.isnan("direction_norm") & (F.col("direction_norm") != F.lit(float("inf")))
    flagged = flagged.withColumn(
        "off_unit", norm_finite & (F.abs(F.col("direction_norm") - 1.0) > unit_tolerance))
    return (flagged.filter(F.col("non_finite") | F.col("off_unit"))
            .select("partition", "offset", "t_ns", "non_finite", "off_unit", "direction_norm"))
