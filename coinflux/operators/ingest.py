"""Decoding of hit and track payloads, with bad records set aside instead of failing the job.

A hit payload is 24 bytes big-endian: ``ix`` int32, ``iy`` int32, ``time_sec`` int64,
``time_nanosec`` int64. A track payload is 40 bytes: ``x, y, z, vx, vy, vz`` float32 then
``time_sec`` and ``time_nanosec`` int64. Trailing bytes are ignored. A record is rejected
when its value is null, shorter than the layout, or when ``time_sec * 10^9 + time_nanosec``
does not fit a signed 64-bit integer; everything else is kept as decoded, without range
checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinflux.config import DEFAULTS
from coinflux.functions.binary import (be_int32, be_int64, be_uint32, byte_length,
                                       float32_from_bits)
from coinflux.functions.timefn import event_time, nanos
from coinflux.schemas import TRACK_FLOATS
from coinflux.sources.messages import RECORD_ID, distinct_records

HIT_FIELDS = ["ix", "iy", "time_sec", "time_nanosec"]
TRACK_FIELDS = TRACK_FLOATS + ["time_sec", "time_nanosec"]
REJECT_COLUMNS = ["topic", "partition", "offset", "timestamp", "value_length", "reason"]


def _with_time_and_reason(decoded: DataFrame, size: int) -> DataFrame:
    length = F.col("value_length")
    long_enough = F.coalesce(length >= size, F.lit(False))
    t_ns = F.when(long_enough, nanos("time_sec", "time_nanosec"))
    reason = (F.when(length.isNull(), F.lit("null"))
              .when(length < size, F.lit("short"))
              .when(F.col("t_ns").isNull(), F.lit("time_overflow")))
    return decoded.withColumn("t_ns", t_ns).withColumn("reason", reason)


def payload_time(value, size: int) -> Column:
    """``t_ns`` of a hit or track payload of ``size`` bytes, whose last 16 hold the two time
    fields; null for payloads that are rejected."""
    return F.when(byte_length(value) >= size, nanos(be_int64(value, size - 16), be_int64(value, size - 8)))


def decode_hits(messages: DataFrame, size: int = DEFAULTS.hit_size) -> DataFrame:
    """Decode every hit row and name why it is invalid (``reason`` is null when valid).

    Keeps ``topic, partition, offset, timestamp`` and adds ``value_length``, the decoded
    fields and ``t_ns``. Nothing is dropped or deduplicated.
    """
    v = F.col("value")
    decoded = messages.select(
        *RECORD_ID, "timestamp",
        byte_length(v).alias("value_length"),
        be_int32(v, 0).alias("ix"),
        be_int32(v, 4).alias("iy"),
        be_int64(v, 8).alias("time_sec"),
        be_int64(v, 16).alias("time_nanosec"),
    )
    return _with_time_and_reason(decoded, size)


def decode_tracks(messages: DataFrame, size: int = DEFAULTS.track_size) -> DataFrame:
    """Decode every track row; as :func:`decode_hits` for the 40-byte layout.

    The six 32-bit words are extracted once into columns and the floats rebuilt from them,
    so each word is parsed once per row.
    """
    v = F.col("value")
    words = messages.select(
        *RECORD_ID, "timestamp",
        byte_length(v).alias("value_length"),
        *[be_uint32(v, 4 * i).alias(f"_w{i}") for i in range(len(TRACK_FLOATS))],
        be_int64(v, 24).alias("time_sec"),
        be_int64(v, 32).alias("time_nanosec"),
    )
    decoded = words.select(
        *RECORD_ID, "timestamp", "value_length",
        *[float32_from_bits(f"_w{i}").alias(name) for i, name in enumerate(TRACK_FLOATS)],
        "time_sec", "time_nanosec")
    return _with_time_and_reason(decoded, size)


def valid_hit_rows(messages: DataFrame) -> DataFrame:
    """Valid decoded hits, one per input row (repeated rows of a record stay repeated).

    For operators with set semantics over hit keys, where repeats cannot change the
    result, this skips the record-level deduplication shuffle.
    """
    return (decode_hits(messages).filter(F.col("reason").isNull())
            .select(*RECORD_ID, "timestamp", *HIT_FIELDS, "t_ns"))


def valid_track_rows(messages: DataFrame) -> DataFrame:
    """Valid decoded tracks, one per input row; see :func:`valid_hit_rows`."""
    return (decode_tracks(messages).filter(F.col("reason").isNull())
            .select(*RECORD_ID, "timestamp", *TRACK_FIELDS, "t_ns"))


def ingest_hits(messages: DataFrame, *, dedup: bool = True) -> DataFrame:
    """Typed, unlabelled hits: one row per valid record (distinct partition and offset).

    Columns: ``partition, offset, timestamp, ix, iy, time_sec, time_nanosec, t_ns,
    event_time, is_signal``. ``dedup=False`` skips collapsing repeated rows, for sources
    that deliver each record once.
    """
    rows = valid_hit_rows(messages)
    if dedup:
        rows = distinct_records(rows)
    return rows.select("partition", "offset", "timestamp", *HIT_FIELDS, "t_ns",
                       event_time("t_ns").alias("event_time"),
                       F.lit(False).alias("is_signal"))


def ingest_tracks(messages: DataFrame, *, dedup: bool = True) -> DataFrame:
    """Typed tracks: one row per valid record, floats bit-exact (NaN, infinities, -0.0)."""
    rows = valid_track_rows(messages)
    if dedup:
        rows = distinct_records(rows)
    return rows.select("partition", "offset", "timestamp", *TRACK_FIELDS, "t_ns",
                       event_time("t_ns").alias("event_time"))


def rejects(decoded: DataFrame) -> DataFrame:
    """The quarantine rows of a decoded table: records with a reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def rejected_payloads(hit_messages: DataFrame, track_messages: DataFrame) -> DataFrame:
    """Every hit or track record that cannot be decoded, once per record, with its reason.

    reason is ``null`` (no value), ``short`` (fewer bytes than the layout) or
    ``time_overflow`` (the nanosecond time does not fit 64 bits). Valid records plus these
    are exactly the records of both topics.
    """
    bad = rejects(decode_hits(hit_messages)).unionByName(rejects(decode_tracks(track_messages)))
    return distinct_records(bad)
