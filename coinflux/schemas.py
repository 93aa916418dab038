"""Declared schemas of the inputs and of the records the operators exchange."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per broker record, as a broker source (or a Parquet export of one) delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Text messages received by the feed relay.
FEED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("session", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Labelled hits written by earlier runs.
HIT_STORE_SCHEMA = T.StructType([
    T.StructField("ix", T.IntegerType()),
    T.StructField("iy", T.IntegerType()),
    T.StructField("time_sec", T.LongType()),
    T.StructField("time_nanosec", T.LongType()),
    T.StructField("is_signal", T.BooleanType()),
    T.StructField("written_at", T.TimestampType()),
])

# Committed read positions of consumer groups.
CONSUMER_OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# A hit is identified by its pixel and both time fields exactly as decoded.
HIT_KEY = ["ix", "iy", "time_sec", "time_nanosec"]
# A track is identified by its eight decoded fields; grouping on the float columns treats
# -0.0 as 0.0 and NaN as NaN.
TRACK_KEY = ["x", "y", "z", "vx", "vy", "vz", "time_sec", "time_nanosec"]
TRACK_FLOATS = ["x", "y", "z", "vx", "vy", "vz"]

HIT_ELEMENT = T.StructType([
    T.StructField("ix", T.IntegerType()),
    T.StructField("iy", T.IntegerType()),
    T.StructField("time_sec", T.LongType()),
    T.StructField("time_nanosec", T.LongType()),
])
