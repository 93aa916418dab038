"""Loading the job's tables from a folder of Parquet tables named after their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinflux.sources.messages import (read_consumer_offsets, read_feed_messages,
                                       read_hit_store, read_messages, table_path)

HIT_TOPIC_TABLE = "hit_messages"
TRACK_TOPIC_TABLE = "track_messages"
FEED_TABLE = "feed_messages"
STORE_TABLE = "hit_store"
OFFSETS_TABLE = "consumer_offsets"


def hit_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_messages(spark, table_path(base_dir, HIT_TOPIC_TABLE))


def track_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_messages(spark, table_path(base_dir, TRACK_TOPIC_TABLE))


def feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feed_messages(spark, table_path(base_dir, FEED_TABLE))


def hit_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_hit_store(spark, table_path(base_dir, STORE_TABLE))


def consumer_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_consumer_offsets(spark, table_path(base_dir, OFFSETS_TABLE))
