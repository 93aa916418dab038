"""Readers for broker records, the feed relay log and the labelled-hit store.

Batch reads go through ``spark.read`` with declared schemas; stream reads through
``spark.readStream``. A Kafka source yields the same ``topic, partition, offset, timestamp,
value`` columns, so every operator downstream works on either.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinflux.schemas import (CONSUMER_OFFSETS_SCHEMA, FEED_MESSAGE_SCHEMA, HIT_STORE_SCHEMA,
                              MESSAGE_SCHEMA)

RECORD_ID = ["topic", "partition", "offset"]


def table_path(base_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Broker records at rest (Parquet), with the declared record schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_feed_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_MESSAGE_SCHEMA).parquet(path)


def read_hit_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HIT_STORE_SCHEMA).parquet(path)


def read_consumer_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CONSUMER_OFFSETS_SCHEMA).parquet(path)


def read_kafka(spark: SparkSession, topic: str, *, stream: bool = False, **options) -> DataFrame:
    """Records of a Kafka topic, for deployments with the Kafka connector on the classpath.

    ``options`` are passed through (``kafka.bootstrap.servers``, ``startingOffsets``...).
    """
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").option("subscribe", topic).options(**options).load()
    return df.select(*[F.col(c) for c in ("topic", "partition", "offset", "timestamp", "value")])


def stream_files(spark: SparkSession, path: str, schema=MESSAGE_SCHEMA, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or a single file, as they appear.

    A single file is streamed through its folder with a glob filter on its name, so other
    tables in the same folder are not picked up.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per broker record: rows repeating (topic, partition, offset) collapse.

    Repeated rows of one record are whole copies, so any survivor is the record. The
    aggregation combines map-side before its shuffle.
    """
    return messages.dropDuplicates(RECORD_ID)
