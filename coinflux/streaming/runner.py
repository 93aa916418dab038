"""Running streaming queries against checkpointed sinks.

File sinks are exactly-once: Spark commits each micro-batch's files in the sink's own log,
so a restart from the checkpoint neither loses nor repeats rows. ``foreachBatch`` sinks
are made idempotent by writing each micro-batch to a folder named after its batch id, as
a new complete version per attempt (see :mod:`coinflux.sources.sinks`); readers take the
newest complete version of each batch, so a batch replayed after a failure replaces its
earlier attempt without anything being deleted.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coinflux.sources import sinks


def _start(writer: DataStreamWriter, df: DataFrame) -> StreamingQuery:
    """Start a query with two state partitions for each core at most. Every micro-batch opens
    and commits all of them, even those without rows, so more would only cost time. A restart
    keeps the number its checkpoint was begun with."""
    spark, setting = df.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, *, fmt: str = "parquet",
                    name: str | None = None, trigger: dict | None = None,
                    partition_by: list[str] = ()) -> StreamingQuery:
    """Append a stream to a file sink with its own checkpoint."""
    w = (df.writeStream.format(fmt).outputMode("append").option("path", path)
         .option("checkpointLocation", checkpoint))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return _start(w.trigger(**(trigger or {"availableNow": True})), df)


def start_foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, *,
                        name: str | None = None, trigger: dict | None = None,
                        output_mode: str = "append") -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` on each micro-batch, checkpointed."""
    w = (df.writeStream.outputMode(output_mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return _start(w.trigger(**(trigger or {"availableNow": True})), df)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows as the next version of its batch folder."""
    sinks.write_version(df, batch_folder(root, batch_id), fmt=fmt)


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an available-now query to drain its input, raising its failure if any."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def drain(query: StreamingQuery, timeout_s: float = 600) -> None:
    """Stop a query with timers once its input is read and its state is empty."""
    end = time.monotonic() + timeout_s
    while query.isActive and time.monotonic() < end:
        last = query.lastProgress
        if last and not last.numInputRows and not any(op.numRowsTotal for op in last.stateOperators):
            break
        time.sleep(0.2)
    late = query.isActive and time.monotonic() >= end
    query.stop()
    finish(query)
    if late:
        raise TimeoutError(f"the query still held rows after {timeout_s} s")


def read_batches(spark, root: str, fmt: str = "parquet") -> DataFrame:
    """All rows written by :func:`write_batch` under ``root``: the newest complete version
    of every batch folder."""
    paths = [p for p in (sinks.current_version_path(spark, b) for b in sinks.list_folders(spark, root))
             if p is not None]
    if not paths:
        raise FileNotFoundError(f"no complete batch under {root}")
    return spark.read.format(fmt).load(paths)
