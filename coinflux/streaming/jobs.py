"""Streaming jobs: message streams in, checkpointed sinks out.

Each job takes streaming DataFrames of broker records (``topic, partition, offset,
timestamp, value``; a Kafka source or a file stream of exported records), an output folder
and a checkpoint folder, starts its queries and returns them. Restarting a job with the
same folders resumes from the checkpoints without losing or repeating rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinflux.config import DEFAULTS, Defaults
from coinflux.functions.text import feed_line, report_line
from coinflux.functions.timefn import event_time
from coinflux.operators import feed, ingest, pixels
from coinflux.schemas import HIT_KEY
from coinflux.streaming import pipelines as P
from coinflux.streaming import runner
from coinflux.streaming.debounce import debounced
from coinflux.streaming.records import first_copies, stamped


@dataclass(frozen=True)
class StreamFolders:
    out: str
    checkpoints: str

    def sink(self, name: str) -> str:
        return f"{self.out}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


def raw_records(messages: DataFrame, folders: StreamFolders, *, exported: bool = True,
                **kw) -> list[StreamingQuery]:
    """One row per broker record with its byte length; nothing decoded or filtered.
    ``exported`` files may repeat records; a broker source delivers each offset once and
    needs no memory of what was written."""
    recs = (first_copies(messages) if exported else messages).withColumn("value_length", F.length("value"))
    write = lambda batch, batch_id: runner.write_batch(batch, folders.sink("records"), batch_id)
    return [runner.start_foreach_batch(recs, write, folders.checkpoint("records"), **kw)]


def archive_topics(hit_messages: DataFrame, track_messages: DataFrame, folders: StreamFolders,
                   params: Defaults = DEFAULTS, **kw) -> list[StreamingQuery]:
    """Every record of both topics once and unchanged, divided by topic and event hour, so that a
    job on an hour of the run reads that hour only."""
    queries = []
    for name, messages, size in (("hits", hit_messages, params.hit_size), ("tracks", track_messages, params.track_size)):
        rows = stamped(first_copies(messages), size)
        queries.append(runner.start_file_sink(rows, folders.sink(f"archive/{name}"), folders.checkpoint(f"archive/{name}"),
                                              partition_by=["event_hour"], **kw))
    return queries


def read_archive(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The records of both topics in the archive, with ``t_ns`` and ``event_hour``."""
    hits, tracks = (spark.read.parquet(folders.sink(f"archive/{name}")) for name in ("hits", "tracks"))
    return hits.unionByName(tracks)


def ingest_hits(messages: DataFrame, folders: StreamFolders, *, exported: bool = True,
                **kw) -> list[StreamingQuery]:
    """Decode hit records as they arrive; valid hits to ``hits``, bad records with their
    reason to ``quarantine``. Both sinks come from one pass over each micro-batch;
    ``exported`` is as in :func:`raw_records`."""
    decoded = ingest.decode_hits(first_copies(messages) if exported else messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.filter(F.col("reason").isNull()).select(
                "partition", "offset", "timestamp", *ingest.HIT_FIELDS, "t_ns",
                event_time("t_ns").alias("event_time"), F.lit(False).alias("is_signal"))
            runner.write_batch(good, folders.sink("hits"), batch_id)
            runner.write_batch(ingest.rejects(batch), folders.sink("quarantine"), batch_id)
        finally:
            batch.unpersist()

    return [runner.start_foreach_batch(decoded, write, folders.checkpoint("ingest"), **kw)]


def quarantine(hit_messages: DataFrame, track_messages: DataFrame, folders: StreamFolders,
               **kw) -> StreamingQuery:
    bad = (ingest.rejects(ingest.decode_hits(hit_messages))
           .unionByName(ingest.rejects(ingest.decode_tracks(track_messages))))
    return runner.start_file_sink(bad, folders.sink("quarantine"), folders.checkpoint("quarantine"),
                                  **kw)


def dedup_hits(hit_messages: DataFrame, folders: StreamFolders, params: Defaults = DEFAULTS,
               **kw) -> list[StreamingQuery]:
    # the hit key decides alone: remembering record ids as well would double the state
    out = P.stream_dedup(P.hit_stream(hit_messages, params, distinct_records=False))
    return [runner.start_file_sink(out, folders.sink("hits"), folders.checkpoint("dedup"), **kw)]


def interval_join(hit_messages: DataFrame, track_messages: DataFrame, folders: StreamFolders,
                  params: Defaults = DEFAULTS, **kw) -> list[StreamingQuery]:
    pairs = P.stream_pairs(ingest.valid_track_rows(track_messages), ingest.valid_hit_rows(hit_messages), params)
    return [runner.start_file_sink(pairs, folders.sink("pairs"), folders.checkpoint("pairs"), **kw)]


def hit_labels(hit_messages: DataFrame, track_messages: DataFrame, folders: StreamFolders,
               params: Defaults = DEFAULTS, **kw) -> list[StreamingQuery]:
    """Label each hit once; quarantine bad payloads in a second query."""
    labels = P.stream_labels(ingest.valid_hit_rows(hit_messages), ingest.valid_track_rows(track_messages), params)
    return [runner.start_file_sink(labels.select(*HIT_KEY, "t_ns", "is_signal"),
                                   folders.sink("labels"), folders.checkpoint("labels"), **kw),
            quarantine(hit_messages, track_messages, folders, **kw)]


def debounced_hits(hit_messages: DataFrame, track_messages: DataFrame, folders: StreamFolders,
                   params: Defaults = DEFAULTS, hold_ms: int = 1000, slot_ns: int = 100_000_000,
                   **kw) -> list[StreamingQuery]:
    """Each hit once its copies have stopped for ``hold_ms``, with its label. Timers need a
    query that keeps running, so the default trigger does. A slot of ``slot_ns`` of event time
    is handled by one task and should hold some hundreds of hits or more."""
    out = debounced(hit_messages, track_messages, params, hold_ms=hold_ms, slot_ns=slot_ns)
    kw.setdefault("trigger", {"processingTime": f"{hold_ms} milliseconds"})
    return [runner.start_file_sink(out, folders.sink("released"), folders.checkpoint("released"), **kw)]


def hits_per_track(hit_messages: DataFrame, track_messages: DataFrame, folders: StreamFolders,
                   params: Defaults = DEFAULTS, **kw) -> list[StreamingQuery]:
    groups = P.stream_pair_groups(ingest.valid_track_rows(track_messages), ingest.valid_hit_rows(hit_messages), params)
    return [runner.start_file_sink(groups, folders.sink("groups"), folders.checkpoint("groups"),
                                   **kw)]


def track_stats(hit_messages: DataFrame, track_messages: DataFrame, folders: StreamFolders,
                params: Defaults = DEFAULTS, **kw) -> list[StreamingQuery]:
    """Per-second statistics (pair-time windows kept) written to the ``stats`` table and,
    as report lines, to the ``report`` text sink; each micro-batch is computed once and
    written to both under its batch id."""
    stats = P.stream_stats(ingest.valid_track_rows(track_messages), ingest.valid_hit_rows(hit_messages), params)

    def write(parts: DataFrame, batch_id: int) -> None:
        batch = P.whole_stats(parts).withColumn("line", report_line("track_count", "avg_hits_per_track")).persist()
        try:
            runner.write_batch(batch, folders.sink("stats"), batch_id)
            runner.write_batch(batch.orderBy("window_start_ns").select(F.col("line").alias("value")),
                               folders.sink("report"), batch_id, fmt="text")
        finally:
            batch.unpersist()

    return [runner.start_foreach_batch(stats, write, folders.checkpoint("stats"), **kw)]


def live_hits(hit_messages: DataFrame, track_messages: DataFrame, folders: StreamFolders,
              params: Defaults = DEFAULTS, **kw) -> list[StreamingQuery]:
    frames = P.stream_live(ingest.valid_hit_rows(hit_messages), ingest.valid_track_rows(track_messages), params)
    return [runner.start_file_sink(frames, folders.sink("frames"), folders.checkpoint("frames"),
                                   **kw)]


def fan_out(hit_messages: DataFrame, track_messages: DataFrame, folders: StreamFolders,
            params: Defaults = DEFAULTS, **kw) -> list[StreamingQuery]:
    """One labelled stream to three sinks: the labels table, the JSON feed and display
    points. Each micro-batch is computed once (persisted) and written once per sink,
    into batch-id folders, so a replayed batch replaces rather than repeats its rows."""
    labels = P.stream_labels(ingest.valid_hit_rows(hit_messages), ingest.valid_track_rows(track_messages), params)
    labels = labels.select(*HIT_KEY, "is_signal")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            runner.write_batch(batch, folders.sink("labels"), batch_id)
            runner.write_batch(batch.select(feed_line().alias("value")), folders.sink("feed"),
                               batch_id, fmt="text")
            runner.write_batch(pixels.display_points(batch, params.grid, params.canvas),
                               folders.sink("display"), batch_id)
        finally:
            batch.unpersist()

    return [runner.start_foreach_batch(labels, write, folders.checkpoint("fan_out"), **kw)]


def feed_relay(feed_messages: DataFrame, folders: StreamFolders, **kw) -> list[StreamingQuery]:
    """Validate relayed messages as they arrive: normalised lines to ``relayed``, rejects
    with their reason to ``quarantine``."""
    checked = feed.check_messages(feed_messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ok = batch.filter(F.col("_check.reason").isNull()).select(
                "msg_id", "session", "received_at",
                feed_line(F.col("_check.ix"), F.col("_check.iy"), F.col("_check.time_sec"),
                          F.col("_check.time_nanosec"), F.col("_check.is_signal")).alias("value"))
            bad = batch.filter(F.col("_check.reason").isNotNull()).select(
                "msg_id", "session", "received_at", "message",
                F.col("_check.reason").alias("reason"))
            runner.write_batch(ok, folders.sink("relayed"), batch_id)
            runner.write_batch(bad, folders.sink("quarantine"), batch_id)
        finally:
            batch.unpersist()

    return [runner.start_foreach_batch(checked, write, folders.checkpoint("relay"), **kw)]


def late_drop_counts(queries: list[StreamingQuery]) -> list[tuple]:
    """(query name, batch id, operator, rows dropped behind the watermark) from the
    recorded progress of finished queries."""
    rows = []
    for q in queries:
        for p in q.recentProgress:
            for i, op in enumerate(p.stateOperators):
                rows.append((q.name or str(q.id), p.batchId, f"{i}:{op.operatorName}",
                             op.numRowsDroppedByWatermark))
    return rows
