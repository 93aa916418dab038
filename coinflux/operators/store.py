"""The labelled-hit store: compaction, merging fresh labels, and auditing stored labels.

The store may hold a hit key several times (written by more than one run), sometimes
with both labels. Signal always wins: a key is signal when any of its rows is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinflux.schemas import HIT_KEY


def compact(store: DataFrame) -> DataFrame:
    """One row per hit key: signal if any row is, number of writes, latest write time."""
    return store.groupBy(*HIT_KEY).agg(
        F.bool_or("is_signal").alias("is_signal"), F.count(F.lit(1)).alias("writes"),
        F.max("written_at").alias("last_written_at"))


def merge_labels(store: DataFrame, labels: DataFrame) -> DataFrame:
    """Upsert ``labels`` (one row per key) into ``store``: one row per key of either side,
    signal winning, ``in_new`` marking keys with a new label. ``written_at`` moves on only
    for new keys and changed labels, so merging the same labels again changes nothing."""
    old = store.groupBy(*HIT_KEY).agg(F.bool_or("is_signal").alias("_old"),
                                      F.max("written_at").alias("_at"))
    new = labels.select(*HIT_KEY, F.col("is_signal").alias("_new"))
    merged = old.join(new, HIT_KEY, "full_outer")
    return merged.select(*HIT_KEY,
                         (F.coalesce("_old", F.lit(False)) | F.coalesce("_new", F.lit(False)))
                         .alias("is_signal"),
                         F.col("_new").isNotNull().alias("in_new"),
                         F.when(F.col("_old").isNull() | (~F.col("_old") & F.col("_new")),
                                F.current_timestamp()).otherwise(F.col("_at")).alias("written_at"))


def label_changes(store: DataFrame, labels: DataFrame) -> DataFrame:
    """Keys present in both whose stored label (signal if any row is) differs from the
    label computed now."""
    old = store.groupBy(*HIT_KEY).agg(F.bool_or("is_signal").alias("stored"))
    new = labels.select(*HIT_KEY, F.col("is_signal").alias("computed"))
    return old.join(new, HIT_KEY).filter(F.col("stored") != F.col("computed"))
