"""Parameters of the coincidence job and the Spark settings it expects.

Event-time durations are nanoseconds: a hit or track carries epoch seconds and a nanosecond
field, and every window, tolerance and bound below is applied to the exact 64-bit
nanosecond time ``t_ns``.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Defaults:
    # Coincidence tolerance: a hit pairs with a track when lower <= hit - track <= upper.
    lower_ns: int = -70_000
    upper_ns: int = 70_000
    # Per-track window (1 ms) and statistics window (1 s) of event time.
    group_window_ns: int = 1_000_000
    stats_window_ns: int = 1_000_000_000
    # Out-of-order bound of both inputs.
    disorder: str = "1 second"
    disorder_ns: int = 1_000_000_000
    # Live view: frames every 100 ms showing the last 500 ms.
    live_ttl_ns: int = 500_000_000
    live_step_ns: int = 100_000_000
    # Event time that a stream's task works out at once; denser streams want less.
    slot_ns: int = 1_000_000_000
    # Detector plane and canvas sizes of the displays.
    grid: int = 240
    canvas: int = 800
    # Payload sizes in bytes.
    hit_size: int = 24
    track_size: int = 40


DEFAULTS = Defaults()

# Settings the jobs are written for. Adaptive execution re-plans joins from runtime sizes
# (a side is only broadcast when it has been measured small), splits skewed shuffle
# partitions even when that costs an extra exchange, and coalesces small partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # checkpoints written to cut lineage are removed once nothing references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a running session
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job outputs without an explicit path live under
    it. On a cluster the setting must name storage every executor can reach, and its
    absence is an error. A local-mode session (one machine, as in tests) without the
    setting gets a fresh scratch folder of its own, recorded on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="coinflux-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
