"""coinflux: time-coincidence analytics for pixel-detector hits and particle tracks on Spark.

Binary hit and track records come off a message broker (or a Parquet export of one). The
library decodes them, pairs every track with the hits that lie within a nanosecond-exact
time tolerance, labels each hit as signal or noise, groups hits per track and reports
per-second statistics, live hit maps and a JSON feed. Every operator is a function from
DataFrames to a DataFrame, so the same code runs as a batch job over a replay and, where
noted, as a Structured Streaming query.
"""

from coinflux.config import DEFAULTS, Defaults

__all__ = ["DEFAULTS", "Defaults"]
