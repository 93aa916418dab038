"""Text renderings: report lines, feed lines and exact decimal printing of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinflux.functions.common import as_col

# Largest scale tried when looking for the shortest decimal that reads back to a double;
# 17 significant digits always suffice for a double in [1e-3, 1e21).
_MAX_SCALE = 17


def shortest_decimal(d) -> Column:
    """Print a DOUBLE as the shortest plain decimal that reads back to the same value.

    At least one digit follows the point and no exponent is used (1.8, 2.0,
    6.333333333333333). The smallest scale whose DECIMAL rounding casts back to the same
    double wins; values outside the DECIMAL range, NaN and infinities fall back to the
    default cast.
    """
    d = as_col(d)
    candidates = []
    for scale in range(1, _MAX_SCALE + 1):
        dec = d.try_cast(f"decimal(38,{scale})")
        candidates.append(F.when(dec.cast("double") == d, dec.cast("string")))
    return F.coalesce(*candidates, d.cast("string"))


def report_line(track_count, avg_hits_per_track) -> Column:
    """'Tracks: <n> | Avg hits per track: <mean>' for one statistics row."""
    return F.concat(F.lit("Tracks: "), as_col(track_count).cast("string"),
                    F.lit(" | Avg hits per track: "), shortest_decimal(avg_hits_per_track))


def feed_line(ix="ix", iy="iy", time_sec="time_sec", time_nanosec="time_nanosec",
              is_signal="is_signal") -> Column:
    """One compact JSON object per hit with the feed's camelCase keys, in fixed order."""
    return F.to_json(F.struct(
        as_col(ix).cast("int").alias("ix"),
        as_col(iy).cast("int").alias("iy"),
        as_col(time_sec).cast("long").alias("timeSec"),
        as_col(time_nanosec).cast("long").alias("timeNanosec"),
        as_col(is_signal).cast("boolean").alias("isSignal"),
    ))
