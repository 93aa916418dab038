"""Exact nanosecond event-time arithmetic on 64-bit integers.

Spark timestamps hold microseconds, so matching and windowing use the long ``t_ns``.
Never divide ``t_ns`` with ``/``: that goes through double and lands values near a window
edge in the wrong window. ``div`` is exact but rounds toward zero, so flooring corrects
for negative remainders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinflux.functions.common import as_col

NS_PER_SEC = 1_000_000_000
NS_PER_MINUTE = 60 * NS_PER_SEC
NS_PER_US = 1_000
US_PER_MINUTE = 60_000_000


def floor_div(c, n: int) -> Column:
    """floor(c / n) for a BIGINT column and a positive constant, exact and overflow-free."""
    c = as_col(c)
    n_lit = F.lit(int(n))
    return F.call_function("div", c, n_lit) - F.when((c % n_lit) < 0, 1).otherwise(0)


def floor_to(c, width: int) -> Column:
    """Start of the epoch-aligned window of ``width`` holding ``c``: c - pmod(c, width)."""
    c = as_col(c)
    return c - F.pmod(c, F.lit(int(width)))


def nanos(time_sec, time_nanosec) -> Column:
    """time_sec * 10^9 + time_nanosec, or null when the result does not fit a BIGINT.

    The plain sum settles all times but those at the ends of the range, where the product
    alone overflows; these are summed as decimals. Each input is named only twice, since Spark
    copies the payload decoding into every use.
    """
    sec, rest = as_col(time_sec), as_col(time_nanosec)
    plain = F.try_add(F.try_multiply(sec, F.lit(NS_PER_SEC)), rest)
    wide = sec.cast("decimal(19,0)") * F.lit(Decimal(NS_PER_SEC)) + rest.cast("decimal(19,0)")
    return F.coalesce(plain, wide.try_cast("long"))


def gap_ns(later, earlier) -> Column:
    """later - earlier for later >= earlier; the largest BIGINT where it does not fit."""
    later, earlier = as_col(later), as_col(earlier)
    return F.when(later.isNotNull() & earlier.isNotNull(),
                  F.coalesce(F.try_subtract(later, earlier), F.lit(2 ** 63 - 1)))


def event_time(t_ns) -> Column:
    """The TIMESTAMP floor(t_ns / 1000) microseconds after the epoch."""
    return F.timestamp_micros(floor_div(t_ns, NS_PER_US))


def minute_of(ts) -> Column:
    """A TIMESTAMP truncated to its UTC minute, independent of the session time zone."""
    micros = F.unix_micros(as_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(US_PER_MINUTE)))
