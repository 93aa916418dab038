"""Big-endian decoding of fixed-layout binary payloads with built-in column functions.

Spark has no cast from BINARY to numbers, so each field is cut out with ``substring``,
rendered as hex and converted with ``conv``. Everything stays inside whole-stage codegen;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coinflux.functions.common import as_col


def _hex(value, offset: int, width: int) -> Column:
    # substring on BINARY is 1-based and counts bytes.
    return F.hex(F.substring(as_col(value), offset + 1, width))


def be_uint32(value, offset: int) -> Column:
    """Unsigned 32-bit big-endian integer at byte ``offset``, as BIGINT."""
    return F.conv(_hex(value, offset, 4), 16, 10).cast("long")


def int32_from_bits(bits) -> Column:
    """The signed 32-bit integer whose two's-complement bits are the unsigned BIGINT
    ``bits``: shifting left then arithmetically right by 32 extends the sign."""
    return F.shiftright(F.shiftleft(as_col(bits), 32), 32).cast("int")


def be_int32(value, offset: int) -> Column:
    """Signed 32-bit big-endian integer at byte ``offset``."""
    return int32_from_bits(be_uint32(value, offset))


def be_int64(value, offset: int) -> Column:
    """Signed 64-bit big-endian integer at byte ``offset``.

    ``conv`` reads the hex digits as an unsigned 64-bit number and a negative target base
    prints it as signed.
    """
    return F.conv(_hex(value, offset, 8), 16, -10).cast("long")


def be_float32(value, offset: int) -> Column:
    """IEEE-754 single-precision float at byte ``offset``, bit-exact; see
    :func:`float32_from_bits`."""
    return float32_from_bits(be_uint32(value, offset))


def float32_from_bits(bits) -> Column:
    """The float32 whose IEEE-754 bits are the unsigned BIGINT ``bits``.

    The bits are split into sign, exponent and mantissa and the value is rebuilt in
    double, where every float32 is exact, then narrowed. Signed zeros, subnormals,
    infinities and NaN come out as in the payload. ``bits`` is referenced several times,
    so pass a column (projected once), not the expression that extracts it.
    """
    bits = as_col(bits)
    sign = F.shiftright(bits, 31)
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mantissa = bits.bitwiseAND(0x7FFFFF)
    magnitude = (
        F.when(exponent == 255,
               F.when(mantissa == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exponent == 0, mantissa.cast("double") * F.lit(2.0 ** -149))
        .otherwise((mantissa + F.lit(1 << 23)).cast("double")
                   * F.pow(F.lit(2.0), (exponent - 150).cast("double")))
    )
    return F.when(sign == 1, -magnitude).otherwise(magnitude).cast("float")


def byte_length(value) -> Column:
    """Number of bytes of a BINARY column, null for null."""
    return F.length(as_col(value))
