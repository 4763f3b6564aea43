"""Four-byte big-endian integer encoding of message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_to_bytes(c: Column | str) -> Column:
    """A 32-bit integer as 4 big-endian two's-complement bytes (3 gives 00 00 00 03)."""
    hex16 = F.lpad(F.hex(_as_col(c).cast("bigint")), 16, "0")
    return F.unhex(F.substring(hex16, 9, 8))


def bytes_to_int32(c: Column | str) -> Column:
    """The integer held in exactly 4 big-endian two's-complement bytes; null for any
    other length or a null value."""
    b = _as_col(c)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.length(b) == 4, signed.cast("int"))
