"""Byte-level column expressions for topic keys and values.

All of these are built-in Spark expressions, so they stay in the JVM and in
whole-stage code generation. Bytes are addressed 1-based, as in ``substring``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_U32 = 4294967296  # 2**32
_I32_MAX = 2147483647


def lit_binary(hex_text: str) -> Column:
    """A binary literal written as hex digits."""
    return F.unhex(F.lit(hex_text))


def byte_at(data: Column, pos: Column | int) -> Column:
    """Unsigned value (0..255) of the byte at 1-based ``pos``; null past the end."""
    pos = pos if isinstance(pos, Column) else F.lit(pos)
    return F.conv(F.hex(data.substr(pos, F.lit(1))), 16, 10).cast("int")


def bytes_to_int_be(data: Column) -> Column:
    """A 4-byte big-endian two's-complement int; null unless exactly 4 bytes."""
    unsigned = F.conv(F.hex(data), 16, 10).cast("bigint")
    signed = F.when(unsigned > _I32_MAX, unsigned - _U32).otherwise(unsigned)
    return F.when(F.octet_length(data) == 4, signed.cast("int"))


def int_to_bytes_be(value: Column) -> Column:
    """An int as 4 bytes big-endian two's complement (inverse of bytes_to_int_be)."""
    unsigned = value.cast("bigint").bitwiseAND(F.lit(_U32 - 1))
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def uint_be(data: Column, pos: int, length: int) -> Column:
    """``length`` bytes from ``pos`` read as a big-endian unsigned number."""
    return F.conv(F.hex(F.substring(data, pos, length)), 16, 10).cast("bigint")


def utf8_text(data: Column) -> Column:
    """Bytes read as UTF-8 text."""
    return data.cast("string")


def utf8_bytes(text: Column) -> Column:
    """Text written as UTF-8 bytes."""
    return F.encode(text, "UTF-8")
