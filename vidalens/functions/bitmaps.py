"""Helpers for encoding integer sets as bitmaps of 64-bit words."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright


def bitmap_block_index(value: Column) -> Column:
    """Return the index of the 64-bit block that contains ``value``."""
    return shiftright(value, 6)


def bitmap_bit_mask(value: Column) -> Column:
    """Return a single-bit mask for the offset of ``value`` within its block."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
