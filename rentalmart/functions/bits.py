"""Helpers for bitsets stored in a single `bigint`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(bit_index: Column) -> Column:
    """Return a mask with only bit `bit_index` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )


def shift_bits_right(bits: Column, shift: Column) -> Column:
    """Apply an unsigned right shift of `shift` modulo 64 to `bits`."""
    return F.call_function("shiftrightunsigned", bits, shift.bitwiseAND(63).cast("int"))
