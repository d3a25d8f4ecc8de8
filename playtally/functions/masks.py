"""Sets of days encoded as bigint bitmasks, where bit n is the n-th day after a start date.

Masks combine with bitwise OR, so Spark partially aggregates them before a shuffle, like a sum.
This shuffles one value per user instead of one row per day, and needs no separate `distinct`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.dates import in_date_range
from playtally.periods import DayRange

MASK_DAYS = 64


def bitmask_agg(position: Column) -> Column:
    """Aggregate a group's bit positions, modulo 64, into a bitmask."""
    return F.bit_or(F.call_function("shiftleft", F.expr("1L"), position))


def day_mask(day: Column, days: DayRange) -> Column:
    """Aggregate a group's dates within `days` into a bitmask, or 0 if there are none.

    Bit 0 is the first day of the range.
    """
    if len(days) > MASK_DAYS:
        raise ValueError(f"a mask holds {MASK_DAYS} days, not {len(days)}")
    position = F.when(in_date_range(day, days), F.datediff(day, F.lit(days.first)))
    return F.coalesce(bitmask_agg(position), F.lit(0))


def shift_mask(mask: Column, offset: Column) -> Column:
    """Shift `mask` left by `offset`, or right if negative. Bits shifted out are discarded."""
    return (
        F.when(F.abs(offset) >= MASK_DAYS, 0)
        .when(offset >= 0, F.call_function("shiftleft", mask, offset))
        .otherwise(F.call_function("shiftrightunsigned", mask, -offset))
    )


def lowest_set_bit(mask: Column) -> Column:
    """Return the index of the lowest set bit. `mask` must be nonzero."""
    # Subtracting 1 flips that bit and all lower bits. It overflows if only the sign bit is set.
    flipped_bits = mask.bitwiseXOR(F.try_subtract(mask, F.lit(1)))
    return F.coalesce(F.bit_count(flipped_bits), F.lit(MASK_DAYS)) - 1


def highest_set_bit(mask: Column) -> Column:
    """Return the index of the highest set bit, or 0 if no bit is set."""
    return F.length(F.bin(mask)) - 1
