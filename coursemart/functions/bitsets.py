"""Exact id sets stored as bitmaps of 64-bit words.

Each id maps to one bit of one word. Grouping by word index and OR-ing the bits deduplicates ids in
a plain hash aggregation, shuffles up to 64 times fewer rows than `distinct`, and produces partial
sets that can be merged for subtotals or rolling windows. Each word is a separate row, so even the
largest group is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemart.functions import ColumnOrName, as_column

WORD_SIZE = 64


def word_index(value: ColumnOrName) -> Column:
    """Return the index of the word containing `value`, for use as a grouping key."""
    return F.shiftright(value, 6)


def collect_bits(value: ColumnOrName) -> Column:
    """Aggregate the non-null values for one word index into a bitset, or null if there are none."""
    offset = as_column(value).bitwiseAND(WORD_SIZE - 1).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), offset))


def count_bits(bits: ColumnOrName) -> Column:
    """Count the set bits across a group. Each word index must occur only once per group."""
    return F.coalesce(F.sum(F.bit_count(bits)), F.lit(0))


def lowest_clear_bit(bits: ColumnOrName) -> Column:
    """Return the offset of the lowest unset bit, or 64 if all bits are set."""
    bits = as_column(bits)
    low = bits.bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned(bits, 32)
    return F.when(low != 0xFFFFFFFF, _count_trailing_ones(low)).otherwise(
        32 + _count_trailing_ones(high)
    )


def _count_trailing_ones(half_word: Column) -> Column:
    return F.bit_count(half_word.bitwiseXOR(half_word + 1)) - 1
