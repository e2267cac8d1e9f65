"""Exact arithmetic, bitmap helpers and numeric validity checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    rint,
    shiftright,
    zeroifnull,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or its name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite numbers greater than zero."""
    return (as_column(value) > 0) & (as_column(value) < float("inf"))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform floor division without converting to double."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def bitmap_word_index(number: ColumnOrName) -> Column:
    """Return the index of the 64-bit word that holds the number in a sequence-number bitmap.

    A bitwise OR of ``bit_mask`` per word represents a set of numbers exactly. Duplicates are
    removed in the map-side combine, and 64 consecutive numbers can share one row.
    """
    return shiftright(number, 6)


def bit_mask(number: ColumnOrName) -> Column:
    """Return the single-bit mask for the number within its bitmap word."""
    position = as_column(number).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def count_bits_below(bits: ColumnOrName, number: ColumnOrName) -> Column:
    """Count the set bits below the number's position in its bitmap word ``bits``."""
    position = as_column(number).bitwiseAND(63).cast("int")
    upper_bits = call_function("shiftrightunsigned", as_column(bits), position)
    return bit_count(bits) - bit_count(upper_bits)


def count_distinct_in_word(number: ColumnOrName) -> Column:
    """Count distinct numbers in an aggregation over rows with the same ``bitmap_word_index``."""
    return zeroifnull(bit_count(bit_or(bit_mask(number))))


def split_by_magnitude(value: ColumnOrName) -> list[Column]:
    """Split a double into four parts of decreasing scale that sum to it exactly.

    All but the last are multiples of a power of two, so their sums are exact too. Summing the parts
    separately preserves the precision of small values when a large value is added and subtracted.
    """
    remainder, parts = as_column(value), []
    for scale in (2.0**60, 2.0**24, 2.0**-12):
        part = rint(remainder / scale) * scale
        parts.append(part)
        remainder = remainder - part
    return [*parts, remainder]
