"""Exact decimal arithmetic and normalization of raw values for storage."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    isnan,
    lit,
    pmod,
    substring_index,
    try_divide,
    typeof,
    when,
)

from riverstage.domain import NO_DATA_THRESHOLD
from riverstage.functions.columns import ColumnOrName, as_column


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive integer without using floating-point arithmetic."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def exact_ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` as a decimal with scale 13, or null if the count is 0.

    Means use this instead of ``avg``, which keeps only four extra decimal places and can
    therefore push a value across a rounding boundary.
    """
    return try_divide(as_column(total).cast("decimal(28,3)"), count)


def count_distinct_small(value: Column) -> Column:
    """Aggregate the number of distinct non-null values, which must be in the range 0 to 63.

    Uses a single bigint bitmask, whereas ``count_distinct`` shuffles one row per distinct value.
    """
    bitmask = call_function("shiftleft", lit(1).cast("bigint"), value.cast("int"))
    return null_to_zero(bit_count(bit_or(bitmask)))


def has_data(value: ColumnOrName) -> Column:
    """Return whether a raw number or string is below the "no data" threshold.

    This also rejects NaN, which Spark orders above every number.
    """
    return as_column(value).try_cast("double") < NO_DATA_THRESHOLD


def no_data_to_null(value: ColumnOrName) -> Column:
    """Replace NaN and "no data" sentinel values with null."""
    return when(has_data(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    return when(~isnan(value), as_column(value))


def to_stored_decimal(value: ColumnOrName) -> Column:
    """Cast a raw number or string to three decimals, rounding half away from zero; null if invalid.

    A plain cast would trim whitespace, so padded strings are explicitly rejected, consistent
    with quality code parsing.
    """
    value = as_column(value)
    is_padded = (typeof(value) == "string") & value.cast("string").rlike(r"[\x00-\x20]")
    return when(~is_padded, no_data_to_null(value)).try_cast("decimal(18,3)")


def parse_quality_code(code: ColumnOrName) -> Column:
    """Parse a quality code such as ``"00"`` or ``"25.0"`` as an integer, or null if invalid."""
    code = as_column(code)
    is_integer = code.rlike(r"\A[+-]?\d+(?:\.0*)?\z")
    return when(is_integer, substring_index(code, ".", 1)).try_cast("smallint")
