"""Quantities, ratios and exactly rounded percentages.

Percentages use integer arithmetic. In floating point, 23 out of 160 would round to 14.37,
although it is exactly 14.375 and must be published as 14.38.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

# An optional sign, 1 to 18 digits and an optional fraction; surrounding whitespace is allowed.
_NUMBER_PATTERN = r"\A\s*[+-]?\d{1,18}(?:\.\d+)?\s*\z"


def is_number(text: Column) -> Column:
    """Return true if ``text`` is a plain decimal number; null for null input."""
    return text.rlike(_NUMBER_PATTERN)


def whole_quantity(text: Column) -> Column:
    """Parse a quantity as an integer, rounding half away from zero; null if not a plain number."""
    return when(is_number(text), text.try_cast("decimal(19,0)"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator`` in floating point; null if ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def integer_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def rounded_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive ``divisor`` and round to an integer, half away from zero."""
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return integer_quotient(2 * dividend + rounding_offset, 2 * divisor)


def basis_points(numerator: Column, denominator: Column) -> Column:
    """Return the ratio in integer basis points; null unless ``denominator`` is positive."""
    return when(denominator > 0, rounded_quotient(10_000 * numerator, denominator))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage to two decimal places; null unless ``denominator`` is positive."""
    return basis_points(numerator, denominator) / 100


def growth_percent(current: Column, previous: Column) -> Column:
    """Return percent growth to two decimal places. A zero baseline gives 100, even for 0 to 0."""
    return coalesce(percent(current - previous, previous), lit(100.0))


def whole_growth_percent(current: Column, previous: Column) -> Column:
    """Round `growth_percent` to an integer. This rounds twice: 12.495 becomes 12.50, then 13."""
    rounded_percent = rounded_quotient(basis_points(current - previous, previous), 100)
    return coalesce(rounded_percent, lit(100)).cast("int")
