"""Numeric parsing, division and rounding expressions that tolerate invalid input."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

_LARGEST_EXACT_INTEGER = 2.0**53


def finite_or_zero(number: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)


def parse_number(cell: Column) -> Column:
    """Parse a string as a double, returning 0 unless it is a finite decimal number.

    A cast alone is too permissive: it parses ``12d`` as 12.
    """
    number = finite_or_zero(cell.try_cast("double"))
    return F.when(cell.rlike(_DECIMAL_NUMBER), number).otherwise(0.0)


def truncate(number: Column) -> Column:
    """Truncate a number of any magnitude toward zero."""
    return number - number % 1


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding down, with full 64-bit precision."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def share_within(group_column: str, value: Column) -> Column:
    """Return ``value`` as a fraction of its group total. Only suitable for groups of a few rows."""
    return ratio(value, F.sum(value).over(Window.partitionBy(group_column)))


def round_score(value: Column, decimals: int) -> Column:
    """Round the exact binary value of a double, ties to even, as Python's ``round`` does.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, so they round
    2.675 (stored as 2.67499...) to 2.68. This computes the scaling error exactly (Dekker, 1971)
    and uses its sign to resolve apparent ties in the scaled value.

    ``value`` is referenced several times, so pass a column rather than a large expression.
    """
    scale = 10.0**decimals
    scaled = value * scale
    # The high and low parts each have few enough significant bits to be scaled exactly.
    high_part = value.cast("float").cast("double")
    error = (high_part * scale - scaled) + (value - high_part) * scale
    tie_correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) * 0.5
    ).otherwise(0.0)
    rounded = F.rint(scaled + tie_correction) / scale + 0.0
    return F.when(F.abs(scaled) < _LARGEST_EXACT_INTEGER, rounded).otherwise(value)
