"""Numeric parsing and formatting expressions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a plain decimal number. A cast alone would also accept "nan", "1.5f" and hexadecimal.
_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null. Both yield NaN when multiplied by zero, so one check covers them."""
    return F.when(~F.isnan(value * 0.0), value)


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def number_or_null(text: Column) -> Column:
    """Parse a string as a finite double, ignoring surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def count_or_zero(text: Column) -> Column:
    """Parse a numeric string as a bigint, truncating toward zero. Return 0 for invalid input or 64-bit overflow."""
    number = number_or_null(text)
    return F.when(
        (number >= -(2.0**63)) & (number < 2.0**63), number.try_cast("bigint")
    ).otherwise(0)


def clock_seconds(text: Column) -> Column:
    """Convert a ``minutes:seconds`` string such as ``1:29.876`` to seconds. Return null for any other format."""
    parts = F.split(text, ":")
    return F.when(
        F.size(parts) == 2,
        60 * number_or_null(F.get(parts, 0)) + number_or_null(F.get(parts, 1)),
    )


def whole_milliseconds(seconds: Column) -> Column:
    return F.round(seconds * 1000)


def seconds_text(milliseconds: Column) -> Column:
    """Format integer milliseconds as seconds with exactly three decimal places, avoiding floating-point error."""
    return (milliseconds.cast("decimal(10,0)") * F.lit(Decimal("0.001"))).cast("string")


def positive_or_null(col_name: str) -> Column:
    """Replace non-positive values with null. Timing feeds use 0 and -1 for missing values."""
    return F.when(F.col(col_name) > 0, F.col(col_name))
