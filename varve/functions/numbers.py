"""Exact parsing and rounding of numbers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from varve.functions.text import is_full_match

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
WIDE_INTEGER_TYPE = "decimal(38,0)"

INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_cents(text: Column) -> Column:
    """Check whether the text is an integer amount of cents, optionally padded with spaces."""
    return is_full_match(text, f" *+{INTEGER_PATTERN} *+")


def from_cents(text: Column) -> Column:
    """Convert integer cents of up to 18 digits to an exact decimal amount."""
    return (text.try_cast("bigint") * F.lit(Decimal("0.01"))).cast(MONEY_TYPE)


def parse_decimal_comma(text: Column) -> Column:
    """Parse a decimal-comma number such as `640,5` as a double. Return null if the text is not a plain number."""
    normalized = F.translate(text, ",", ".")
    return F.when(
        is_full_match(normalized, f" *+{NUMBER_PATTERN} *+"),
        normalized.try_cast("double"),
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is 0.

    Integer division keeps the result exact. A floating-point quotient would round values such as 1.005 incorrectly.
    """
    dividend = numerator.cast(WIDE_INTEGER_TYPE)
    divisor = F.when(denominator != 0, denominator.cast(WIDE_INTEGER_TYPE))
    scale_factor = 10**places
    scaled_quotient = F.call_function(
        "div", F.abs(dividend) * (2 * scale_factor) + F.abs(divisor), F.abs(divisor) * 2
    )
    return (
        F.when((dividend < 0) != (divisor < 0), -scaled_quotient).otherwise(
            scaled_quotient
        )
        / scale_factor
    )


def percentage(part: Column, total: Column, places: int = 2) -> Column:
    """Return `part` as a rounded percentage of `total`, or null if `total` is 0."""
    return rounded_ratio(part.cast(WIDE_INTEGER_TYPE) * 100, total, places)


def rounded_mean(column: Column | str) -> Column:
    """Return an aggregate expression for the mean of non-null integers, rounded to two decimal places."""
    return rounded_ratio(F.sum(column), F.count(column))
