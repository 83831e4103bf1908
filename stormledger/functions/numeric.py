"""Ratios, exact rounding and numeric predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnan,
    lit,
    nanvl,
    signum,
    try_divide,
    when,
)

Operand = Column | str | int | float

_WIDE_INTEGER = "decimal(38, 0)"


def as_column(value: Operand) -> Column:
    """Convert the value to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def is_binary(value: Operand) -> Column:
    """Check whether the value is 0 or 1."""
    return as_column(value).isin(0, 1)


def is_finite(value: Operand) -> Column:
    """Check whether the value is neither NaN nor infinite."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def is_positive(value: Operand) -> Column:
    """Check whether the value is greater than zero. Excludes NaN, which Spark orders above every number."""
    return (as_column(value) > 0) & ~isnan(as_column(value))


def nan_to_null(value: Operand) -> Column:
    """Return the value as a double, replacing NaN with null."""
    return nanvl(as_column(value), lit(None).cast("double"))


def ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the quotient as a double, or null when the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: Operand, denominator: Operand) -> Column:
    """Return the quotient as a double, or 0 when the denominator is 0."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def integer_divide(numerator: Operand, denominator: Operand) -> Column:
    """Perform truncating integer division without converting to floating point."""
    return call_function("div", as_column(numerator), as_column(denominator))


def rounded_ratio(
    numerator: Operand, count: Operand, digits: int, ties_to_even: bool = False
) -> Column:
    """Divide an integer by a count and round to `digits` decimal places. Return null when the count is 0.

    Rounding uses integer arithmetic so that ties are detected exactly: in doubles, 23 / 80 * 100 is
    slightly less than 28.75. Ties round away from zero unless `ties_to_even` is set.
    """
    scale = 10**digits
    dividend = as_column(numerator).cast(_WIDE_INTEGER)
    divisor = when(as_column(count) > 0, as_column(count).cast(_WIDE_INTEGER))
    biased_dividend = F.abs(dividend) * (2 * scale) + divisor
    scaled_quotient = integer_divide(biased_dividend, divisor * 2)
    if ties_to_even:
        scaled_quotient = scaled_quotient - flag(
            biased_dividend % (divisor * 4) == divisor * 2
        )
    return scaled_quotient * signum(dividend).cast("long") / float(scale)


def percent(numerator: Operand, count: Operand, ties_to_even: bool = False) -> Column:
    """Return an integer as a percentage of a count, rounded to one decimal place."""
    return rounded_ratio(
        as_column(numerator).cast(_WIDE_INTEGER) * 100, count, 1, ties_to_even
    )
