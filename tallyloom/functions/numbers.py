"""Strict numeric parsing. Spark's built-in casts also accept `7d`, `NaN` and tabs."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    floor,
    format_string,
    lit,
    raise_error,
    signum,
    trim,
    when,
)

# For strings limited to these characters, Spark's casts accept exactly the valid numbers.
INTEGER_PATTERN = r"\A[0123456789+ -]++\z"
NUMBER_PATTERN = r"\A[0123456789.eE+ -]++\z"


def is_finite(value: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))


def is_blank(field: Column) -> Column:
    """Check whether a field is null, empty or all spaces."""
    return field.isNull() | (trim(field) == "")


def parse_integer(field: Column) -> Column:
    """Parse optionally signed, space-padded ASCII digits as a 64-bit integer, or return null."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse a decimal with an optional sign, fraction and exponent as a double.

    Values that overflow become infinite, and invalid input returns null.
    """
    return when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))


def parse_number(field: Column) -> Column:
    """Parse a finite decimal as a double, or return null."""
    return finite_or_null(parse_decimal(field))


def require_number(field: Column) -> Column:
    """Like `parse_number`, but fail the job on text that is neither blank nor a number."""
    parse_error = raise_error(concat(lit("not a number: "), field))
    return when(~is_blank(field), coalesce(parse_number(field), parse_error))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative value by `divisor` using exact integer division."""
    return call_function("div", dividend, lit(divisor))


def three_decimals(value: Column) -> Column:
    """Format a number to three decimal places, rounding half to even only on exact ties.

    Spark rounds a double's shortest decimal representation, in which 0.0005 looks like a tie
    although its binary value is slightly larger. The value is therefore split into two parts that
    can each be multiplied by 1000 exactly, and the products' sum is compared with the midpoint.
    """
    magnitude = F.abs(value)
    high_part = magnitude.cast("float").cast("double")
    floored = floor(magnitude * 1000)
    midpoint_diff = (high_part * 1000 - (floored + 0.5)) + (
        magnitude - high_part
    ) * 1000
    round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (floored % 2 == 1))
    return format_string(
        "%.3f", signum(value) * (floored + round_up.cast("int")) / 1000
    )
