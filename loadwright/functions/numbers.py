"""Numeric expressions: strict and lenient parsing, exact rounding and array sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    isnan,
    lit,
    regexp_replace,
    rint,
    signum,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
# Casting a number with an exponent this large would expand the power of ten and stall the task.
_LARGE_EXPONENT_PATTERN = r"[eE][+-]?0*+[0-9]{5}"

_EXACT_INTEGER_LIMIT = 2.0**53
# Multiplying by 2**27 + 1 splits a double into two 26-bit halves (Dekker, 1971).
_VELTKAMP_FACTOR = 2.0**27 + 1


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null for other input or on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a plain decimal. Return null for exponents, NaN, currency symbols or whitespace."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def parse_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer leniently: `2.0` is 2 and `1e1` is 10. Non-integers become null."""
    significant_digits = _significant_digits(text)
    nearest = (
        when(~text.rlike(_NUMBER_PATTERN), None)
        .when(significant_digits == "", 0)
        .when(~text.rlike(_LARGE_EXPONENT_PATTERN), text.try_cast("decimal(20,0)"))
        .try_cast(data_type)
    )
    # The cast rounds to the nearest integer, so the significant digits match only if it is exact.
    is_exact = significant_digits == _significant_digits(nearest.cast("string"))
    return coalesce(parse_integer(text, data_type), when(is_exact, nearest))


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, r"(?s)[eE].*|[^0-9]", ""), lit("0"))


def is_finite(number: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(number), number)


def not_nan(number: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(number), number)


def round_binary(number: Column, digits: int = 2) -> Column:
    """Round a double half to even based on its exact binary value, like Python's `round`.

    Spark's built-in functions use the shortest decimal representation, so they round 2.675 to 2.68
    although the stored value is below the midpoint. This function uses the floating-point error
    from scaling to resolve apparent ties.
    """
    if not 0 <= digits <= 11:
        raise ValueError("digits must be from 0 to 11")
    scale = 10.0**digits
    scaled = number * scale
    split_product = number * _VELTKAMP_FACTOR
    high = split_product - (split_product - number)
    error = (high * scale - scaled) + (number - high) * scale
    nearest = rint(scaled)
    is_false_tie = (F.abs(scaled - nearest) == 0.5) & (error != 0)
    rounded = when(is_false_tie, scaled + signum(error) / 2).otherwise(nearest)
    return when(F.abs(scaled) < _EXACT_INTEGER_LIMIT, rounded / scale).otherwise(number)


def to_millions(amount: Column) -> Column:
    """Convert an amount to millions, rounded to two decimal places."""
    return round_binary(amount / 1_000_000.0, 2)


def sum_integers(values: Column) -> Column:
    """Sum an array of integers exactly, regardless of element order.

    Return 0 for an empty array, and null if any element is null or the sum overflows 64 bits.
    """
    zero = lit(0).cast("decimal(38,0)")
    return aggregate(values, zero, lambda total, value: total + value).try_cast(
        "bigint"
    )
