import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loadwright.functions import numbers
from tests.support import evaluate

MAX_INT64 = 2**63 - 1


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    valid = {
        "007": 7,
        "+5": 5,
        "-0": 0,
        str(MAX_INT64): MAX_INT64,
        str(-MAX_INT64 - 1): -MAX_INT64 - 1,
    }
    invalid = [
        str(MAX_INT64 + 1),
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e1",
        "١",
        "",
        "-",
        "1L",
        "1-1",
        None,
    ]
    actual = evaluate(
        spark, numbers.parse_integer(col("x")), "string", [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_decimal_rejects_exponents_and_whitespace(spark):
    valid = {"1": 1.0, "-2.50": -2.5, "+0.125": 0.125}
    invalid = [
        "1e3",
        "NaN",
        "Infinity",
        "$1",
        " 1",
        "1,5",
        "1.2.3",
        ".5",
        "5.",
        "1d",
        "",
    ]
    actual = evaluate(
        spark, numbers.parse_decimal(col("x")), "string", [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_whole_number_preserves_precision(spark):
    valid = {
        " 2 ": 2,
        "2.0": 2,
        "1e1": 10,
        "250e-1": 25,
        "-0.0": 0,
        "3.": 3,
        f"{MAX_INT64}.0": MAX_INT64,
    }
    invalid = [
        "2.5",
        "n/a",
        "1+",
        "",
        "1e19",
        "1e-30",
        "2.00000000000000000001",
        "1e999999999",
    ]
    valid |= {"0e999999999": 0, "1e000001": 10}
    invalid += ["1e-99999999"]
    actual = evaluate(
        spark, numbers.parse_whole_number(col("x")), "string", [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize("digits", [0, 2, 5])
@given(st.lists(st.floats(allow_nan=False), min_size=100, max_size=100))
def test_round_binary_matches_python_round(spark, digits, values):
    actual = evaluate(spark, numbers.round_binary(col("x"), digits), "double", values)
    assert actual == [round(value, digits) for value in values]


def test_to_millions_rounds_apparent_ties_by_binary_value(spark):
    amounts = [
        sign * float(amount)
        for amount in range(0, 50_000_000, 5000)
        for sign in (1, -1)
    ]
    amounts += [
        2.0**power * 1e6 + step * 125_000
        for power in range(30, 50)
        for step in range(8)
    ]
    actual = evaluate(spark, numbers.to_millions(col("x")), "double", amounts)
    assert actual == [round(amount / 1e6, 2) for amount in amounts]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert (
        evaluate(spark, numbers.finite_or_null(col("x")), "double", values)
        == [1.5] + [None] * 4
    )


def test_sum_integers_allows_intermediate_but_not_final_overflow(spark):
    arrays = [[], [1, 1, -3], [MAX_INT64, 1, -1], [MAX_INT64, 1], [1, None], None]
    actual = evaluate(spark, numbers.sum_integers(col("x")), "array<bigint>", arrays)
    assert actual == [0, -1, MAX_INT64, None, None, None]
