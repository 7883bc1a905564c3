from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from loadwright.frames import create_small_dataframe
from loadwright.operators.calendar import (
    build_date_spine,
    fill_missing_days,
    with_fiscal_calendar,
)
from tests.support import assert_same_rows, get_physical_plan


def january(day):
    return date(2024, 1, day)


@pytest.fixture
def weeks(spark):
    return create_small_dataframe(
        spark,
        [
            (5, "2024-01-02T05:00:00Z", "2024-01-03T05:00:00Z", 2024, 2, 1, 1),
            (4, "2024-01-01", "2024-01-02", None, 1, 1, 1),
            (3, "2024-01-04", None, 2024, 3, 1, 1),
            (2, "2024-01-05", "2024-01-01", 2024, 4, 1, 1),
            (1, "2024-01-00", "2024-01-09", 2024, 5, 1, 1),
        ],
        "list_pos int, week_start string, week_end string, "
        "fiscal_year int, fiscal_week int, fiscal_quarter int, fiscal_period int",
    )


def test_assigns_first_valid_fiscal_week_using_equi_join(spark, weeks):
    calendar_df = with_fiscal_calendar(
        build_date_spine(spark, january(1), january(4)), weeks
    )
    assert_same_rows(
        calendar_df.select("business_date", "fiscal_year", "fiscal_week"),
        [
            (january(1), None, 1),
            (january(2), None, 1),
            (january(3), 2024, 2),
            (january(4), None, None),
        ],
    )
    assert "NestedLoop" not in get_physical_plan(calendar_df)


def test_strict_mode_raises_on_date_without_fiscal_week(spark, weeks):
    def count_days_strict(end_date):
        return with_fiscal_calendar(
            build_date_spine(spark, january(1), end_date), weeks, strict=True
        ).count()

    assert count_days_strict(january(3)) == 3
    with pytest.raises(SparkRuntimeException, match="no fiscal week covers 2024-01-04"):
        count_days_strict(january(4))


def test_date_spine_is_empty_for_reversed_range(spark):
    assert build_date_spine(spark, january(2), january(1)).count() == 0


def test_fills_missing_days_per_key(spark):
    rows = [
        ("a", january(1), 5, "x"),
        ("a", january(3), None, "y"),
        ("b", january(9), 1, "z"),
    ]
    daily_df = create_small_dataframe(
        spark, rows, "k string, day date, n int, note string"
    )
    filled_df = fill_missing_days(daily_df, ["k"], "day", {"n": 0})
    assert_same_rows(filled_df, [*rows, ("a", january(2), 0, None)])
