"""Date spines, gap filling and fiscal calendar lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    min_by,
    raise_error,
    substring,
    when,
)

from loadwright.frames import column
from loadwright.functions.temporal import date_range, parse_date

FISCAL_COLUMNS = ("fiscal_year", "fiscal_week", "fiscal_quarter", "fiscal_period")


def build_date_spine(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    date_column: str = "business_date",
) -> DataFrame:
    """Return one row per day from `start` to `end` inclusive. A reversed range yields no rows."""
    days = spark.range(max((end - start).days + 1, 0))
    return days.select(date_add(lit(start), col("id").cast("int")).alias(date_column))


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Add a row for each missing day between each key's first and last date.

    `daily_df` has one row per key and day, so the date range bounds each window partition's size.
    In the added rows, the other columns take their value from `defaults`, or null.
    """
    row_date = column(date_column)
    next_date = lead(row_date).over(
        Window.partitionBy(*map(column, keys)).orderBy(row_date)
    )
    spans = daily_df.withColumn("_until", coalesce(date_sub(next_date, 1), row_date))
    days = spans.withColumn("_day", explode(date_range(row_date, col("_until"))))
    measures = [
        when(col("_day") == row_date, column(name))
        .otherwise(defaults.get(name))
        .alias(name)
        for name in daily_df.columns
        if name not in (*keys, date_column)
    ]
    return days.select(*map(column, keys), col("_day").alias(date_column), *measures)


def explode_fiscal_weeks(weeks: DataFrame) -> DataFrame:
    """Explode fiscal weeks into one row per covered `calendar_day`.

    A week's bounds are parsed from the first ten characters of `week_start` and `week_end`. Where
    weeks overlap, the one with the lowest `list_pos` takes precedence.
    """
    start, end = (
        parse_date(substring(name, 1, 10)) for name in ("week_start", "week_end")
    )
    days = weeks.withColumn("calendar_day", explode(date_range(start, end)))
    aggregations = [min_by(name, "list_pos").alias(name) for name in FISCAL_COLUMNS]
    return days.groupBy("calendar_day").agg(*aggregations)


def with_fiscal_calendar(
    df: DataFrame,
    weeks: DataFrame,
    date_column: str = "business_date",
    *,
    strict: bool = False,
) -> DataFrame:
    """Add the fiscal year, week, quarter and period of each row's date, using an equi-join.

    Dates outside every fiscal week get nulls, or fail the job if `strict` is set.
    """
    joined = df.join(
        explode_fiscal_weeks(weeks), column(date_column) == col("calendar_day"), "left"
    )
    if strict:
        error = raise_error(
            concat_ws(" ", lit("no fiscal week covers"), column(date_column))
        )
        joined = joined.filter(when(col("calendar_day").isNull(), error).isNull())
    return joined.drop("calendar_day")
