"""Sales tax, means, High/Low classification and word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, greatest, least, when

from loadwright.frames import column
from loadwright.functions.text import words

# Multiplier that adds 13% sales tax to a pre-tax amount.
TAX_RATE = 1.13


def add_tax(
    rows: DataFrame, cost: str, output: str = "total", rate: float = TAX_RATE
) -> DataFrame:
    """Add an `output` column equal to `cost` multiplied by `rate`, without rounding."""
    return rows.withColumn(output, column(cost) * rate)


def compute_mean_costs(
    rows: DataFrame, keys: Sequence[str], cost: str = "cost", rate: float = TAX_RATE
) -> DataFrame:
    """Compute the non-null cost count `n`, `cost_mean` and tax-inclusive `total_mean` per key."""
    amount = column(cost)
    return rows.groupBy(*map(column, keys)).agg(
        count(amount).alias("n"),
        avg(amount).alias("cost_mean"),
        avg(amount * rate).alias("total_mean"),
    )


def bounded_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean, clamped between the minimum and maximum.

    Floating-point error can otherwise make identical values all compare greater than their mean.
    """
    return least(greatest(avg(value), F.min(value)), F.max(value))


def label_high_low(value: Column, mean: Column | float) -> Column:
    """Label a value `High` if it is strictly above the mean, otherwise `Low`."""
    return when(value > mean, "High").otherwise("Low")


def classify_by_mean(
    rows: DataFrame, value_col: str, label_col: str = "ltv"
) -> DataFrame:
    """Label each row `High` or `Low` against the global mean, without shuffling the input rows."""
    mean = rows.agg(bounded_mean(column(value_col))).scalar()
    return rows.withColumn(label_col, label_high_low(column(value_col), mean))


def count_words(rows: DataFrame, text_col: str) -> DataFrame:
    """Count case-sensitive occurrences of each `word` in a text column."""
    return (
        rows.select(explode(words(column(text_col))).alias("word"))
        .groupBy("word")
        .count()
    )
