"""Estimate population size from observed serial numbers (the German tank problem)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    get,
    lit,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
)

from loadwright.frames import column


def estimate_max_serial(sample_max: Column, sample_size: Column) -> Column:
    """Return the sample maximum plus the mean gap (Goodman, 1952), or null for an empty sample."""
    return sample_max + try_divide(sample_max.cast("double") - sample_size, sample_size)


def estimate_population(
    df: DataFrame, keys: Sequence[str], serial_col: str
) -> DataFrame:
    """Return `max_serial`, the sample size `n` (including duplicates) and `estimate` per key."""
    serial = column(serial_col)
    stats_df = (
        df.filter(serial.isNotNull())
        .groupBy(*map(column, keys))
        .agg(F.max(serial).alias("max_serial"), F.count("*").alias("n"))
    )
    return stats_df.withColumn(
        "estimate", estimate_max_serial(col("max_serial"), col("n"))
    )


def summarize_pooled_estimates(
    df: DataFrame,
    keys: Sequence[str],
    sample_col: str,
    serial_col: str,
    sample_labels: Sequence[Any],
    *,
    max_samples: int = 8,
) -> DataFrame:
    """Compute an estimate for every combination of samples and summarize the estimates per key.

    Returns `pools`, `estimate_mean` and `estimate_median`, excluding empty pools. Each pool's
    maximum and size are derived from per-sample statistics, so the input is aggregated only once.
    Each sample doubles the number of pools, so exceeding `max_samples` raises `ValueError`.
    """
    if not 1 <= len(sample_labels) <= max_samples:
        raise ValueError(f"name from 1 to {max_samples} samples")
    serial = column(serial_col)
    indices = range(len(sample_labels))
    sample_serials = [
        when(column(sample_col) == label, serial) for label in sample_labels
    ]
    stats_df = (
        df.filter(serial.isNotNull() & column(sample_col).isin(*sample_labels))
        .groupBy(*map(column, keys))
        .agg(
            *[F.max(sample_serials[i]).alias(f"_max_{i}") for i in indices],
            *[F.count(sample_serials[i]).alias(f"_size_{i}") for i in indices],
        )
    )
    pools = [pool for i in indices for pool in combinations(indices, i + 1)]
    estimates = [
        estimate_max_serial(
            array_max(array(*[f"_max_{i}" for i in pool])),
            sum(col(f"_size_{i}") for i in pool),
        )
        for pool in pools
    ]
    estimates_df = stats_df.withColumn(
        "_estimates", sort_array(array_compact(array(*estimates)))
    )
    count = size("_estimates")
    total = aggregate("_estimates", lit(0.0), lambda acc, estimate: acc + estimate)
    lower, upper = (get("_estimates", shiftright(n, 1)) for n in (count - 1, count))
    return estimates_df.select(
        *map(column, keys),
        count.alias("pools"),
        (total / count).alias("estimate_mean"),
        ((lower + upper) / 2).alias("estimate_median"),
    )
