"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from loadwright.frames import column
from loadwright.functions.numbers import is_finite
from loadwright.functions.text import WORD_CHARACTERS
from loadwright.workspace import pin


def approx_distinct_rollup(
    df: DataFrame, dimensions: Sequence[str], value_col: str, precision: int = 14
) -> DataFrame:
    """Compute the row count `n` and approximate `distinct` count over a cube of the dimensions.

    Rolled-up dimensions are null. The input is scanned once to build a HyperLogLog sketch per group
    at the finest grain, and coarser groups merge those sketches. The relative standard error is
    about `1.04 / sqrt(2 ** precision)`.
    """
    group_cols = [column(name) for name in dimensions]
    sketches_df = (
        df.dropna(subset=[*dimensions, value_col])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(column(value_col), precision).alias("sketch"),
        )
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches_df.cube(*group_cols).agg(
        F.sum("n").alias("n"), estimate.alias("distinct")
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute the count `n` and the named approximate quantiles of each key's finite values.

    Each quantile is an input value whose rank error is at most `rank_error * n`.
    """
    value = column(value_col)
    estimates = percentile_approx(
        value, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    grouped = df.filter(is_finite(value)).groupBy(*map(column, keys))
    return grouped.agg(count("*").alias("n"), *quantile_cols)


def find_frequent_words(
    df: DataFrame, text_col: str, share: float, error: float
) -> DataFrame:
    """Find all words with a relative frequency of at least `share`, without a full word count.

    Returns `word`, `estimate` and the exact `total_words`. Estimates never overcount, and they
    undercount by at most `error * total_words`. Each task builds a mergeable Misra-Gries summary
    (Agarwal et al., 2012), so the shuffle size does not grow with the vocabulary.
    """
    if not 0 < error < share <= 1:
        raise ValueError("expected 0 < error < share <= 1")
    capacity = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("word", pa.string()), ("estimate", pa.int64())])
        summary, word_count = schema.empty_table(), 0
        for batch in batches:
            counts = pa.table(_count_words(batch.column(0)), schema=schema)
            word_count += pc.sum(counts["estimate"], min_count=0).as_py()
            summary = _shrink(pa.concat_tables([summary, counts]), capacity)
        yield from summary.to_batches()
        # Emit the partition's total word count as a sentinel row with a null word.
        yield pa.record_batch([[None], [word_count]], schema=schema)

    summaries_df = df.select(column(text_col)).mapInArrow(
        summarize_partition, "word string, estimate bigint"
    )
    merged_df = pin(
        summaries_df.groupBy("word").agg(F.sum("estimate").alias("estimate"))
    )
    total_words = merged_df.filter(col("word").isNull()).select("estimate").scalar()
    estimates_df = merged_df.filter(col("word").isNotNull()).withColumn(
        "total_words", total_words
    )
    return estimates_df.filter(col("estimate") >= col("total_words") * (share - error))


def _count_words(texts: pa.Array) -> list[pa.Array]:
    """Return words and partial counts, regex-splitting only distinct whitespace-delimited tokens."""
    tokens, counts = pc.value_counts(
        pc.ascii_split_whitespace(texts).flatten()
    ).flatten()
    token_parts = pc.split_pattern_regex(tokens, f"[^{WORD_CHARACTERS}]+")
    words = token_parts.flatten()
    counts = counts.take(pc.list_parent_indices(token_parts))
    is_word = pc.not_equal(words, "")
    return [words.filter(is_word), counts.filter(is_word)]


def _shrink(counts: pa.Table, capacity: int) -> pa.Table:
    """Sum counts per word, then decrement all counts until at most `capacity` remain positive."""
    merged = counts.group_by("word", use_threads=False).aggregate([("estimate", "sum")])
    sums = merged["estimate_sum"].to_numpy()
    if len(sums) > capacity:
        sums = sums - np.partition(sums, -capacity - 1)[-capacity - 1]
    return pa.table([merged["word"], sums], schema=counts.schema).filter(
        pa.array(sums > 0)
    )
