"""Sorting, row numbering and top-N selection without moving all data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
    struct,
)

from loadwright.frames import column
from loadwright.operators.joins import measure_for_broadcast
from loadwright.workspace import pin

SortKeys = Sequence[Column | str]

# Top-N results up to this size are ranked in a single task; larger ones use a distributed sort.
MAX_SINGLE_TASK_ROWS = 100_000

# `monotonically_increasing_id` uses this many low bits for the row index, below the partition ID.
_ROW_BITS = 33
_DUPLICATE_OVERFETCH_FACTOR = 4


def sort_rows(df: DataFrame, sort_keys: SortKeys) -> DataFrame:
    """Sort globally, spreading large groups of ties across adjacent partitions to limit skew.

    Ties are broken by source partition ID, which is stable across task retries.
    """
    range_keys = [*sort_keys, "_origin"]
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return (
        tagged_df.repartitionByRange(*range_keys)
        .sortWithinPartitions(*range_keys)
        .drop("_origin")
    )


def add_row_numbers(
    df: DataFrame,
    sort_keys: SortKeys,
    output_col: str,
    *,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive 64-bit row numbers in sort order, restarting for each `within` key.

    A `row_number` that scales to whole tables and groups of any size. Rows are range-sorted and
    materialized to fix the partition boundaries, then numbered by their index in the partition
    plus the row count of preceding partitions. The result is sorted by key and row number.
    """
    sorted_df = sort_rows(df, [*map(column, within), *sort_keys])
    indexed_df = pin(sorted_df.withColumn("_slot", monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_block", shiftright("_slot", _ROW_BITS))
    with_offsets_df = (
        _add_partition_offsets_by_key(indexed_df, within)
        if within
        else _add_partition_offsets(indexed_df)
    )
    row_number = col("_slot") + col("_shift") + start
    return with_offsets_df.select(
        row_number.alias(output_col), *map(column, df.columns)
    )


def assign_surrogate_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    id_col: str,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Assign an auto-incrementing surrogate key to each distinct natural key that has no nulls.

    Keys already in `existing_df` are excluded, and new IDs start after its maximum ID.
    """
    keys_df = df.select(*map(column, natural_key)).dropna().distinct()
    start = 1
    if existing_df is not None:
        keys_df = keys_df.join(existing_df, list(natural_key), "left_anti")
        start += existing_df.agg(F.max(column(id_col))).first()[0] or 0
    return add_row_numbers(
        keys_df, [column(key) for key in natural_key], id_col, start=start
    )


def get_top_rows(
    df: DataFrame,
    sort_keys: SortKeys,
    limit: int,
    rank_col: str = "place",
    *,
    distinct: bool = False,
) -> DataFrame:
    """Return the first `limit` rows in sort order, numbered from 1. A limit of 0 returns all rows.

    If `distinct` is true, rows are deduplicated on all columns.
    """
    if limit < 0:
        raise ValueError("the limit cannot be negative")
    if limit == 0 or limit > MAX_SINGLE_TASK_ROWS:
        ranked_df = add_row_numbers(
            df.distinct() if distinct else df, sort_keys, rank_col
        )
        return ranked_df.filter(column(rank_col) <= limit) if limit else ranked_df
    if distinct:
        # Overfetching almost always yields enough distinct rows and avoids a full shuffle.
        candidates_df = pin(
            df.orderBy(*sort_keys).limit(limit * _DUPLICATE_OVERFETCH_FACTOR).distinct()
        )
        df = candidates_df if candidates_df.count() >= limit else df.distinct()
    rank = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
    return df.orderBy(*sort_keys).limit(limit).select(rank.alias(rank_col), "*")


def _add_partition_offsets(indexed_df: DataFrame) -> DataFrame:
    """Add the offset that converts `_slot` to a global row index, using partition row counts."""
    partition_sizes = dict(indexed_df.groupBy("_block").count().collect())
    offsets, preceding_rows = [], 0
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(preceding_rows - (partition_id << _ROW_BITS))
        preceding_rows += partition_sizes.get(partition_id, 0)
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return indexed_df.withColumn("_shift", get(offset_array, col("_block").cast("int")))


def _add_partition_offsets_by_key(
    indexed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add row index offsets per key and partition. A key's rows are contiguous in a partition."""
    keyed_df = indexed_df.withColumn("_key", struct(*map(column, keys)))
    key_ranges_df = keyed_df.groupBy("_key", "_block").agg(
        F.min("_slot").alias("first_slot"), count("*").alias("size")
    )
    running_count = F.sum("size").over(Window.partitionBy("_key").orderBy("_block"))
    offset = running_count - col("size") - col("first_slot")
    offsets_df = key_ranges_df.select("_key", "_block", offset.alias("_shift"))
    offsets_df, can_broadcast = measure_for_broadcast(offsets_df)
    if can_broadcast:
        return keyed_df.join(broadcast(offsets_df), ["_key", "_block"])
    return sort_rows(keyed_df.join(offsets_df, ["_key", "_block"]), ["_slot"])
