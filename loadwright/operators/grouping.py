"""Aggregate rows by key: latest versions, value arrays and ordered text.

Large arrays and strings are aggregated in two stages. The first splits each key's values into
chunks that separate tasks sort or count, and the second only concatenates those chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zip_with,
)

from loadwright.frames import column, estimate_size_bytes, union_all

PAGE_WIDTH = 65_536

_TASK_INPUT_BYTES = 1 << 20


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest `version_col` for each key, preserving its null values.

    This uses partial aggregation before the shuffle and avoids a sort as long as all columns are
    fixed-width, so select only the columns you need first.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_values = [
        max_by(column(name), column(version_col)).alias(name) for name in value_cols
    ]
    return (
        df.groupBy(*map(column, keys))
        .agg(*latest_values)
        .select(*map(column, df.columns))
    )


def collect_in_order(
    order_by: Column | str, value: Column | str | None = None
) -> Column:
    """Collect a group's values into an array sorted by `order_by`.

    If `value` is omitted, collect the non-null `order_by` values without building pairs.
    """
    if value is None:
        return sort_array(collect_list(order_by))
    order_by, value = (col(c) if isinstance(c, str) else c for c in (order_by, value))
    pairs = collect_list(struct(order_by.alias("position"), value.alias("value")))
    return sort_array(pairs)["value"]


def group_values(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Collect each key's integer values in ascending order, nulls first, keeping duplicates."""
    chunk = flatten(zip_with("values", "counts", _repeat)).alias("piece")
    pages_df = group_values_paginated(
        df, keys, value, tasks=_estimate_num_partitions(df)
    )
    chunks_df = pages_df.select(*map(column, keys), chunk)
    # Pages do not overlap, so sorting chunks by their first value yields a fully sorted array.
    sorted_values = flatten(collect_in_order("piece"))
    return chunks_df.groupBy(*map(column, keys)).agg(sorted_values.alias(output_col))


def group_values_paginated(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    width: int = PAGE_WIDTH,
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Like `group_values`, but paginated so that row size stays bounded even for hot keys.

    Each `page` covers `width` consecutive integers and holds the distinct `values` with their
    `counts`. Nulls go in a separate page whose page number is null.

    If `tasks` is set, the counts are shuffled into that many partitions before arrays are built.
    Flat rows are smaller than short arrays, but each one needs more task memory.
    """
    value_col = column(value)
    page_keys = [*map(column, keys), _page_number(value_col, width)]
    counts_df = df.groupBy(*map(column, keys), value_col).count()
    if tasks is not None:
        counts_df = counts_df.repartition(tasks, *page_keys)
    value_counts = collect_in_order(struct(value_col.alias("value"), "count"))
    return counts_df.groupBy(*page_keys).agg(
        value_counts["value"].alias("values"), value_counts["count"].alias("counts")
    )


def cogroup(
    inputs: Mapping[str, tuple[DataFrame, str]], keys: Sequence[str]
) -> DataFrame:
    """Return one sorted array per input for each key, empty if the input lacks that key.

    `inputs` maps each output column to a DataFrame and its value column, of any sortable type.
    Duplicates are shuffled as one row with a count and expanded at the end. Null keys are kept.
    """
    counts_df = (
        _count_values(inputs, keys)
        .groupBy(*map(column, keys))
        .agg(*_collect_value_counts(inputs))
    )
    arrays = {
        n: zip_with(column(n)["value"], column(n)["times"], _repeat) for n in inputs
    }
    return counts_df.withColumns(
        {name: flatten(nested) for name, nested in arrays.items()}
    )


def cogroup_paginated(
    inputs: Mapping[str, tuple[DataFrame, str]],
    keys: Sequence[str],
    width: int = PAGE_WIDTH,
) -> DataFrame:
    """Like `cogroup` for integers, but paginated so that row size stays bounded even for hot keys.

    Each `page` covers either `width` consecutive integers or the nulls. Its arrays hold each
    distinct `value` with its count in `times`.
    """
    page = _page_number(coalesce(*map(column, inputs)), width)
    return (
        _count_values(inputs, keys)
        .groupBy(*map(column, keys), page)
        .agg(*_collect_value_counts(inputs))
    )


def _count_values(
    inputs: Mapping[str, tuple[DataFrame, str]], keys: Sequence[str]
) -> DataFrame:
    tagged_dfs = (
        df.select(*map(column, keys), lit(i).alias("_side"), column(value).alias(name))
        for i, (name, (df, value)) in enumerate(inputs.items())
    )
    union_df = union_all(tagged_dfs, ragged=True)
    return union_df.groupBy(*map(column, union_df.columns)).agg(
        count("*").alias("_times")
    )


def _collect_value_counts(names: Iterable[str]) -> Iterator[Column]:
    for i, name in enumerate(names):
        value_count = struct(column(name).alias("value"), col("_times").alias("times"))
        yield sort_array(collect_list(when(col("_side") == i, value_count))).alias(name)


def _repeat(value: Column, times: Column) -> Column:
    return array_repeat(value, times.cast("int"))


def _page_number(value: Column, width: int) -> Column:
    return call_function("div", value.cast("bigint"), lit(width)).alias("page")


def _estimate_num_partitions(df: DataFrame) -> int:
    """Scale the partition count with input size, from one per core up to the shuffle partitions.

    Spark would size partitions by their compressed rows, which use far less memory than arrays.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _TASK_INPUT_BYTES,
    )
    return min(
        num_partitions,
        spark._jsparkSession.sessionState().conf().numShufflePartitions(),
    )
