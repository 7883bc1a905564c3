from collections import Counter

import pytest
from pyspark.sql.functions import desc, desc_nulls_last, lit

from loadwright.frames import create_small_dataframe
from loadwright.operators.ordering import (
    add_row_numbers,
    sort_rows,
    assign_surrogate_keys,
    get_top_rows,
)
from tests.support import largest_partition_fraction, get_physical_plan, collect_rows


def test_row_numbers_follow_sort_order_across_partitions(spark, as_if_large):
    values = [None if n % 11 == 0 else n * 37 % 50 for n in range(400)]
    df = create_small_dataframe(spark, zip(values), "x int").repartition(5)
    numbered_df = add_row_numbers(df, [desc_nulls_last("x")], "id", start=10)
    expected = sorted(values, key=lambda value: (value is None, -(value or 0)))
    assert collect_rows(numbered_df) == list(enumerate(expected, 10))
    assert "Window" not in get_physical_plan(numbered_df)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_hot_key_row_numbers_are_consecutive_across_tasks(
    spark, as_if_large, broadcast_limit
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    keys = [None, "hot", "hot", "hot", "rare"]
    data = [(keys[n % 5], n) for n in range(500)]
    numbered_df = add_row_numbers(
        create_small_dataframe(spark, data, "k string, x int"),
        ["x"],
        "id",
        within=["k"],
    )
    key_counts = Counter()
    expected = [
        (key_counts.update([key]) or key_counts[key], key, value) for key, value in data
    ]
    assert collect_rows(numbered_df) == sorted(
        expected, key=lambda row: (row[1] or "", row[0])
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, as_if_large):
    numbered_df = add_row_numbers(
        spark.range(2000).selectExpr("id % 3 AS tie", "id"), ["tie"], "place"
    )
    original_rows = collect_rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_rows(numbered_df.select("*")) == original_rows


def test_new_surrogate_keys_start_after_max_existing_id(spark):
    names_df = create_small_dataframe(
        spark, zip(["c", "a", None, "b", "c"]), "name string"
    )
    existing_df = create_small_dataframe(spark, [(7, "b")], "id bigint, name string")
    assert collect_rows(
        assign_surrogate_keys(names_df, ["name"], "id", existing_df)
    ) == [(8, "a"), (9, "c")]


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), ["id"], "place").count() == 0


def test_sorting_duplicate_rows_avoids_partition_skew(spark, as_if_large):
    duplicates_df = spark.range(8000, numPartitions=8).select(lit(1).alias("x"))
    assert largest_partition_fraction(sort_rows(duplicates_df, ["x"])) <= 0.25


@pytest.mark.parametrize("copies", [1, 50])
def test_get_top_rows_deduplicates_when_distinct(spark, copies):
    df = create_small_dataframe(spark, zip([9] * copies + [1, 7, 7, 8]), "x int")
    assert collect_rows(get_top_rows(df, [desc("x")], 3, distinct=True)) == [
        (1, 9),
        (2, 8),
        (3, 7),
    ]


def test_zero_limit_returns_all_rows(spark):
    df = create_small_dataframe(spark, zip([2, 1, 2]), "x int")
    assert collect_rows(get_top_rows(df, ["x"], 0)) == [(1, 1), (2, 2), (3, 2)]
    assert collect_rows(get_top_rows(df, ["x"], 5, distinct=True)) == [(1, 1), (2, 2)]
