import re

import pytest

from loadwright.frames import create_small_dataframe
from loadwright.operators import estimates, grouping, metrics
from loadwright.session import temporary_settings
from tests.support import (
    assert_same_rows,
    largest_partition_fraction,
    get_physical_plan,
    collect_rows,
)


def test_get_latest_versions_preserves_null_values(spark):
    versions = [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 5, "only")]
    df = create_small_dataframe(spark, versions, "id int, version int, note string")
    assert_same_rows(grouping.get_latest_versions(df, ["id"], "version"), versions[2:])


def test_group_values_keeps_duplicates_and_sorts_nulls_first(spark):
    values = [10**12, -1, None, 3, 3, -(10**6), None, 0, 70_000]
    df = create_small_dataframe(
        spark, [(None, 1), *(("a", value) for value in values)], "k string, v bigint"
    )
    expected = [None, None, -(10**6), -1, 0, 3, 3, 70_000, 10**12]
    assert_same_rows(
        grouping.group_values(df, ["k"], "v", "all"), [(None, [1]), ("a", expected)]
    )


def test_group_values_handles_null_keys_extreme_values_and_page_boundaries(
    spark, as_if_large
):
    width = grouping.PAGE_WIDTH
    numbers = [
        -(2**63),
        -width - 1,
        -width,
        1 - width,
        0,
        width - 1,
        width,
        2**63 - 1,
    ] * 2
    pairs = [("", None), ("", None), *((None, value) for value in [*numbers, None])]
    df = create_small_dataframe(spark, reversed(pairs), "k string, v bigint")
    assert_same_rows(
        grouping.group_values(df, ["k"], "v", "all"),
        [("", [None, None]), (None, [None, *sorted(numbers)])],
    )
    assert_same_rows(grouping.group_values(df.filter("false"), ["k"], "v", "all"), [])


def test_group_values_preaggregates_duplicates_and_defers_lists_to_last_shuffle(spark):
    df = spark.range(100, numPartitions=2).selectExpr("id % 7 AS k", "id % 11 AS v")
    plan = get_physical_plan(grouping.group_values(df, ["k"], "v", "all"))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert [columns.count("buf#") for columns in shuffle_inputs] == [0, 0, 1]
    assert "count#" in shuffle_inputs[0] and "partial_collect_list(piece#" in plan


def test_hot_key_is_sorted_across_tasks_and_merged_into_one_list(spark):
    values = [n % 500 * 50_000 for n in range(2000)]
    df = create_small_dataframe(
        spark, [("hot", value) for value in values], "k string, v bigint"
    )
    assert (
        largest_partition_fraction(
            grouping.group_values_paginated(df, ["k"], "v", tasks=8)
        )
        < 0.25
    )
    assert collect_rows(grouping.group_values(df, ["k"], "v", "all")) == [
        ("hot", sorted(values))
    ]


def test_partition_count_scales_with_input_size(spark):
    def count_partitions(num_rows):
        df = spark.range(num_rows).selectExpr("id % 7 AS k", "id AS v")
        plan = get_physical_plan(grouping.group_values(df, ["k"], "v", "all"))
        return int(re.search(r"(\d+)\), REPARTITION", plan)[1])

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert (
            count_partitions(100)
            < count_partitions(10**8)
            < count_partitions(10**10)
            == 5000
        )


def test_group_values_paginated_stores_duplicates_as_counts(spark):
    df = spark.range(3000).selectExpr("'hot' AS k", "nullif(id % 6, 5) AS v")
    assert_same_rows(
        grouping.group_values_paginated(df, ["k"], "v", width=3).drop("k"),
        [(None, [None], [500]), (0, [0, 1, 2], [500] * 3), (1, [3, 4], [500] * 2)],
    )


def test_cogroup_matches_null_keys_and_returns_empty_lists_for_unmatched_keys(spark):
    left = create_small_dataframe(
        spark, [(1, 5), (1, None), (1, 5), (None, 2)], "k int, n int"
    )
    right = create_small_dataframe(
        spark, [(2, "b"), (None, None), (2, "a")], "k int, s string"
    )
    grouped_df = grouping.cogroup(
        {"numbers": (left, "n"), "texts": (right, "s")}, ["k"]
    )
    assert_same_rows(
        grouped_df, [(1, [None, 5, 5], []), (2, [], ["a", "b"]), (None, [2], [None])]
    )


def test_cogroup_paginated_stores_duplicates_as_counts(spark):
    df = spark.range(3000).selectExpr("'hot' AS k", "nullif(id % 3, 0) AS v")
    pages_df = grouping.cogroup_paginated(
        {"a": (df, "v"), "b": (df.filter("id = 2"), "v")}, ["k"], 2
    )
    assert_same_rows(
        pages_df.select("page", "a.value", "a.times", "b"),
        [
            (None, [None], [1000], []),
            (0, [1], [1000], []),
            (1, [2], [1000], [{"value": 2, "times": 1}]),
        ],
    )


def test_mean_costs_before_and_after_tax(spark):
    df = create_small_dataframe(
        spark, [(1, 10.0), (1, 15.0), (2, 30.0), (2, None)], "id int, cost double"
    )
    assert_same_rows(
        metrics.compute_mean_costs(df, ["id"]),
        [(1, 2, 12.5, 14.125), (2, 1, 30.0, 33.9)],
    )


@pytest.mark.parametrize(
    ("values", "labels"),
    [([1.0, 2.0, 3.0], ["Low", "Low", "High"]), ([0.1] * 10, ["Low"] * 10)],
)
def test_high_label_requires_value_strictly_above_mean(spark, values, labels):
    df = create_small_dataframe(spark, zip(values), "x double").coalesce(1)
    labelled_df = metrics.classify_by_mean(df, "x")
    assert_same_rows(labelled_df, zip(values, labels))
    assert "Join" not in get_physical_plan(labelled_df)


def test_population_estimate_is_max_serial_plus_mean_gap(spark):
    serials = [("a", n) for n in (532, 7, 7, 100, 300, None)] + [("b", None)]
    df = create_small_dataframe(spark, serials, "k string, serial bigint")
    assert_same_rows(
        estimates.estimate_population(df, ["k"], "serial"), [("a", 532, 5, 637.4)]
    )


def test_pooled_estimates_exclude_empty_pools_and_unlisted_samples(spark):
    serials = [("a", 1, 10), ("a", 2, 20), ("a", 2, 20), ("a", 9, 999), ("b", None, 5)]
    df = create_small_dataframe(spark, serials, "k string, till int, serial bigint")
    summary_df = estimates.summarize_pooled_estimates(
        df, ["k"], "till", "serial", [1, 2, 3]
    )
    estimate_1 = 19.0
    estimate_2 = 29.0
    pooled = 20 + 17 / 3
    assert_same_rows(
        summary_df, [("a", 6, (estimate_1 + estimate_2 + pooled) / 3, pooled)]
    )


def test_three_samples_produce_seven_pools(spark):
    maxima = {1: 532, 2: 469, 3: 421}
    serials = [
        ("a", till, n)
        for till, maximum in maxima.items()
        for n in (maximum, 189, 3, 2, 1)
    ]
    df = create_small_dataframe(spark, serials, "k string, till int, serial bigint")
    ((_, *summary),) = collect_rows(
        estimates.summarize_pooled_estimates(df, ["k"], "till", "serial", [1, 2, 3])
    )
    assert summary == pytest.approx([7, 564.7381, 566.4667], abs=1e-4)
