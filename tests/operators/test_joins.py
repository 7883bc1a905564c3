import pytest
from pyspark.sql.functions import col, when

from loadwright.operators.joins import join_lookup, prefilter_by_keys
from loadwright.session import temporary_settings
from tests.support import (
    assert_same_rows,
    largest_partition_fraction,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def facts(spark):
    join_key = when(col("id") % 2 == 0, 7).when(col("id") % 101 != 0, col("id") % 900)
    return spark.range(8000, numPartitions=16).select("id", join_key.alias("k"))


@pytest.fixture
def lookup(spark):
    return spark.range(600).select(
        col("id").cast("int").alias("k"), (col("id") * 2).alias("v")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, as_if_large, how):
    assert_same_rows(
        join_lookup(facts, lookup, ["k"], how),
        collect_rows(facts.join(lookup, "k", how)),
    )


def test_salting_reduces_partition_skew(facts, lookup, as_if_large):
    assert largest_partition_fraction(facts.join(lookup, "k", "left")) > 0.5
    assert largest_partition_fraction(join_lookup(facts, lookup, ["k"])) < 0.35


@pytest.mark.parametrize(("kept", "is_broadcast"), [(5, True), (600, False)])
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, facts, lookup, kept, is_broadcast
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        plan = get_physical_plan(
            join_lookup(facts, lookup.filter(col("k") < kept), ["k"])
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize(("limit", "most_strays"), [("10MB", 0), ("-1", 1000)])
def test_prefilter_is_pushed_down_without_shuffling_scanned_table(
    spark, tmp_path, limit, most_strays
):
    spark.range(100_000).write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    expected_keys = range(10, 100_000, 100)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered_df = prefilter_by_keys(
            stored_df, spark.range(10, 100_000, 100), ["id"]
        )
        actual_keys = {key for (key,) in collect_rows(filtered_df)}
        plan = get_physical_plan(filtered_df)
    assert (
        actual_keys >= set(expected_keys)
        and len(actual_keys) <= len(expected_keys) + most_strays
    )
    assert "GreaterThanOrEqual(id,10)" in plan
    assert "BroadcastHashJoin LeftSemi" in plan and "hashpartitioning(id" not in plan
