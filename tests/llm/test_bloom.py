import pytest
from pyspark.sql.functions import col, count, count_if

from loadwright.frames import create_small_dataframe
from loadwright.llm.bloom import BlockedBloomFilter, bloom_filter_join
from tests.support import assert_same_rows, collect_rows


def test_no_false_negatives_and_low_false_positive_rate(spark):
    bloom = BlockedBloomFilter.build(spark.range(20_000))
    hits_df = bloom.possible_hits(spark.range(120_000), col("id"))
    true_positives, total_hits = hits_df.agg(
        count_if(col("id") < 20_000), count("*")
    ).first()
    assert true_positives == 20_000
    assert 0 < total_hits - true_positives < 300


def test_filter_size_is_capped_by_max_bytes(spark):
    bloom = BlockedBloomFilter.build(spark.range(20_000), max_bytes=256)
    assert bloom.blocks.count() == 4
    assert bloom.certain_misses(spark.range(20_000), col("id")).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_join_matches_regular_join_and_preserves_conflicting_columns(
    spark, as_if_large, how
):
    rows = [(1, "a", "b"), (1, "a", "b"), (2, "c", "d"), (None, "e", "f")]
    df = create_small_dataframe(spark, rows, "k bigint, _block string, _words string")
    lookup_df = create_small_dataframe(
        spark, [(1, "x"), (1, "y"), (None, "z"), (7, "z")], "k int, v string"
    )
    assert_same_rows(
        bloom_filter_join(df, lookup_df, "k", how),
        collect_rows(df.join(lookup_df, "k", how)),
    )
