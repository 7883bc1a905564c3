import math
from collections import Counter

from loadwright.frames import create_small_dataframe
from loadwright.operators import sketches
from loadwright.session import temporary_settings
from tests.support import assert_same_rows, collect_rows


def test_finds_frequent_words_in_high_cardinality_input(spark):
    texts = [
        f"rare{n} other{n} {'late' if n > 1500 else 'early'} " * 2 for n in range(2000)
    ]
    df = create_small_dataframe(spark, zip([*texts, None, ""]), "text string").coalesce(
        3
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual = collect_rows(
            sketches.find_frequent_words(df, "text", share=0.05, error=0.02)
        )
    exact_counts = Counter(" ".join(texts).split())
    assert {word for word, *_ in actual} == {"early", "late"}
    for word, estimate, total in actual:
        assert total == exact_counts.total()
        assert exact_counts[word] - 0.02 * total <= estimate <= exact_counts[word]


def test_frequent_words_is_empty_for_corpus_without_words(spark):
    df = create_small_dataframe(spark, [(None,), ("...",)], "text string")
    assert sketches.find_frequent_words(df, "text", share=0.1, error=0.01).count() == 0


def test_distinct_rollup_counts_value_once_across_subgroups(spark):
    visits = [("a", 1, 7), ("a", 2, 7), ("a", 2, 8), ("a", None, 9), ("a", 2, None)]
    df = create_small_dataframe(
        spark, visits, "store string, month int, customer bigint"
    )
    by_month = [(1, 1, 1), (2, 2, 2), (None, 3, 2)]
    expected = [(store, *counts) for store in ("a", None) for counts in by_month]
    assert_same_rows(
        sketches.approx_distinct_rollup(df, ["store", "month"], "customer"), expected
    )


def test_quantiles_ignore_non_finite_values(spark):
    values = [1.0, 2.0, 3.0, math.nan, math.inf, None]
    df = create_small_dataframe(
        spark, [(None, value) for value in values], "k int, x double"
    )
    quantiles_df = sketches.approx_quantiles(
        df, ["k"], "x", {"median": 0.5, "top": 1.0}
    )
    assert collect_rows(quantiles_df) == [(None, 3, 2.0, 3.0)]
