import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loadwright.frames import create_small_dataframe
from loadwright.llm import mixing
from tests.support import assert_same_rows, collect_rows

WEIGHTS = {"hot": 1, "rare": 5, None: 2, "empty": 3}
OPTIONS = {"total_share": 1.0, "max_repeats": 2, "block_size": 16, "shards": 4}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["rare"] * 30 + [None] * 300 + ["unlisted"] * 20
    rows = [(i, source, rng.randint(1, 90)) for i, source in enumerate(sources)]
    edge_cases = [
        rows[0],
        (None, "hot", 5),
        (-1, "hot", 5000),
        (-2, "empty", None),
        (-3, "empty", 0),
    ]
    return create_small_dataframe(
        spark, rows + edge_cases, "doc_id bigint, source string, size int"
    )


@pytest.mark.parametrize("seed", range(20))
def test_sainte_lague_allocates_seats_by_highest_quotient(seed):
    rng = np.random.default_rng(seed)
    votes = rng.integers(0, 9, 7).astype(float)
    caps = rng.integers(0, 60, 7)
    quotients = [
        (-v / (2 * n + 1), i) for i, v in enumerate(votes) if v for n in range(caps[i])
    ]
    for seats in (0, 1, 7, 40, 150, 1000):
        expected = Counter(party for _, party in sorted(quotients)[:seats])
        assert mixing.sainte_lague(votes, seats, caps).tolist() == [
            expected[i] for i in range(7)
        ]


def test_sainte_lague_scales_to_trillions_of_seats():
    seats = mixing.sainte_lague(
        np.array([3.0, 1.0]), 4 * 10**12, np.array([10**13, 10**13])
    )
    assert seats.tolist() == [3 * 10**12, 10**12]


def test_redistributes_allocation_above_cap():
    weights = np.array([5.0, 2.0, 1.0, 0.0])
    caps = np.array([10, 50, 100, 100])
    assert mixing.allocate_capped_targets(weights, caps, 100).tolist() == [
        10,
        50,
        40,
        0,
    ]
    assert mixing.allocate_capped_targets(weights, caps, 999).tolist() == [
        10,
        50,
        100,
        0,
    ]


def test_shards_contain_whole_blocks_in_target_proportions(corpus):
    rows = mixing.mix_sources(corpus, WEIGHTS, size=col("size"), **OPTIONS).collect()
    assert len(rows) == corpus.count()
    targets = {row.source: row.target for row in rows}
    tokens_by_source_shard = Counter()
    for row in rows:
        sample_counts = Counter(
            token for span in row.spans for token in range(span.start, span.end)
        )
        assert sample_counts.total() == row.taken
        assert all(
            0 <= token < row.size and n <= 2 for token, n in sample_counts.items()
        )
        for span in row.spans:
            tokens_by_source_shard[row.source, span.shard] += span.end - span.start
    assert targets["rare"] == 2 * sum(row.size for row in rows if row.source == "rare")
    assert targets["empty"] == targets["unlisted"] == 0
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        tokens_per_shard = [tokens_by_source_shard[source, shard] for shard in range(4)]
        assert abs(sum(tokens_per_shard) - target) <= 2 * 16
        assert all(
            n % 16 == 0 and abs(n - target / 4) <= 2 * 16 for n in tokens_per_shard
        )


def test_sampling_depends_on_seed_but_not_partitioning(corpus, as_if_large):
    def collect_sampled_counts(docs_df, seed):
        mixed_df = mixing.mix_sources(
            docs_df, WEIGHTS, size=col("size"), seed=seed, **OPTIONS
        )
        return Counter(collect_rows(mixed_df.select("doc_id", "taken")))

    assert (
        collect_sampled_counts(corpus.repartition(7), 1)
        == collect_sampled_counts(corpus, 1)
        != collect_sampled_counts(corpus, 2)
    )


def test_upsampling_repeats_whole_documents_and_preserves_columns(spark):
    rows = [(1, "a b\tc", "s", "x"), (2, "d " * 200_000, None, "y")]
    blank_rows = [(3, None, "s", "z"), (4, " ", "s", "z")]
    docs_df = create_small_dataframe(
        spark, rows + blank_rows, "doc_id int, text string, source string, taken string"
    )
    options = {
        "weights": lambda sources: [1] * len(sources),
        "total_share": 2,
        "max_repeats": 2,
    }
    mixed_df = mixing.sample_mixed_documents(docs_df, **options)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df, rows * 2)
    assert mixing.sample_mixed_documents(docs_df.limit(0), **options).isEmpty()


@pytest.mark.parametrize("seed, total_share", [(0, 0.1), (1, 1.0), (2, 1.7)])
def test_document_repeat_count_matches_rounded_token_sampling_ratio(
    corpus, seed, total_share
):
    options = {**OPTIONS, "size": col("size"), "seed": seed, "total_share": total_share}
    docs_df = corpus.withColumns(
        {name: lit(0) for name in ("row", "place", "laps", "_original")}
    )
    expected = [
        row[: len(docs_df.columns)]
        for row in mixing.mix_sources(docs_df, WEIGHTS, **options)
        .filter("size > 0")
        .collect()
        for _ in range((2 * row.taken + row.size) // (2 * row.size))
    ]
    assert_same_rows(
        mixing.sample_mixed_documents(docs_df, WEIGHTS, **options), expected
    )


def test_rejects_quota_plan_too_large_to_broadcast(spark):
    sizes_df = spark.range(9).selectExpr("string(id) as source", "id as size")
    with pytest.raises(ValueError, match="more than 8 sources"):
        mixing.plan_quotas(sizes_df, {}, shards=2, max_quotas=16)
