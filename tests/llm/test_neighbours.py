import math

import numpy as np
import pytest

from loadwright.frames import create_small_dataframe
from loadwright.llm.neighbours import (
    InvertedIndex,
    PermutationIndex,
    find_nearest_neighbours,
)
from loadwright.llm.vectors import UnitVectors
from tests.llm.support import pairwise_cosine_similarity, embeddings
from tests.support import assert_same_rows, collect_rows


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(20)[:6] for _ in range(50)], np.uint16)
    ranks = np.full((50, 20), 6)
    np.put_along_axis(ranks, permutations, np.arange(6), axis=1)
    distances = InvertedIndex(permutations, 20).footrule(permutations[3])
    assert distances.tolist() == np.abs(ranks - ranks[3]).sum(axis=1).tolist()


def test_small_rerank_fraction_maintains_recall_on_unaudited_queries(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 48))
    vectors[::3] = vectors[0] + 0.5 * rng.normal(size=(2000, 48))
    df = embeddings(spark, vectors)
    index = PermutationIndex.build(
        UnitVectors.of(df, "vec_id", "embedding"), shard_size=2500
    )
    queries = UnitVectors.of(df.filter("vec_id < 600"), "vec_id", "embedding")
    audit = index.audit(queries, 5)
    assert index.shards == 3 and audit.recall >= 0.97 and audit.rerank_share < 0.2

    similarities = pairwise_cosine_similarity(vectors)[:600]
    neighbours = collect_rows(index.search(queries, 5, audit.rerank_share))
    top_k_cutoffs = np.sort(similarities, axis=1)[:, -5]
    assert len(neighbours) == 3000
    assert all(
        score == pytest.approx(similarities[q, i], abs=1e-14)
        for q, _, i, score in neighbours
    )
    assert (
        np.mean([similarities[q, i] >= top_k_cutoffs[q] for q, _, i, _ in neighbours])
        >= 0.93
    )


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    df = embeddings(spark, [[0.1, 0.7, 0.3]] * 900)
    neighbours_df = find_nearest_neighbours(
        df, df.filter("vec_id in (1, 500)"), 2, shard_size=300
    )
    assert_same_rows(
        neighbours_df.drop("score"), [(1, 1, 0), (1, 2, 2), (500, 1, 0), (500, 2, 1)]
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = [
        [1, 0],
        [0, 2],
        [-3, 0],
        None,
        [0, 0],
        [1, None],
        [math.nan, 1],
        [1, 0, 0],
    ]
    rows = [
        (i, vector, "x")
        for i, vector in [*enumerate(vectors), (1, [0, 2]), (None, [1, 0])]
    ]
    df = create_small_dataframe(
        spark, rows, "vec_id int, embedding array<float>, score string"
    )
    neighbours_df = find_nearest_neighbours(df, df.filter("vec_id not in (1, 2)"), 5)
    assert_same_rows(neighbours_df, [(0, 1, 1, 0.0), (0, 2, 2, -1.0)])
    assert find_nearest_neighbours(df.limit(0), df, 5).isEmpty()
