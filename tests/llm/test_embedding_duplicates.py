import math

import numpy as np
import pytest

from loadwright.frames import create_small_dataframe
from loadwright.llm.embedding_duplicates import (
    BEAM_WIDTHS,
    build_index,
    find_embedding_duplicate_groups,
)
from loadwright.llm.hnsw import HnswGraph
from loadwright.llm.vectors import UnitVectors
from tests.llm.support import (
    find_connected_components,
    pairwise_cosine_similarity,
    embeddings,
)
from tests.support import assert_same_rows, collect_rows


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def perturb_vectors(rng, centres, distance):
    return unit(centres + distance * unit(rng.normal(size=centres.shape)))


def test_hnsw_builds_layers_deduplicates_vectors_and_finds_nearest_neighbour():
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(size=(2000, 16)))
    vectors[1000::2] = vectors[7]
    graph, vector_to_node = HnswGraph.build(vectors, 0.99)
    assert [len(layer) for layer in graph.layers] == [2000, 125, 7]
    assert set(vector_to_node[1000::2]) == {7} and len(set(vector_to_node)) == 1500
    queries = unit(rng.normal(size=(300, 16)))
    ((_, (nodes, _)),) = graph.search(queries, 32)
    assert (
        np.mean(nodes[:, 0] == vector_to_node[(queries @ vectors.T).argmax(axis=1)])
        > 0.98
    )


def test_beam_width_increases_until_target_recall_is_met(spark):
    df = embeddings(spark, np.random.default_rng(1).normal(size=(3000, 96)))
    index = build_index(UnitVectors.of(df, "vec_id", "embedding"), 1, 0.6, 0.995)
    ((beam_width, recall),) = collect_rows(index.select("beam", "recall").distinct())
    assert beam_width > BEAM_WIDTHS[0] and recall >= 0.995


def test_link_counts_and_groups_match_brute_force_across_shards(spark, as_if_large):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(900, 32)))
    chain = [base_vectors[0]]
    for _ in range(30):
        chain.append(perturb_vectors(rng, chain[-1], 0.3))
    vector_groups = [
        base_vectors,
        np.array(chain),
        perturb_vectors(rng, base_vectors[10:210], rng.uniform(0.25, 0.4, (200, 1))),
        np.tile(3 * base_vectors[1], (300, 1)),
        perturb_vectors(rng, np.tile(base_vectors[2], (400, 1)), 0.1),
        perturb_vectors(rng, np.tile(base_vectors[3], (600, 1)), 0.3),
    ]
    vectors = rng.permutation(np.vstack(vector_groups))
    adjacency = pairwise_cosine_similarity(vectors) >= 0.95
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert_same_rows(
        find_embedding_duplicate_groups(embeddings(spark, vectors), shard_size=500),
        [(i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()],
    )


def test_invalid_vectors_are_not_matched_as_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 1, 0],
    ]
    duplicates = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1, 1]),
        (22, [1, 1]),
    ]
    rows = [
        (i, vector, "x")
        for i, vector in [*enumerate(invalid_vectors), *duplicates, (None, [1, 1])]
    ]
    df = create_small_dataframe(
        spark, rows, "vec_id int, embedding array<double>, n_links string"
    )
    expected = [(i, 0, i, True) for i in [*range(len(invalid_vectors)), None]]
    expected += [(i, 2, 20, i == 20) for i, _ in duplicates]
    assert_same_rows(find_embedding_duplicate_groups(df), expected)
    assert find_embedding_duplicate_groups(df.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        find_embedding_duplicate_groups(df, 1.5)
