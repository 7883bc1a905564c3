import itertools
import random

import numpy as np
import pytest

from loadwright.frames import create_small_dataframe
from loadwright.llm.components import connected_components, local_connected_components
from tests.llm.support import find_connected_components
from tests.support import assert_same_rows


@pytest.mark.parametrize("seed", range(5))
def test_local_connected_components_match_reference(seed):
    left, right = np.random.default_rng(seed).integers(-300, 300, (2, 400))
    nodes, roots = local_connected_components(left, right)
    assert dict(zip(nodes, roots)) == find_connected_components(nodes, zip(left, right))


def test_merges_chain_and_star_components_across_partitions(spark, as_if_large):
    chain = random.Random(0).sample(range(300), 300)
    star_edges = [(1000, leaf) for leaf in range(1001, 1400)] + [
        (9000, n) for n in range(2000, 2400)
    ]
    edges = [
        *itertools.pairwise(chain),
        *star_edges,
        (-5, 7000),
        (7000, -5),
        (8000, 8000),
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, (None, 1)], "a bigint, b bigint"
    ).repartition(8)
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert_same_rows(
        connected_components(edges_df), [(n, r) for n, r in expected.items() if n != r]
    )
