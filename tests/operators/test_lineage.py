import random

import pytest
from pyspark.errors import PythonException

from loadwright.frames import create_small_dataframe
from loadwright.operators.lineage import trace_to_roots
from loadwright.session import temporary_settings
from tests.support import assert_same_rows

COLUMNS = "k string, version bigint, parent bigint"
BASE_VERSION = 2**60


def generate_lineage_rows():
    rng = random.Random(7)
    topologies = {
        "chain": lambda n: n - 1,
        "interleaved": lambda n: n - 70,
        "star": lambda n: 0 if n else -1,
        "random": lambda n: rng.randrange(-3, n),
    }
    for key, get_parent in topologies.items():
        for n in range(300):
            parent = get_parent(n)
            yield key, BASE_VERSION + n, BASE_VERSION + parent if parent >= 0 else None


@pytest.mark.parametrize("batch_rows", [100, 10_000])
def test_traces_lineage_across_arrow_batches(spark, batch_rows):
    edges = list(generate_lineage_rows())
    expected = {}
    for key, node, parent in edges:
        root, depth = expected.get((key, parent), (node, -1))
        expected[key, node] = (root, depth + 1)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result_df = trace_to_roots(
            create_small_dataframe(spark, edges, COLUMNS), ["k"], "version", "parent"
        )
        assert_same_rows(
            result_df, [(*node, *lineage) for node, lineage in expected.items()]
        )


def test_cycle_raises_instead_of_looping_forever(spark):
    edges_df = create_small_dataframe(spark, [("a", 1, 2), ("a", 2, 1)], COLUMNS)
    with pytest.raises(PythonException, match="smaller than its node"):
        trace_to_roots(edges_df, ["k"], "version", "parent")
