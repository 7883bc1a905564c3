"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from loadwright.operators.joins import join_lookup
from loadwright.workspace import stored

_EDGE_BATCH_SIZE = 1_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `id` and `component_id` (the smallest reachable id) for each non-root node.

    `input_edges` has two integer columns; edges with a null endpoint are ignored. Each iteration
    contracts the edges in each partition to stars, then applies pointer jumping (replacing each
    parent with the grandparent), which halves all paths. Edges are partitioned by their larger
    endpoint, which avoids skew from hub nodes.
    """
    edges = (
        input_edges.toDF("id", "parent")
        .dropna()
        .select(*map(_as_long, ("id", "parent")))
    )
    while True:
        partitioned = (
            _contract_to_stars(edges).repartition("id").sortWithinPartitions("id")
        )
        edges = stored(_contract_to_stars(partitioned))
        unconverged = stored(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges.withColumnRenamed("parent", "component_id")
        joined = join_lookup(edges, unconverged, ["parent"])
        edges = joined.select("id", coalesce("grandparent", "parent").alias("parent"))


def with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each row's `component_id`, and a `kept` flag that is true where it equals `id`."""
    labelled = df.join(connected_components(edges), "id", "left")
    labelled = labelled.withColumn("component_id", coalesce("component_id", "id"))
    return labelled.withColumn("kept", col("id").eqNullSafe(col("component_id")))


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node each can reach."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, root = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return nodes, nodes[root]


def _as_long(name: str) -> Column:
    return col(name).cast("bigint")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest node reachable in a bounded buffer of a partition's edges."""

    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        nodes, roots = local_connected_components(
            table["id"].to_numpy(), table["parent"].to_numpy()
        )
        return pa.record_batch(
            {"id": nodes[nodes != roots], "parent": roots[nodes != roots]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if (
                sum(map(len, buffer)) >= _EDGE_BATCH_SIZE
                and buffer[-1]["id"][-1] != batch["id"][0]
            ):
                yield contract_buffer(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield contract_buffer(buffer)

    return edges.mapInArrow(contract_partition, "id bigint, parent bigint")


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents or both a parent and a child, and their smallest parent."""
    endpoints = edges.selectExpr("stack(2, id, parent, parent, null) as (node, above)")
    nodes = endpoints.groupBy("node").agg(
        F.min("above").alias("above"), count("*").alias("degree")
    )
    unconverged = nodes.filter(col("above").isNotNull() & (col("degree") > 1))
    return unconverged.select(
        col("node").alias("parent"), col("above").alias("grandparent")
    )
