"""Group near-duplicate embeddings using one HNSW index per shard.

Vectors are partitioned into shards of bounded size. Each shard builds an HNSW graph and increases
its beam width until recall against brute-force search meets the target. One task per shard pair
then queries each graph with the other shard's vectors and verifies the candidates from both
searches, so a link is lost only if it is missed in both directions. Tasks emit link counts and
local connected components, never individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, greatest, least, lit, sequence

from loadwright.frames import column
from loadwright.llm.arrays import (
    as_matrix,
    flatten_matrix,
    lengths_to_offsets,
    splitmix64_mix,
    take_rows,
    to_lists,
)
from loadwright.llm.components import local_connected_components, with_components
from loadwright.llm.hnsw import HnswGraph
from loadwright.llm.vectors import UnitVectors, shard_by_id
from loadwright.workspace import stored

# Candidate beam widths. If none meets the recall target, the shard uses a full scan (beam 0).
BEAM_WIDTHS = (16, 24, 32, 48, 64, 96, 128, 192, 256)

_RECALL_SAMPLE_SIZE = 1024
_MAX_CELLS_PER_BATCH = 1 << 22
_FLOAT32_TOLERANCE = 1e-4

_INDEX_SCHEMA = (
    "shard int, slot int, id bigint, vector binary, node int, neighbours array<array<int>>,"
    " beam int, recall double"
)


def find_embedding_duplicate_groups(
    df: DataFrame,
    threshold: float = 0.95,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_size: int = 20_000,
    min_recall: float = 0.99,
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the component's minimum id) and `kept`.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`.
    Each task loads two shards of about `shard_size` vectors. `min_recall` is the target recall of
    a single search for links right at the threshold; every link is searched for twice.

    Vectors that are null, empty, zero, non-finite, or not of the most common dimension have no
    links, and neither do rows with a null id. Identical vectors are always linked. Rows that share
    an id count as one vector, but each produces an output row. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vectors = UnitVectors.of(df, id_column, vector_column)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(vectors.count / shard_size), math.isqrt(2 * parallelism))
    index_df = build_index(vectors, n_shards, threshold, min_recall)

    def compare_shard_pair(table: pa.Table) -> pa.Table:
        shard_ids = table["shard"].to_numpy()
        shards = [
            _Shard.of(table.filter(shard_ids == n), threshold)
            for n in np.unique(shard_ids)
        ]
        return _link_shards(shards[0], shards[-1])

    replicated = index_df.withColumn(
        "other", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    pair_key = least("shard", "other").cast("bigint") * n_shards + greatest(
        "shard", "other"
    )
    replicated = replicated.withColumn("pair", pair_key).groupBy("pair")
    links_df = stored(
        replicated.applyInArrow(
            compare_shard_pair, "id bigint, n_links bigint, root bigint"
        )
    )
    counts_df = links_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    ids_df = df.select(column(id_column).cast("bigint").alias("id"))
    nodes_df = ids_df.join(counts_df, "id", "left").fillna({"n_links": 0})
    return with_components(nodes_df, links_df.select("id", "root")).withColumnRenamed(
        "id", id_column
    )


def build_index(
    vectors: UnitVectors, n_shards: int, threshold: float, min_recall: float
) -> DataFrame:
    """Build and store the index: one row per vector, with its shard's tuned `beam` and `recall`."""

    def build_shard_index(table: pa.Table) -> pa.Table:
        table = table.take(
            np.argsort(splitmix64_mix(table["id"].to_numpy().view(np.uint64)))
        )
        matrix = as_matrix(table["vector"])
        graph, node_of = HnswGraph.build(matrix, threshold)
        shard = _Shard(table["id"].to_numpy(), matrix, node_of, graph, threshold)
        beam, recall = shard.audit(min_recall)
        node_ids = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
        adjacency = to_lists(
            *flatten_matrix(np.vstack(graph.layers)[np.argsort(node_ids, stable=True)])
        )
        columns = {
            "slot": np.arange(len(table), dtype=np.int32),
            "node": node_of,
            "neighbours": to_lists(
                adjacency, lengths_to_offsets(np.bincount(node_ids))
            ),
            "beam": np.full(len(table), beam, np.int32),
            "recall": np.full(len(table), recall),
        }
        return pa.table({name: table[name] for name in table.column_names} | columns)

    sharded_df = vectors.rows.withColumn("shard", shard_by_id(n_shards))
    return stored(
        sharded_df.groupBy("shard").applyInArrow(build_shard_index, _INDEX_SCHEMA)
    )


@dataclass
class _Shard:
    """A shard's vectors and graph. A node's ball is the vectors it represents, including itself."""

    ids: np.ndarray
    vectors: np.ndarray
    node_of: np.ndarray
    graph: HnswGraph
    threshold: float
    beam: int = 0

    def __post_init__(self):
        self.by_ball = np.argsort(self.node_of)
        self.ball_sizes = np.bincount(self.node_of, minlength=len(self.ids))
        self._ball_offsets = lengths_to_offsets(self.ball_sizes)
        cosine_to_node = (self.vectors * self.vectors[self.node_of]).sum(axis=1)
        radius = np.zeros(len(self.ids))
        np.maximum.at(radius, self.node_of, np.arccos(cosine_to_node.clip(-1, 1)))
        # By the triangle inequality, a vector whose similarity to a node is below this bound
        # cannot link to any member of that node's ball.
        self._reach = np.cos(math.acos(self.threshold) + radius) - _FLOAT32_TOLERANCE

    @classmethod
    def of(cls, table: pa.Table, threshold: float) -> _Shard:
        table = table.sort_by("slot")
        neighbours = table["neighbours"].combine_chunks()
        vectors = as_matrix(table["vector"])
        heights = neighbours.value_lengths().to_numpy()
        adjacency = neighbours.flatten().flatten().to_numpy().reshape(heights.sum(), -1)
        offsets = lengths_to_offsets(heights)[:-1]
        layers = [
            adjacency[offsets[heights > level] + level]
            for level in range(heights.max())
        ]
        ids = table["id"].to_numpy()
        node_of = table["node"].to_numpy()
        beam = table["beam"][0].as_py()
        return cls(ids, vectors, node_of, HnswGraph(vectors, layers), threshold, beam)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return take_rows(self.by_ball, self._ball_offsets, nodes)[0]

    def probe(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, node) pairs and a mask of queries that saturate the beam."""
        pairs = [np.zeros((0, 2), np.int64)]
        is_saturated = np.ones(len(queries), bool)
        for batch, (nodes, cosines) in self.graph.search(queries, beam) if beam else ():
            is_saturated[batch] = cosines[:, -1] >= self._reach.min()
            rows, cols = np.nonzero(
                (cosines >= self._reach[nodes]) & ~is_saturated[batch, None]
            )
            pairs.append(np.column_stack([batch[rows], nodes[rows, cols]]))
        return np.vstack(pairs), is_saturated

    def audit(self, min_recall: float) -> tuple[int, float]:
        """Return the smallest beam width meeting `min_recall` against brute force, and its recall.

        Real links may be too rare to sample, so queries are generated by rotating nodes in a
        random direction by just under the threshold angle.
        """
        rng = np.random.default_rng(0)
        origins = self.vectors[
            rng.choice(np.flatnonzero(self.ball_sizes), _RECALL_SAMPLE_SIZE)
        ]
        tangents = rng.normal(size=origins.shape)
        tangents -= origins * (tangents * origins).sum(axis=1, keepdims=True)
        tangents /= np.linalg.norm(tangents, axis=1, keepdims=True) + 1e-12
        angle = 0.999 * math.acos(self.threshold)
        queries = math.cos(angle) * origins + math.sin(angle) * tangents
        ground_truth = np.zeros((len(queries), len(self.ids)), bool)
        for rows in _split_row_batches(np.arange(len(queries)), len(self.ids)):
            query_idx, slots = np.nonzero(
                queries[rows] @ self.vectors.T >= self.threshold
            )
            ground_truth[rows[query_idx], self.node_of[slots]] = True
        for beam in BEAM_WIDTHS:
            pairs, is_saturated = self.probe(queries, beam)
            hits = ground_truth[pairs[:, 0], pairs[:, 1]].sum() + np.count_nonzero(
                ground_truth[is_saturated]
            )
            if (recall := hits / np.count_nonzero(ground_truth)) >= min_recall:
                return beam, float(recall)
        return 0, 1.0


def _link_shards(left: _Shard, right: _Shard) -> pa.Table:
    """Return each linked vector's link count and the minimum id in its local component."""
    left_counts = np.zeros_like(left.ids)
    right_counts = np.zeros_like(right.ids)
    edges = [(shard.ids, shard.ids[shard.node_of]) for shard in (left, right)]
    for left_slots, right_slots in _candidate_blocks(left, right):
        right_nodes, ball_starts = np.unique(
            right.node_of[right_slots], return_index=True
        )
        right_vectors = right.vectors[right_slots]
        for rows in _split_row_batches(left_slots, len(right_slots)):
            is_link = left.vectors[rows] @ right_vectors.T >= left.threshold
            is_link &= left.ids[rows, None] != right.ids[right_slots]
            left_counts[rows] += is_link.sum(axis=1)
            right_counts[right_slots] += is_link.sum(axis=0)
            row_idx, ball_idx = np.nonzero(
                np.logical_or.reduceat(is_link, ball_starts, axis=1)
            )
            edges.append(
                local_connected_components(
                    left.ids[rows[row_idx]], right.ids[right_nodes[ball_idx]]
                )
            )
    nodes, roots = local_connected_components(*map(np.concatenate, zip(*edges)))
    ids, n_links = left.ids, left_counts
    if left is not right:
        ids = np.append(ids, right.ids)
        n_links = np.append(n_links, right_counts)
    links = pa.table(
        {"id": ids, "n_links": n_links, "root": roots[np.searchsorted(nodes, ids)]}
    )
    return links.filter(n_links > 0)


def _candidate_blocks(
    left: _Shard, right: _Shard
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield disjoint blocks of left and right vector indices to verify, each sorted by ball.

    Two balls are compared if a search from a member of one finds the other. A ball in a region
    dense enough to saturate the beam is compared with the entire other shard.
    """
    forward, left_saturated = right.probe(left.vectors, right.beam)
    backward = forward
    right_saturated = left_saturated
    if left is not right:
        backward, right_saturated = left.probe(right.vectors, left.beam)
    src = np.append(left.node_of[forward[:, 0]], backward[:, 1])
    dst = np.append(forward[:, 1], right.node_of[backward[:, 0]])
    if left is right:
        shared_nodes = np.flatnonzero(left.ball_sizes > 1)
        is_cross_ball = src != dst
        src = np.append(src[is_cross_ball], shared_nodes)
        dst = np.append(dst[is_cross_ball], shared_nodes)

    left_dense = left.node_of[left_saturated]
    right_dense = right.node_of[right_saturated]
    if len(left_dense):
        yield left.members(np.unique(left_dense)), right.by_ball
    if len(right_dense):
        left_sparse = np.setdiff1d(left.node_of, left_dense)
        yield left.members(left_sparse), right.members(np.unique(right_dense))
    is_sparse = ~np.isin(src, left_dense) & ~np.isin(dst, right_dense)
    src, dst = np.unique(np.stack([src[is_sparse], dst[is_sparse]]), axis=1)
    nodes, starts = np.unique(src, return_index=True)
    for node, candidates in zip(nodes[:, None], np.split(dst, starts[1:])):
        yield left.members(node), right.members(candidates)


def _split_row_batches(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Split matrix row indices into batches with a bounded number of cells."""
    batch_size = max(_MAX_CELLS_PER_BATCH // n_columns, 1)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]
