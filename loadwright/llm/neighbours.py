"""Approximate cosine nearest neighbour search using a permutation index (Amato and Savino, 2008).

Similar vectors rank a set of pivots in a similar order. Each vector is represented by an ordered
list of its nearest pivots and added to their posting lists. A query scans the posting lists of its
own nearest pivots, ranks the vectors by Spearman footrule distance, and reranks the top candidates
by exact cosine similarity. The inverted index is sharded so that every posting list fits in a task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence

from loadwright.llm.arrays import (
    as_matrix,
    from_binary,
    flatten_matrix,
    lengths_to_offsets,
    ranges,
    to_binary,
)
from loadwright.llm.frames import apply_kernel, bounded_sample
from loadwright.llm.vectors import UnitVectors, shard_by_id
from loadwright.workspace import stored

log = logging.getLogger(__name__)

_QUERIES_PER_BLOCK = 20_000
_VECTOR_BATCH_SIZE = 512

# Minimum number of candidates that each shard reranks per requested neighbour.
_CANDIDATES_PER_NEIGHBOUR = 10


@dataclass(frozen=True)
class RecallAudit:
    """The fraction of each shard to rerank, and its recall measured against brute-force search."""

    rerank_share: float
    recall: float


@dataclass(frozen=True)
class PermutationIndex:
    """An index that stores each vector with its `shard` and ordered nearest `pivots`."""

    entries: DataFrame
    pivots: np.ndarray
    prefix: int
    shards: int

    @classmethod
    def build(
        cls,
        vectors: UnitVectors,
        *,
        n_pivots: int = 2048,
        prefix: int = 128,
        pivot_sample: int = 4096,
        shard_size: int = 20_000,
    ) -> PermutationIndex:
        """Index all vectors by their `prefix` nearest pivots.

        Pivots are selected by farthest point sampling from a hash-based sample of at most
        `pivot_sample` vectors.
        """
        sample = bounded_sample(vectors.rows, col("id"), pivot_sample).toArrow()[
            "vector"
        ]
        candidates = as_matrix(sample) if len(sample) else np.eye(1, vectors.dimensions)
        pivots = _farthest_point_sample(
            candidates.astype(np.float32), min(n_pivots, 1 << 16)
        )
        prefix = min(prefix, len(pivots))
        n_shards = max(math.ceil(vectors.count / shard_size), 1)
        entries = vectors.rows.withColumns(
            {"shard": shard_by_id(n_shards), "pivots": _nearest_pivots(pivots, prefix)}
        )
        return cls(stored(entries), pivots, prefix, n_shards)

    def audit(
        self,
        queries: UnitVectors,
        k: int,
        *,
        min_recall: float = 0.97,
        sample_size: int = 200,
    ) -> RecallAudit:
        """Find the smallest rerank fraction that reaches `min_recall` on a sample of queries."""
        sample = stored(bounded_sample(queries.rows, col("id"), sample_size, seed=1))
        ground_truth = self._nearest(
            sample, min(queries.count, sample_size), k, rerank_share=1.0
        )
        depths = ground_truth.select("depth").toArrow()["depth"].to_numpy()
        if not len(depths):
            return RecallAudit(1.0, 1.0)
        rerank_share = float(np.quantile(depths, min_recall, method="higher"))
        return RecallAudit(rerank_share, float(np.mean(depths <= rerank_share)))

    def search(self, queries: UnitVectors, k: int, rerank_share: float) -> DataFrame:
        """Return `query_id`, `rank`, `id` and `score` for the top `k` results of each query."""
        return self._nearest(queries.rows, queries.count, k, rerank_share).drop("depth")

    def _nearest(
        self, queries: DataFrame, n_queries: int, k: int, rerank_share: float
    ) -> DataFrame:
        """Search every shard with every query block and merge the per-shard top `k` results."""
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            math.ceil(n_queries / _QUERIES_PER_BLOCK),
            math.ceil(parallelism / self.shards),
        )
        replicated_queries = queries.withColumns(
            {
                "block": shard_by_id(n_blocks),
                "pivots": _nearest_pivots(self.pivots, self.prefix),
            }
        ).withColumn("shard", explode(sequence(lit(0), lit(self.shards - 1))))
        replicated_entries = self.entries.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        cogrouped = replicated_queries.groupBy("shard", "block").cogroup(
            replicated_entries.groupBy("shard", "block")
        )
        shard_results = cogrouped.applyInArrow(
            _make_shard_search(len(self.pivots), k, rerank_share),
            "query_id bigint, id bigint, score double, depth double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "id")
        )
        ranked = shard_results.select(
            "query_id", rank.alias("rank"), "id", "score", "depth"
        )
        return ranked.filter(col("rank") <= k)


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    min_recall: float = 0.97,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    **index_options,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, `rank`, id and `score`.

    Both DataFrames must have the id and vector columns; other columns are ignored. The score is
    cosine similarity in double precision, and ties go to the lower id. A query never matches the
    row with its own id. A recall audit determines how many candidates to rerank for `min_recall`.

    Vectors that are null, empty, zero, non-finite or not of the most common dimension are excluded,
    as are rows with a null id. Rows are deduplicated by id. A query with fewer than `k` candidates
    returns all of them. The result is empty if either input is empty.
    """
    vectors = UnitVectors.of(corpus, id_column, vector_column)
    query_vectors = UnitVectors.of(
        queries, id_column, vector_column, vectors.dimensions
    )
    index = PermutationIndex.build(vectors, **index_options)
    audit = index.audit(query_vectors, k, min_recall=min_recall)
    log.info(
        "reranking %.2f%% gives a recall of %.3f",
        100 * audit.rerank_share,
        audit.recall,
    )
    return index.search(query_vectors, k, audit.rerank_share).withColumnRenamed(
        "id", id_column
    )


class InvertedIndex:
    """Per-shard posting lists: for each pivot, the vectors indexed by it and its rank in each."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self._count, self._prefix = orders.shape
        postings = np.argsort(orders.ravel(), stable=True).astype(np.int32)
        self._vectors, self._places = np.divmod(postings, self._prefix)
        self._offsets = lengths_to_offsets(
            np.bincount(orders.ravel(), minlength=n_pivots)
        )

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance to the given pivot order.

        A missing pivot is ranked one position past the end of the prefix.
        """
        starts = self._offsets[:-1][order]
        lengths = np.diff(self._offsets)[order]
        postings = ranges(starts, lengths)
        max_ranks = np.maximum(
            self._places[postings], np.repeat(np.arange(self._prefix), lengths)
        )
        weighted_overlap = np.bincount(
            self._vectors[postings], self._prefix - max_ranks, self._count
        )
        return self._prefix * (self._prefix + 1) - 2 * weighted_overlap.astype(np.int64)


def _make_shard_search(
    n_pivots: int, k: int, rerank_share: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-shard search function. `depth` is the footrule rank divided by shard size."""
    result_dtype = np.dtype(
        [("query_id", "i8"), ("id", "i8"), ("score", "f8"), ("depth", "f8")]
    )

    def iter_neighbours(queries: pa.Table, shard: pa.Table) -> Iterator[tuple]:
        shard, size = shard.sort_by("id"), len(shard)
        ids = shard["id"].to_numpy()
        vectors = as_matrix(shard["vector"])
        index = InvertedIndex(as_matrix(shard["pivots"], np.uint16), n_pivots)
        n_candidates = min(
            max(math.ceil(rerank_share * size), _CANDIDATES_PER_NEIGHBOUR * k), size
        )
        query_vectors = as_matrix(queries["vector"])
        orders = as_matrix(queries["pivots"], np.uint16)
        for query_id, query_vector, order in zip(
            queries["id"].to_numpy(), query_vectors, orders
        ):
            sort_keys = index.footrule(order) * size + np.arange(size)
            candidates = (
                np.sort(np.partition(sort_keys, n_candidates - 1)[:n_candidates]) % size
            )
            ranks = np.flatnonzero(ids[candidates] != query_id)
            candidates = candidates[ranks]
            # Unlike a matrix product, this guarantees identical scores for identical vectors.
            scores = (vectors[candidates] * query_vector).sum(axis=1)
            for i in np.lexsort((candidates, -scores))[:k]:
                yield query_id, ids[candidates[i]], scores[i], (ranks[i] + 1) / size

    def search(queries: pa.Table, shard: pa.Table) -> pa.Table:
        rows = np.fromiter(
            iter_neighbours(queries, shard) if len(queries) and len(shard) else (),
            result_dtype,
        )
        return pa.table({name: rows[name] for name in result_dtype.names})

    return search


def _nearest_pivots(pivots: np.ndarray, prefix: int) -> Column:
    """Return the indices of the pivots nearest to `vector`, nearest first, as 16-bit integers."""

    def rank_pivots(packed: pa.Array) -> pa.Array:
        vectors = from_binary(packed, np.float64)[0].reshape(len(packed), -1)
        batches = np.array_split(vectors, len(vectors) // _VECTOR_BATCH_SIZE + 1)
        orders = [
            np.argsort(-batch @ pivots.T, axis=1)[:, :prefix].astype(np.uint16)
            for batch in batches
        ]
        return to_binary(*flatten_matrix(np.vstack(orders)))

    return apply_kernel(lambda: rank_pivots, col("vector"), "binary")


def _farthest_point_sample(candidates: np.ndarray, n_samples: int) -> np.ndarray:
    """Greedily select up to `n_samples` vectors, each the farthest from those already selected."""
    selected = []
    max_similarity = np.full(len(candidates), -np.inf, np.float32)
    for _ in range(min(n_samples, len(candidates))):
        selected.append(max_similarity.argmin())
        np.maximum(
            max_similarity, candidates @ candidates[selected[-1]], max_similarity
        )
        max_similarity[selected[-1]] = np.inf
    return candidates[selected]
