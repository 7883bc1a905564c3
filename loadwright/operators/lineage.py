"""Trace each version to its root by following parent pointers.

A parent's id is always smaller than its child's, so sorting by id co-locates most of a chain and
edges within each sorted batch can be resolved locally. This leaves a much smaller graph of
cross-batch edges, which is resolved recursively with one pointer-doubling join per level. The
recursion depth is therefore at most logarithmic in the length of the longest chain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from loadwright.frames import column
from loadwright.operators.joins import join_lookup
from loadwright.workspace import pin


def trace_to_roots(
    edges_df: DataFrame, keys: Sequence[str], node_col: str, parent_col: str
) -> DataFrame:
    """Return each node's `root` and `depth` (the number of edges to the root).

    `edges_df` must have one row per combination of non-null `keys` and integer `node_col`.
    `parent_col` must be null or reference an existing node with the same keys and a smaller id.
    """
    has_parent = column(parent_col).isNotNull()
    pointers_df = edges_df.select(
        *map(column, keys),
        column(node_col).alias("node"),
        coalesce(column(parent_col), column(node_col)).alias("ancestor"),
        has_parent.cast("bigint").alias("depth"),
        (~has_parent).alias("at_root"),
    )
    return _resolve_roots(pointers_df, list(keys)).select(
        *map(column, keys),
        col("node").alias(node_col),
        col("ancestor").alias("root"),
        "depth",
    )


def _resolve_roots(pointers_df: DataFrame, keys: list[str]) -> DataFrame:
    def resolve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_resolve_within_batch(batch, keys) for batch in batches)

    sorted_df = pointers_df.repartitionByRange(*keys, "node").sortWithinPartitions(
        *keys, "node"
    )
    pointers_df = pin(sorted_df.mapInPandas(resolve_batches, pointers_df.schema))
    unresolved_df = pointers_df.where(~col("at_root"))
    if unresolved_df.isEmpty():
        return pointers_df

    target_keys_df = unresolved_df.select(
        *keys, col("ancestor").alias("node")
    ).distinct()
    targets_df = pin(pointers_df.join(target_keys_df, [*keys, "node"], "left_semi"))
    return _advance_pointers(
        pointers_df,
        _resolve_roots(_advance_pointers(targets_df, targets_df, keys), keys),
        keys,
    )


def _advance_pointers(
    pointers_df: DataFrame, targets_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Advance each unresolved pointer to its ancestor's ancestor."""
    next_hop = struct("ancestor", "depth", "at_root").alias("onward")
    hops_df = targets_df.select(*keys, col("node").alias("ancestor"), next_hop)
    advanced_df = join_lookup(
        pointers_df.where(~col("at_root")), hops_df, [*keys, "ancestor"], "inner"
    )
    depth = (col("depth") + col("onward.depth")).alias("depth")
    advanced_df = advanced_df.select(
        *keys, "node", "onward.ancestor", depth, "onward.at_root"
    )
    return pointers_df.where("at_root").unionByName(advanced_df)


def _resolve_within_batch(batch: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Apply pointer doubling until every pointer reaches a root or a node outside the batch."""
    nodes = pd.MultiIndex.from_frame(batch[[*keys, "node"]])
    target_idx = nodes.get_indexer(pd.MultiIndex.from_frame(batch[[*keys, "ancestor"]]))
    ancestor, depth, at_root = (
        batch[name].to_numpy(copy=True) for name in ("ancestor", "depth", "at_root")
    )
    if (ancestor >= batch["node"].to_numpy())[~at_root].any():
        raise ValueError("a parent must be smaller than its node")
    while (active := np.flatnonzero(~at_root & (target_idx >= 0))).size:
        hop = target_idx[active]
        depth[active] += depth[hop]
        ancestor[active], at_root[active], target_idx[active] = (
            ancestor[hop],
            at_root[hop],
            target_idx[hop],
        )
    return batch.assign(ancestor=ancestor, depth=depth, at_root=at_root)
