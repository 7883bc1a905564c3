"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are shuffled with a seed and treated as a circular token sequence, split
into fixed-size blocks. Blocks are allocated to sources by highest quotient, one shard at a time, so
every shard has integer quotas close to the weights. Each source fills its quotas with consecutive
blocks from a seeded offset, wrapping around if needed. This truncates at most two of its documents.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    call_function,
    col,
    element_at,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loadwright.frames import column, create_small_dataframe
from loadwright.llm.frames import unique_column_name
from loadwright.llm.words import WORD, word_count
from loadwright.workspace import stored

# A source-to-weight mapping, or a function that takes all source names (sorted by code point,
# null last) and returns their weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

# Block size defaults to the training sequence length, unless the smallest target requires less.
_LONGEST_BLOCK, _FEWEST_BLOCKS = 2048, 500

_QUOTA_SCHEMA = (
    "source string, source_no int, source_size bigint, target double, block_size bigint,"
    " first_token bigint, shard_blocks array<bigint>, shard_ends array<bigint>"
)


def allocate_capped_targets(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate `total` by weight, redistributing excess over a cap to any entries with capacity."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - targets[~is_active].sum()
        targets[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def sainte_lague(votes: np.ndarray, seats: int, caps: np.ndarray) -> np.ndarray:
    """Allocate seats by highest quotient `votes / (2 * allocated + 1)`, up to each party's cap.

    Ties go to the lowest index. Each party starts with its guaranteed seats, so the running time
    does not depend on the number of seats.
    """
    caps = np.where(votes > 0, caps, 0)
    seats = min(seats, int(caps.sum()))
    shares = allocate_capped_targets(votes, caps, max(seats - len(votes), 0))
    allocated = np.floor(shares).astype(np.int64)
    heap = [
        (-votes[i] / (2 * allocated[i] + 1), i)
        for i in np.flatnonzero(allocated < caps)
    ]
    heapq.heapify(heap)
    for _ in range(seats - int(allocated.sum())):
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, (-votes[party] / (2 * allocated[party] + 1), party))
    return allocated


def plan_quotas(
    source_sizes: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_repeats: int = 1,
    block_size: int | None = None,
    shards: int = 16,
    seed: int = 0,
    max_quotas: int = 2_000_000,
) -> DataFrame:
    """Compute a token target and integer per-shard block quotas from each `source` and `size`.

    The mix has `total_share` times the total token count and uses no token more than `max_repeats`
    times. Sources without a weight get a zero quota. Blocks default to 2,048 tokens, or fewer if a
    block would exceed 0.2% of a target. The plan is computed on the driver and broadcast, so the
    number of sources times `shards` must not exceed `max_quotas`.
    """
    max_sources = max_quotas // shards
    rows = (
        source_sizes.orderBy(col("source").asc_nulls_last())
        .limit(max_sources + 1)
        .collect()
    )
    if len(rows) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them or raise max_quotas"
        )
    names = [row["source"] for row in rows]
    sizes = np.array([row["size"] for row in rows], np.int64)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    source_weights = np.array(source_weights, float)
    if not np.all(np.isfinite(source_weights) & (source_weights >= 0)):
        raise ValueError("weights must be finite and not negative")

    targets = allocate_capped_targets(
        source_weights, max_repeats * sizes, total_share * sizes.sum()
    )
    min_target = targets.min(where=targets > 0, initial=_LONGEST_BLOCK * _FEWEST_BLOCKS)
    block_tokens = block_size or max(1, int(min_target // _FEWEST_BLOCKS))
    n_blocks = round(targets.sum() / block_tokens)
    caps = max_repeats * sizes // block_tokens
    # Allocations never shrink as the total grows (house monotonicity), so per-shard quotas are the
    # differences between consecutive cumulative allocations.
    cumulative_blocks = [n_blocks * shard // shards for shard in range(shards + 1)]
    allocated = np.stack(
        [sainte_lague(targets, n, caps) for n in cumulative_blocks], axis=1
    )
    quotas = []
    for i, name in enumerate(names):
        start = block_tokens * random.Random(f"{seed}:{name}").randrange(
            max(sizes[i] // block_tokens, 1)
        )
        shard_fields = (
            np.diff(allocated[i]).tolist(),
            (block_tokens * allocated[i, 1:]).tolist(),
        )
        quotas.append(
            (
                name,
                i,
                int(sizes[i]),
                float(targets[i]),
                block_tokens,
                start,
                *shard_fields,
            )
        )
    return create_small_dataframe(source_sizes.sparkSession, quotas, _QUOTA_SCHEMA)


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Annotate each document with its sampled token spans. `options` are passed to `Mix.plan`.

    Adds or overwrites `size`, `source_size`, `target`, `taken` (sampled token count, including
    repeats) and `spans` (the document's sampled token ranges, each with its shard).

    Null is treated as a regular source. A null size, or a null or empty text, counts as 0 tokens
    and is never sampled. Long documents span several blocks. Duplicate rows and rows with null ids
    are separate documents. The result depends only on the rows and the seed, not on partitioning.
    """
    return Mix.plan(docs, weights, **options).with_spans(docs)


def sample_mixed_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the `mix_sources` sample as whole documents, with one row per sampled copy.

    The input columns are preserved. The few partially sampled documents are rounded to the nearest
    number of copies. Only the two buckets where a source's sampled range starts and ends are
    shuffled. In any other bucket, all documents have the same copy count, computed during the scan.
    """
    mix = Mix.plan(docs, weights, **options)
    position = col("place")
    first = col("first_stretch")
    last = col("last_stretch")
    df = docs.filter(mix.has_tokens).select(
        struct("*").alias("row"), mix.place.alias("place")
    )
    df = df.join(broadcast(mix.cuts()), position["source"].eqNullSafe(col("source")))
    bucket = position["stretch"]
    copies = col("laps") + (bucket < last).cast("int") - (bucket < first).cast("int")
    non_boundary_docs = df.filter(~bucket.isin(first, last)).select(
        inline(array_repeat("row", copies))
    )

    original_col = unique_column_name(docs, "_original")
    boundary_docs = df.filter(bucket.isin(first, last)).select(
        "row.*", col("row").alias(original_col)
    )
    rounded_copies = F.round(try_divide("taken", "size")).cast("int")
    return non_boundary_docs.union(
        mix.with_spans(boundary_docs).select(
            inline(array_repeat(original_col, rounded_copies))
        )
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan with each document's position within its source and the per-source quotas.

    Token offsets are a two-level prefix sum over hash buckets (the `stretch` column), which keeps
    both the documents per bucket and the buckets per source small.
    """

    place: Column
    size: Column
    has_tokens: Column
    stretches: DataFrame
    quotas: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: Weights,
        *,
        size: Column | None = None,
        source_column: str = "source",
        id_column: str = "doc_id",
        seed: int = 0,
        **quota_options,
    ) -> Mix:
        """Count tokens per source and allocate blocks. `quota_options` are passed to `plan_quotas`.

        `size` is a document's token count and defaults to the word count of `text`.
        """
        if size is None:
            size = word_count(col("text"))
            has_tokens = col("text").rlike(WORD)
        else:
            size = greatest(size.cast("bigint"), lit(0))
            has_tokens = size > 0
        n_buckets = math.isqrt(docs.count()) + 1
        id_hash = xxhash64(lit(seed), column(id_column))
        position = struct(
            column(source_column).cast("string").alias("source"),
            shiftright(shiftrightunsigned(id_hash, 32) * n_buckets, 32).alias(
                "stretch"
            ),
            shiftrightunsigned(id_hash, 1).alias("draw"),
            column(id_column).alias("id"),
        )
        doc_sizes = docs.select(position.alias("place"), size.alias("size"))
        total = F.sum("size")
        bucket_sizes = stored(
            doc_sizes.groupBy("place.source", "place.stretch").agg(total.alias("size"))
        )
        source_sizes = bucket_sizes.groupBy("source").agg(total.alias("size"))
        start = total.over(Window.partitionBy("source").orderBy("stretch")) - col(
            "size"
        )
        quotas = plan_quotas(source_sizes, weights, seed=seed, **quota_options)
        return cls(
            position, size, has_tokens, bucket_sizes.withColumn("start", start), quotas
        )

    def with_spans(self, docs: DataFrame) -> DataFrame:
        """Add the `mix_sources` columns to all planned documents or to complete buckets of them."""
        doc_col, plan_col, bucket_col, offset_col = (
            unique_column_name(docs, name)
            for name in ("_doc", "_plan", "_stretch", "_before")
        )
        bucket_offsets = self.stretches.select(
            struct("source", "stretch").alias(bucket_col),
            col("start").alias(offset_col),
        )
        df = docs.withColumn(doc_col, self.place.withField("size", self.size))
        df = df.withColumn(
            bucket_col, struct(f"{doc_col}.source", f"{doc_col}.stretch")
        )
        df = df.join(bucket_offsets, bucket_col)
        size = col(doc_col)["size"]
        bucket_window = Window.partitionBy(bucket_col).orderBy(
            f"{doc_col}.draw", f"{doc_col}.id", size
        )
        running_total = F.sum(size).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        df = df.withColumn(offset_col, col(offset_col) + running_total - size).join(
            broadcast(self.quotas.select(struct("*").alias(plan_col))),
            col(doc_col)["source"].eqNullSafe(col(plan_col)["source"]),
        )
        output_columns = {
            "size": size,
            "source_size": col(plan_col)["source_size"],
            "target": col(plan_col)["target"],
            "spans": _shard_spans(col(offset_col), size, col(plan_col)),
        }
        zero = lit(0).cast("bigint")
        sampled_tokens = aggregate(
            "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
        )
        return (
            df.withColumns(output_columns)
            .withColumn("taken", sampled_tokens)
            .drop(doc_col, plan_col, bucket_col, offset_col)
        )

    def cuts(self) -> DataFrame:
        """Return the boundary buckets (`first_stretch`, `last_stretch`) of each non-empty `source`.

        `laps` is the number of times the sampled range wraps around the source's token sequence.
        The result has no more rows than `quotas`.
        """
        plan, start = col("plan"), col("start")
        quotas = broadcast(self.quotas.select(struct("*").alias("plan")))
        nonempty_buckets = self.stretches.filter(col("size") > 0)
        nonempty_buckets = nonempty_buckets.join(
            quotas, col("source").eqNullSafe(plan["source"])
        )
        end = plan["first_token"] + element_at(plan["shard_ends"], -1)

        def find_bucket(token_offset: Column) -> Column:
            return F.max(when(start <= token_offset, col("stretch")))

        return stored(
            nonempty_buckets.groupBy("source").agg(
                find_bucket(plan["first_token"]).alias("first_stretch"),
                find_bucket(end % plan["source_size"]).alias("last_stretch"),
                F.max(call_function("div", end, plan["source_size"]))
                .cast("int")
                .alias("laps"),
            )
        )


def _shard_spans(offset: Column, size: Column, plan: Column) -> Column:
    """Intersect a document's token range with each shard's range, for every epoch of its source."""
    shard_ends = plan["shard_ends"]
    source_size = plan["source_size"]
    start = offset - plan["first_token"]
    doc_starts = sequence(
        start, greatest(start, element_at(shard_ends, -1)), source_size
    )

    def get_epoch_spans(doc_start: Column) -> Column:
        def clip_to_shard(shard_end: Column, shard: Column) -> Column:
            shard_start = shard_end - plan["shard_blocks"][shard] * plan["block_size"]
            return struct(
                shard.alias("shard"),
                greatest(shard_start - doc_start, lit(0)).alias("start"),
                least(shard_end - doc_start, size).alias("end"),
            )

        return F.filter(
            transform(shard_ends, clip_to_shard),
            lambda span: span["end"] > span["start"],
        )

    return when(size > 0, flatten(transform(doc_starts, get_epoch_spans))).otherwise(
        array()
    )
