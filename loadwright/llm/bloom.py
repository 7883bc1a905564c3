"""A blocked Bloom filter built from DataFrame operations, and a join that prefilters with it."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from loadwright.frames import column
from loadwright.llm.frames import unique_column_name
from loadwright.operators.joins import join_lookup, measure_for_broadcast
from loadwright.workspace import stored

# A block is one cache line of eight 64-bit words, and a key sets one bit in each.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set that allows false positives but no false negatives.

    All bits for a key are in one block, so a membership test is one lookup in a broadcast table.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, keys: DataFrame, *, bits_per_key: float = 16, max_bytes: int = 32 << 20
    ) -> BlockedBloomFilter:
        """Build a filter from the first column of `keys`.

        The false positive rate is 0.1% at 16 bits per key. The bit array is capped at `max_bytes`;
        beyond that, more keys only increase the false positive rate.
        """
        required_blocks = math.ceil(keys.count() * bits_per_key / _BLOCK_BITS)
        n_blocks = max(1, min(required_blocks, 8 * max_bytes // _BLOCK_BITS))
        key = column(keys.columns[0])
        blocks = keys.groupBy(_block(key, n_blocks).alias("block")).agg(
            array(*map(bit_or, _bits(key))).alias("words")
        )
        return cls(stored(blocks), n_blocks)

    def possible_hits(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key may be in the filter. `key` must match the filter's key type."""
        return self._where(df, key, True)

    def certain_misses(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key is definitely absent: the complement of `possible_hits`."""
        return self._where(df, key, False)

    def _where(self, df: DataFrame, key: Column, keep_hits: bool) -> DataFrame:
        block_col = unique_column_name(df, "_block")
        words_col = unique_column_name(df, "_words")
        blocks = broadcast(self.blocks.toDF(block_col, words_col))
        probed = df.join(blocks, _block(key, self.n_blocks) == col(block_col), "left")
        bit_checks = [
            col(words_col)[i].bitwiseAND(mask) != 0 for i, mask in enumerate(_bits(key))
        ]
        might_contain = coalesce(reduce(lambda a, b: a & b, bit_checks), lit(False))
        return probed.filter(might_contain == keep_hits).drop(block_col, words_col)


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Join like `join_lookup`, optimized for a materialized lookup table that few rows match.

    If the lookup is too large to broadcast, a Bloom filter on the join key limits the shuffle to
    rows that may match.
    """
    lookup, can_broadcast = measure_for_broadcast(lookup)
    if can_broadcast:
        joined = df.join(broadcast(lookup), key, how)
    else:
        bloom = BlockedBloomFilter.build(
            lookup.select(column(key).cast(df.schema[key].dataType))
        )
        joined = join_lookup(bloom.possible_hits(df, column(key)), lookup, [key], how)
        if how in ("left", "left_anti"):
            unmatched = bloom.certain_misses(df, column(key))
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.select(*map(column, dict.fromkeys([*df.columns, *joined.columns])))


def _block(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bits(key: Column) -> list[Column]:
    """Return the key's single-bit mask for each word, each from six bits of a second hash."""
    second_hash = xxhash64(key, lit(1))
    one = lit(1).cast("bigint")
    positions = [
        shiftright(second_hash, 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    ]
    return [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
