"""Join large tables to smaller ones when join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.frames import column, estimate_size_bytes
from loadwright.workspace import pin

# A key is hot if it may account for this fraction of rows, giving at most 1 / fraction hot keys.
HOT_KEY_FRACTION = 0.005

# Maximum size of the Bloom filter on a batch's keys, in 64-bit words (32 MB).
MAX_FILTER_WORDS = 1 << 22

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def measure_for_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame to use and whether it is within the session's broadcast threshold.

    Spark estimates an aggregate's size from its input and only corrects this after also shuffling
    the other side of the join. A DataFrame that looks too large is therefore materialized and
    measured.
    """
    threshold = _get_broadcast_threshold(df)
    estimated_bytes = estimate_size_bytes(df)
    if threshold < 0 or estimated_bytes <= threshold:
        return df, estimated_bytes <= threshold
    df = pin(df)
    return df, measure_size_bytes(df) <= threshold


def measure_size_bytes(df: DataFrame) -> int:
    """Measure a DataFrame's size in bytes by scanning its rows."""
    return df.agg(_total_bytes(df)).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the broadcast threshold."""
    df, can_broadcast = measure_for_broadcast(df)
    return broadcast(df) if can_broadcast else df


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table, avoiding skew from hot keys.

    The lookup is broadcast if it is within the threshold. Otherwise, one scan detects the hot keys;
    their fact rows are salted and only their lookup rows are replicated to every salt. Pass
    `keys_from` to run that scan on a cheaper DataFrame with the same keys as `fact_df`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how}")
    lookup_df, can_broadcast = measure_for_broadcast(lookup_df)
    if can_broadcast:
        return fact_df.join(broadcast(lookup_df), list(keys), how)

    key_hash = xxhash64(*map(column, keys))
    hashes_df = (fact_df if keys_from is None else keys_from).select(
        key_hash.alias("key_hash")
    )
    is_hot = key_hash.isin(
        hashes_df.freqItems(["key_hash"], HOT_KEY_FRACTION).first()[0]
    )
    num_salts = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = fact_df.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    # Cast the lookup keys, since equal values only hash the same if their types match.
    cast_df = lookup_df.withColumns(
        {k: column(k).try_cast(fact_df.schema[k].dataType) for k in keys}
    )
    replicated_df = cast_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter existing rows by a batch's keys without shuffling them. False positives may remain.

    If the first key is an integer, its range in the batch is pushed down for file skipping. Keys
    within the broadcast threshold are matched exactly; otherwise a bounded-size Bloom filter is
    used. The downstream join then scales with the batch rather than the table.
    """
    keys_df = batch_df.select(*map(column, keys))
    first_key = column(keys[0])
    agg_exprs = _total_bytes(keys_df), count("*"), F.min(first_key), F.max(first_key)
    size_bytes, row_count, min_key, max_key = keys_df.agg(*agg_exprs).first()
    if isinstance(min_key, int):
        existing_df = existing_df.filter(first_key.between(min_key, max_key))
    if size_bytes <= _get_broadcast_threshold(keys_df):
        return existing_df.join(broadcast(keys_df), list(keys), "left_semi")

    key_hash = xxhash64(
        *(column(key).try_cast(existing_df.schema[key].dataType) for key in keys)
    )
    word_index = pmod(
        shiftright(key_hash, 24), lit(min(row_count // 4 + 1, MAX_FILTER_WORDS))
    )
    bit_positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return existing_df.join(broadcast(bloom_df), may_match, "left_semi")


def _total_bytes(df: DataFrame) -> Column:
    """Build an aggregate that sums row sizes: 16 bytes per column plus variable-length data."""
    variable_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    row_bytes = lit(16 * len(df.columns))
    if variable_cols:
        row_bytes += octet_length(struct(*map(column, variable_cols)).cast("string"))
    return coalesce(F.sum(row_bytes), lit(0))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
