"""L2-normalized float64 embeddings, whose dot product equals their cosine similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, size, xxhash64

from loadwright.frames import column
from loadwright.llm.arrays import flatten_matrix, to_binary
from loadwright.llm.frames import apply_kernel
from loadwright.workspace import stored


@dataclass(frozen=True)
class UnitVectors:
    """A materialized DataFrame of unique `id` and packed `vector`, with count and dimensions."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        vector_column: str,
        dimensions: int | None = None,
    ) -> UnitVectors:
        """L2-normalize the valid vectors in a DataFrame.

        A valid vector is nonzero, has a non-null id and has `dimensions` components (by default
        the most common size), all finite. Rows are deduplicated by id deterministically.
        """
        vector = column(vector_column).cast("array<double>")
        df = df.select(
            column(id_column).cast("bigint").alias("id"), vector.alias("vector")
        )
        if dimensions is None:
            size_counts = (
                df.groupBy(size("vector").alias("size")).count().filter("size > 0")
            )
            most_common = size_counts.orderBy(desc("count"), desc("size")).first()
            dimensions = most_common["size"] if most_common else 1
        candidates = df.filter(col("id").isNotNull() & (size("vector") == dimensions))
        unit_vector = apply_kernel(lambda: _l2_normalize, col("vector"), "binary")
        valid_df = candidates.withColumn("vector", unit_vector).dropna()
        deduplicated = stored(
            valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
        )
        return cls(deduplicated, deduplicated.count(), dimensions)


def shard_by_id(n_shards: int) -> Column:
    """Assign shards by hashing `id`, so clusters of similar vectors do not cause skew."""
    return pmod(xxhash64("id"), lit(n_shards)).cast("int")


def _l2_normalize(vectors: pa.Array) -> pa.Array:
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    with np.errstate(invalid="ignore"):
        # Scale by the largest absolute component first to avoid overflow or underflow in the norm.
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return pc.if_else(
        np.isfinite(matrix).all(axis=1), to_binary(*flatten_matrix(matrix)), None
    )
