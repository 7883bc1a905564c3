"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, shiftrightunsigned, xxhash64

from loadwright.llm.arrays import SLICE_BYTES, bounded_slices

Kernel = Callable[[pa.Array], pa.Array]

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    temp_name = unique_column_name(df, "_fields")
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `SLICE_BYTES`, unless the user has configured a size.

    Each batch is copied off-heap several times during transfer to Python. At the default of
    64 MB, text columns use hundreds of megabytes per core.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES * 9 // 10))


def apply_kernel(
    kernel_factory: Callable[[], Kernel], input_col: Column, result_type: str
) -> Column:
    """Apply a kernel to a column as an Arrow UDF, in slices of bounded size.

    Each task calls `kernel_factory` once, so the kernel can reuse lookup tables and caches.
    """

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for row_slice in bounded_slices(batch):
                yield kernel(batch[row_slice])
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        del kernel
        pa.default_memory_pool().release_unused()

    configure_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not inline it into filters and evaluate it twice.
    return arrow_udf(map_slices, result_type).asNondeterministic()(input_col)


def bounded_sample(df: DataFrame, key: Column, size: int, seed: int = 0) -> DataFrame:
    """Sample at most `size` rows by key hash, independently of partitioning."""
    key_hash = hash_to_unit_interval(key, seed)
    # Pre-filter so that each task does not contribute `size` rows to the global limit.
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash < fraction).orderBy(key_hash, key).limit(size)


def hash_to_unit_interval(key: Column, seed: int) -> Column:
    """Hash a key to a double in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)
