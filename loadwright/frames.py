"""Shared DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.sqltext import quote_name

_MIN_SPLIT_BYTES = 4 << 20


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, even if the name contains dots."""
    return col(quote_name(name))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but block predicate pushdown through expensive expressions.

    Spark pushes a filter below a projection by inlining the expressions, so a line would be
    re-parsed for every field in the predicate. A single-row generator acts as a pushdown barrier.
    """
    df = df.withColumns(dict(columns))
    other_columns = [column(name) for name in df.columns if name not in columns]
    return df.select(
        *other_columns, stack(lit(1), *map(column, columns)).alias(*columns)
    )


def union_all(dfs: Iterable[DataFrame], *, ragged: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    With `ragged`, missing columns and nested fields are filled with null.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=ragged), dfs
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input is too small for one split per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < parallelism * _MIN_SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows, such as a job's counts."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
