"""Running a caller's own Python over a table, and chains of steps with declared types.

Rows cross to Python in Arrow batches. The caller's code sees plain values: null is None, NaN stays
NaN and 64-bit integers stay exact.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from loadwright.frames import column
from loadwright.schema import SchemaError

OUTPUT_BATCH_ROWS = 10_000

Transform = Callable[..., DataFrame]


def map_rows(
    rows: DataFrame,
    function: Callable[..., Any],
    inputs: Sequence[str],
    output: str,
    data_type: str,
    **parameters: Any,
) -> DataFrame:
    """Add the column `output` as `function(*inputs, **parameters)` of each row."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def apply(*columns: pa.Array) -> pa.Array:
        arguments = zip(*(values.to_pylist() for values in columns))
        return pa.array([function(*row, **parameters) for row in arguments], arrow_type)

    return rows.withColumn(output, arrow_udf(apply, data_type)(*map(column, inputs)))


def expand_rows(
    rows: DataFrame,
    function: Callable[..., Iterable[Sequence[Any]]],
    inputs: Sequence[str],
    outputs: str,
    **parameters: Any,
) -> DataFrame:
    """Repeat each row once for every tuple that `function(*inputs, **parameters)` yields.

    The tuples fill the new columns `outputs` (DDL). Results leave in batches of bounded size, so
    one row may yield more than fits into memory.
    """
    added = StructType.fromDDL(outputs)
    added_fields = to_arrow_schema(added)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arguments = zip(*(batch.column(name).to_pylist() for name in inputs))
            results = (
                (place, *result)
                for place, row in enumerate(arguments)
                for result in function(*row, **parameters)
            )
            while chunk := list(islice(results, OUTPUT_BATCH_ROWS)):
                places, *columns = zip(*chunk, strict=True)
                expanded = batch.take(pa.array(places))
                for field, values in zip(added_fields, columns, strict=True):
                    expanded = expanded.append_column(
                        field, pa.array(values, field.type)
                    )
                yield expanded

    return rows.mapInArrow(expand, StructType([*rows.schema, *added]))


def typed_transform(takes: str, gives: str) -> Callable[[Transform], Transform]:
    """Declare the columns (DDL) that a chain of steps needs and promises.

    Both are checked when the chain is applied, before any row is read. Other columns may be there.
    """

    def decorate(chain: Transform) -> Transform:
        @functools.wraps(chain)
        def checked(rows: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
            _require_columns(rows, takes, f"the input of {chain.__name__}")
            result = chain(rows, *args, **kwargs)
            _require_columns(result, gives, f"the output of {chain.__name__}")
            return result

        return checked

    return decorate


def _require_columns(rows: DataFrame, ddl: str, role: str) -> None:
    found = dict(rows.dtypes)
    for field in StructType.fromDDL(ddl):
        expected = field.dataType.simpleString()
        actual = found.get(field.name, "missing")
        if actual != expected:
            raise SchemaError(
                f"{role} needs {field.name} as {expected}, but it is {actual}"
            )
