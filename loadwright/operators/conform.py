"""Conform DataFrames to a schema using lenient coercion or strict row-level validation.

Strict validation returns typed columns plus `reject_reason`, which is null for valid rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_trunc,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.frames import column, with_columns_no_pushdown
from loadwright.functions import numbers, temporal
from loadwright.functions.text import empty_to_null, strip_whitespace
from loadwright.schema import SchemaError

REJECT_REASON = "reject_reason"

_FLOAT_TYPES = (DoubleType, FloatType)


def ensure_columns(
    rows: DataFrame, columns: StructType | Sequence[str], *, match: bool = False
) -> DataFrame:
    """Add missing columns as nulls. If `match` is set, select only `columns`, in order.

    Missing columns specified by name only default to string type.
    """
    if not isinstance(columns, StructType):
        columns = StructType([StructField(name, StringType()) for name in columns])
    existing = {name.lower() for name in rows.columns}
    missing = [field for field in columns if field.name.lower() not in existing]
    rows = rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )
    return (
        rows.select(*[column(name).alias(name) for name in columns.names])
        if match
        else rows
    )


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, _FLOAT_TYPES)
    ]
    return rows.withColumns(
        {name: numbers.not_nan(column(name)) for name in float_cols}
    )


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    *,
    match: bool = False,
    whole_seconds: bool = False,
) -> DataFrame:
    """Coerce columns to the types in `schema` and add missing columns, without dropping rows.

    Strings are trimmed, and empty strings become null. Integer columns accept any whole number.
    NaN and unparseable values become null without affecting other values.
    """
    rows = ensure_columns(rows, schema, match=match)
    source_types = {field.name.lower(): field.dataType for field in rows.schema}
    coerced = {}
    for field in schema:
        value = _coerce(
            column(field.name), source_types[field.name.lower()], field.dataType
        )
        coerced[field.name] = (
            _truncate_to_seconds(value, field.dataType) if whole_seconds else value
        )
    return rows.withColumns(coerced)


def validate_text_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Strictly parse string columns to the types in `schema` and add `reject_reason`.

    The reason identifies the first field that is unparseable, or null but not nullable. An
    existing reject reason takes precedence.
    """
    return _convert_and_validate(
        rows, schema, lambda field: parse_as(column(field.name), field.dataType)
    )


def validate_typed_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Validate typed columns against `schema` by name and add `reject_reason`.

    Missing columns are added as nulls. A row is rejected if a value does not fit its declared type.
    """
    rows = ensure_columns(rows, schema)
    source_types = {field.name.lower(): field.dataType for field in rows.schema}

    def convert(field: StructField) -> Column:
        source_type = source_types[field.name.lower()]
        value = column(field.name)
        return (
            value
            if source_type == field.dataType
            else _coerce(value, source_type, field.dataType)
        )

    return _convert_and_validate(rows, schema, convert)


def good_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def bad_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their reject reason."""
    return validated_df.filter(col(REJECT_REASON).isNotNull())


def valid_rows_or_fail(validated_df: DataFrame) -> DataFrame:
    """Like `good_rows`, but fail the job on the first rejected row. Needs no extra scan."""
    reason = col(REJECT_REASON)
    error = raise_error(concat(lit("bad row: "), reason))
    return validated_df.filter(when(reason.isNull(), True).otherwise(error)).drop(
        REJECT_REASON
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Strictly parse a string as `data_type`, or return null. `TimestampType` input assumes UTC."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return numbers.parse_integer(text, data_type.simpleString())
    if isinstance(data_type, FractionalType):
        return numbers.parse_decimal(text, data_type.simpleString())
    if isinstance(data_type, BooleanType):
        return text.try_cast("boolean")
    if isinstance(data_type, DateType):
        return temporal.parse_date(text)
    if isinstance(data_type, TimestampNTZType):
        return temporal.parse_datetime(text, allow_date=True)
    if isinstance(data_type, TimestampType):
        return temporal.utc_ntz_to_timestamp(
            temporal.parse_datetime(text, allow_date=True)
        )
    raise SchemaError(f"a text field cannot be read as {data_type.simpleString()}")


def _convert_and_validate(
    rows: DataFrame, schema: StructType, convert: Callable[[StructField], Column]
) -> DataFrame:
    temp_names = {field.name: f"_typed_{i}" for i, field in enumerate(schema)}
    reasons = [col(REJECT_REASON)] if REJECT_REASON in rows.columns else []
    for field in schema:
        raw = column(field.name)
        typed = col(temp_names[field.name])
        null_reason = None if field.nullable else f"missing {field.name}"
        reasons.append(
            when(raw.isNull(), null_reason).when(
                typed.isNull(), f"invalid {field.name}"
            )
        )
    converted_df = rows.withColumns(
        {temp_names[field.name]: convert(field) for field in schema}
    )
    typed_cols = {name: col(temp_name) for name, temp_name in temp_names.items()}
    validated_df = with_columns_no_pushdown(
        converted_df, {**typed_cols, REJECT_REASON: coalesce(*reasons)}
    )
    return validated_df.drop(*temp_names.values())


def _coerce(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, TimestampType) and source_type != target_type:
        return _coerce(
            temporal.timestamp_to_utc_ntz(value), TimestampNTZType(), target_type
        )
    if isinstance(source_type, _FLOAT_TYPES):
        value = numbers.not_nan(value)
    if isinstance(target_type, StringType):
        return empty_to_null(strip_whitespace(value.cast("string")))
    if isinstance(target_type, IntegralType) and isinstance(source_type, StringType):
        return numbers.parse_whole_number(value, target_type.simpleString())
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        return when(value % 1 == 0, value.try_cast(target_type))
    if isinstance(target_type, TimestampType) and source_type != target_type:
        return _to_timestamp(value, source_type)
    if isinstance(target_type, _FLOAT_TYPES) and isinstance(source_type, StringType):
        return numbers.not_nan(value.try_cast(target_type))
    return value if source_type == target_type else value.try_cast(target_type)


def _to_timestamp(value: Column, source_type: DataType) -> Column:
    if isinstance(source_type, NumericType):
        return value.try_cast("timestamp")
    as_utc = temporal.utc_ntz_to_timestamp(value.try_cast("timestamp_ntz"))
    if not isinstance(source_type, StringType):
        return as_utc
    has_timezone = value.rlike(r":[0-9.]++\s*+[A-Za-z+-]")
    return when(has_timezone, value.try_cast("timestamp")).otherwise(as_utc)


def _truncate_to_seconds(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return temporal.floor_time(value, timedelta(seconds=1))
    if isinstance(data_type, TimestampType):
        return date_trunc("second", value)
    return value
