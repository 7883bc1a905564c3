"""Serialization of table schemas to and from JSON field lists (`[{name, type, mode}]`)."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.storage import read_small_text, write_small_text

# Maps scalar field type names to Spark data types.
FIELD_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "DATETIME": TimestampNTZType(),
}
MODES = ("NULLABLE", "REQUIRED", "REPEATED")

FieldList = Sequence[Mapping[str, Any]]


class SchemaError(ValueError):
    """Raised when a field list is invalid or data does not match the declared types."""


def from_field_list(fields: str | FieldList) -> StructType:
    """Build a schema from a field list or its JSON string. Type and mode are case-insensitive.

    In addition to the scalar types, supports `BYTES`, `NUMERIC` with `precision` and `scale`, and
    `RECORD` with nested `fields`.
    """
    if isinstance(fields, str):
        try:
            fields = json.loads(fields)
        except json.JSONDecodeError as error:
            raise SchemaError(
                f"the field list is not complete JSON: {error}"
            ) from error
    if not isinstance(fields, (list, tuple)):
        raise SchemaError("a field list must be a JSON list")
    schema = StructType([_to_spark_field(field) for field in fields])
    if len({name.lower() for name in schema.names}) < len(schema):
        raise SchemaError(f"a field name is repeated in {schema.names}")
    return schema


def to_field_list(schema: StructType) -> list[dict[str, Any]]:
    """Convert a schema to a field list accepted by `from_field_list` and the load jobs."""
    fields = []
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            data_type = field.dataType.elementType
            mode = "REPEATED"
        else:
            data_type = field.dataType
            mode = "NULLABLE" if field.nullable else "REQUIRED"
        fields.append({"name": field.name, **_describe_type(data_type), "mode": mode})
    return fields


def read_field_list(path: str) -> StructType:
    """Load a schema from a field list file."""
    return from_field_list(read_small_text(path))


def write_field_list(schema: StructType, path: str) -> None:
    """Save a schema as a field list file."""
    write_small_text(path, json.dumps(to_field_list(schema), indent=2))


def _to_spark_field(field: Any) -> StructField:
    if not isinstance(field, Mapping) or not isinstance(field.get("name"), str):
        raise SchemaError(f"a field needs a name: {field!r}")
    mode = str(field.get("mode") or "NULLABLE").upper()
    if mode not in MODES:
        raise SchemaError(
            f"field {field['name']} has the unknown mode {field['mode']!r}"
        )
    data_type = _to_spark_type(field)
    if mode == "REPEATED":
        data_type = ArrayType(data_type)
    return StructField(field["name"], data_type, nullable=mode != "REQUIRED")


def _to_spark_type(field: Mapping[str, Any]) -> DataType:
    type_name = str(field.get("type")).upper()
    if type_name in FIELD_TYPES:
        return FIELD_TYPES[type_name]
    if type_name == "BYTES":
        return BinaryType()
    if type_name == "NUMERIC":
        return DecimalType(int(field.get("precision", 38)), int(field.get("scale", 9)))
    if type_name == "RECORD":
        return from_field_list(field.get("fields"))
    raise SchemaError(
        f"field {field['name']} has the unknown type {field.get('type')!r}"
    )


def _describe_type(data_type: DataType) -> dict[str, Any]:
    if isinstance(data_type, IntegralType):
        return {"type": "INTEGER"}
    if isinstance(data_type, FloatType):
        return {"type": "FLOAT"}
    if isinstance(data_type, BinaryType):
        return {"type": "BYTES"}
    if isinstance(data_type, DecimalType):
        return {
            "type": "NUMERIC",
            "precision": data_type.precision,
            "scale": data_type.scale,
        }
    if isinstance(data_type, StructType):
        return {"type": "RECORD", "fields": to_field_list(data_type)}
    for type_name, spark_type in FIELD_TYPES.items():
        if data_type == spark_type:
            return {"type": type_name}
    raise SchemaError(f"a field list cannot describe {data_type.simpleString()}")
