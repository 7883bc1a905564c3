"""Strict JSON decoding and ASCII-safe encoding.

By default, `from_json` accepts single quotes and NaN, ignores trailing content and returns partial
results for malformed documents. These expressions accept exactly one complete JSON value.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_zip_with,
    octet_length,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    # By default the parser rejects deep nesting, long numbers and long strings.
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
_ASCII_WRITE_OPTIONS = {
    "writeNonAsciiCharacterAsCodePoint": "true",
    "ignoreNullFields": "false",
}

# The input is parsed as the first of two array items. The parser reaches the sentinel in the second
# only if the input is exactly one value. The key is random so that the input cannot spoof it.
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
_SENTINEL_ITEM = f'{{"{_SENTINEL_KEY}":1}}'

# Beyond this nesting depth, Spark cannot copy a value to a string, and copying it to a variant
# would cause a stack overflow.
_MAX_COPY_DEPTH = 1000

_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'


def parse_object(data: Column, ddl: str) -> Column:
    """Parse a complete UTF-8 JSON object with the schema `ddl`. Return null for any other input.

    Keys are case-sensitive, duplicate keys keep the last value, and type mismatches become null.
    A `string` field accepts any value as its JSON text. To distinguish `"5"` from `5`, declare
    the field as `variant` and read it with `json_string` or `json_integer`.
    """
    schema = StructType.fromDDL(ddl)
    if VariantType() not in (field.dataType for field in schema):
        return _parse_members(data, schema)
    shallow = _parse_members(data, schema, maxNestingDepth=str(_MAX_COPY_DEPTH))
    deep = when(
        _validate_long_value(data).startswith("{"), _parse_scalar_members(data, schema)
    )
    return coalesce(shallow, deep)


def parse_entries(data: Column) -> Column:
    """Parse a complete JSON object with arbitrary keys into a `map<string,string>`."""

    def unwrap(item: Column, sentinel: Column, is_valid: Column) -> Column:
        return when(is_valid & map_contains_key(sentinel, _SENTINEL_KEY), item)

    return _parse_wrapped(data, MapType(StringType(), StringType()), unwrap)


def parse_value(data: Column) -> Column:
    """Parse any complete JSON value except `null`. Strings are decoded; others remain JSON text."""

    def unwrap(item: Column, sentinel: Column, is_valid: Column) -> Column:
        return when(is_valid & (sentinel == _SENTINEL_ITEM), item)

    return coalesce(
        _parse_wrapped(data, StringType(), unwrap), _validate_long_value(data)
    )


def json_string(value: Column) -> Column:
    """Return the value of a variant if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column, data_type: str = "bigint") -> Column:
    """Return the value of a variant if it is a JSON integer within range, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def to_ascii_json(value: Column) -> Column:
    """Serialize a struct, array or scalar to JSON, keeping nulls and escaping non-ASCII text."""
    json_array = to_json(array(value), _ASCII_WRITE_OPTIONS)
    return regexp_extract(json_array, r"(?s)\A\[(.*)\]\z", 1)


def merge_maps(base: Column, overrides: Column) -> Column:
    """Merge two string maps, treating a null map as empty. `overrides` takes precedence."""
    empty_map = create_map().cast("map<string,string>")
    base, overrides = coalesce(base, empty_map), coalesce(overrides, empty_map)

    def resolve_value(key: Column, old_value: Column, new_value: Column) -> Column:
        return when(array_contains(map_keys(overrides), key), new_value).otherwise(
            old_value
        )

    return map_zip_with(base, overrides, resolve_value)


def _parse_members(data: Column, schema: StructType, **options: str) -> Column:
    def unwrap(item: Column, sentinel: Column, is_valid: Column) -> Column:
        # Type mismatches also mark the record as corrupt, so fall back to a syntax-only check.
        is_json = when(
            sentinel[_SENTINEL_KEY] == "1", is_valid | parse_value(data).startswith("{")
        )
        return when(is_json, item.dropFields(_SENTINEL_KEY))

    item_type = StructType([*schema, StructField(_SENTINEL_KEY, StringType())])
    return _parse_wrapped(data, item_type, unwrap, **options)


def _parse_scalar_members(data: Column, schema: StructType) -> Column:
    """Parse a valid JSON object of any depth. Non-scalar variant fields become null.

    Variant fields are read as text from a copy in which every string is prefixed with `s`, to
    distinguish strings from other types.
    """
    text = data.cast("string")
    prefixed = regexp_replace(text, _STRING_TOKEN, '"s$1"')

    def parse_field(field: StructField) -> Column:
        if field.dataType != VariantType():
            return from_json(text, StructType([field]), _STRICT_PARSE_OPTIONS)[
                field.name
            ]
        name = f"s{field.name}"
        value = from_json(
            prefixed, StructType().add(name, StringType()), _STRICT_PARSE_OPTIONS
        )[name]
        string_case = when(
            value.startswith("s"), substr(value, lit(2)).try_cast("variant")
        )
        return string_case.when(~value.rlike(r"\A[\[{]"), try_parse_json(value))

    return struct(*(parse_field(field).alias(field.name) for field in schema))


def _validate_long_value(data: Column) -> Column:
    """Return the trimmed text if it is one JSON value long enough to exceed the depth limit.

    The parser skips the value instead of copying it, once as an object member and once inside an
    array. Only a single value is valid in both positions.
    """
    text = btrim(try_validate_utf8(data.cast("string")), lit(" \t\r\n"))

    def can_parse(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"":{prefix}'), text, lit(f'{suffix},"{_SENTINEL_KEY}":1}}')
        )
        return from_json(
            wrapped, f"{_SENTINEL_KEY} int, broken string", _STRICT_PARSE_OPTIONS
        )[_SENTINEL_KEY].isNotNull()

    return when(
        (octet_length(data) > _MAX_COPY_DEPTH)
        & can_parse("", "")
        & can_parse("[", "]"),
        text,
    )


def _parse_wrapped(
    data: Column, item_type: DataType, unwrap: Callable[..., Column], **options: str
) -> Column:
    """Parse `data` followed by a sentinel, then call `unwrap` with both and a validity flag."""
    text = try_validate_utf8(data.cast("string"))
    wrapped = concat(lit('{"items":['), text, lit(f",{_SENTINEL_ITEM}]}}"))
    schema = StructType().add("items", ArrayType(item_type)).add("broken", StringType())

    def validate_and_unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["broken"].isNull()
        return when(size(items) == 2, unwrap(get(items, 0), get(items, 1), is_valid))

    # Bind the result to a lambda variable so that each row is parsed only once.
    return get(
        transform(
            array(from_json(wrapped, schema, _STRICT_PARSE_OPTIONS | options)),
            validate_and_unwrap,
        ),
        0,
    )
