"""Parse JSON from an object store: JSON Lines, saved calendar responses and schema field lists.

Every reader has a counterpart that reports which files or lines produced no data, and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    format_string,
    from_json,
    get,
    get_json_object,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    replace,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from loadwright.frames import with_columns_no_pushdown
from loadwright.functions.jsontext import (
    json_integer,
    json_string,
    parse_object,
    parse_value,
)
from loadwright.functions.numbers import parse_integer
from loadwright.functions.text import is_blank
from loadwright.operators.conform import REJECT_REASON
from loadwright.schema import FIELD_TYPES, SchemaError
from loadwright.sqltext import quote_name

# Fiscal week field names, as returned by the calendar service.
_WEEK_NUMERIC_FIELDS = ("year", "week", "quarter", "period")
_WEEK_SCHEMA = "weekStart string, weekEnd string, year string, week string, quarter string, period string"

_DECLARED_FIELD_SCHEMA = "struct<name: string, type: string, mode: string>"


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON in each `line`, adding the schema's fields and `REJECT_REASON`.

    Blank lines are skipped, and other lines are rejected unless they are one complete object. Only
    integer and string fields are supported; a missing field or a JSON type mismatch yields null.
    """
    lines = lines.filter(~is_blank(col("line")))
    variant_schema = ", ".join(f"{quote_name(name)} variant" for name in schema.names)
    parsed_df = with_columns_no_pushdown(
        lines, {"_object": parse_object(col("line"), variant_schema)}
    )
    reason = when(col("_object").isNull(), "not a JSON object").alias(REJECT_REASON)
    return parsed_df.select(*lines.columns, *map(_parse_json_field, schema), reason)


def parse_json_documents(objects: DataFrame) -> DataFrame:
    """Parse each file as one `document`: compact JSON for a complete object or array, else null."""
    data = col("file_bytes")
    document = when(data.cast("string").rlike(r"\A\s*+[\[{]"), parse_value(data))
    return with_columns_no_pushdown(objects, {"document": document}).select(
        "object_key", "document"
    )


def parse_calendar_weeks(objects: DataFrame) -> DataFrame:
    """Explode saved calendar service responses into one row per week, indexed by `list_pos`.

    A non-object array element yields null week fields and does not affect the other elements.
    """
    exploded = posexplode(_extract_response_weeks()).alias("list_pos", "entry")
    weeks = parse_json_documents(objects).select("object_key", exploded)
    entry = col("entry")
    return weeks.select(
        "object_key",
        "list_pos",
        entry["weekStart"].alias("week_start"),
        entry["weekEnd"].alias("week_end"),
        *[
            parse_integer(entry[name], "int").alias(f"fiscal_{name}")
            for name in _WEEK_NUMERIC_FIELDS
        ],
    )


def find_calendar_errors(objects: DataFrame) -> DataFrame:
    """Return the responses with missing or malformed week data, with the error in `problem`."""
    message = get_json_object("document", "$.errors[0].message")
    weeks = col("weeks")
    error = (
        when(col("document").isNull(), "not complete JSON")
        .when(weeks.isNull(), concat_ws(": ", lit("no weeks in the reply"), message))
        .when(exists(weeks, isnull), "a list element is not a week")
    )
    responses = with_columns_no_pushdown(
        parse_json_documents(objects), {"weeks": _extract_response_weeks()}
    )
    return responses.select("object_key", error.alias("problem")).dropna()


def explode_field_lists(objects: DataFrame) -> DataFrame:
    """Return one row per declared field. `data_type` is null unless it is a known scalar type."""
    exploded_df = _parse_field_lists(objects).select("object_key", posexplode("fields"))
    return exploded_df.select("object_key", col("pos").alias("field_pos"), "col.*")


def field_lists_to_ddl(objects: DataFrame) -> DataFrame:
    """Convert each field list to a `ddl` schema for any Spark reader, or report its `problem`."""

    def field_to_ddl(field: Column) -> Column:
        name = replace(field["field_name"], lit("`"), lit("``"))
        constraint = when(field["nullable"], "").otherwise(" NOT NULL")
        return concat(lit("`"), name, lit("` "), field["data_type"], constraint)

    def get_field_error(field: Column) -> Column:
        name = field["field_name"]
        declared_type = field["declared_type"]
        unknown_type_error = format_string(
            "%s has the unknown type %s", name, declared_type
        )
        missing_name_error = when(name.isNull(), "a field has no name")
        return missing_name_error.when(field["data_type"].isNull(), unknown_type_error)

    first_error = get(array_compact(transform("fields", get_field_error)), 0)
    error = when(col("fields").isNull(), "not a complete JSON list").otherwise(
        first_error
    )
    ddl = when(
        col("problem").isNull(), array_join(transform("fields", field_to_ddl), ", ")
    )
    validated_df = _parse_field_lists(objects).withColumn("problem", error)
    return validated_df.select("object_key", ddl.alias("ddl"), "problem")


def _parse_json_field(field: StructField) -> Column:
    value = col("_object")[field.name]
    if isinstance(field.dataType, StringType):
        return json_string(value).alias(field.name)
    if isinstance(field.dataType, IntegralType):
        return json_integer(value, field.dataType.simpleString()).alias(field.name)
    raise SchemaError(f"{field.name} must be an integer or text")


def _extract_response_weeks() -> Column:
    """Extract an array of weeks from either a full-calendar or a single-date response."""
    all_weeks = get_json_object("document", "$.data.fiscalCalendar")
    single_week = get_json_object("document", "$.data.fiscalCalendarDate")
    week_array = when(all_weeks.startswith("["), from_json(all_weeks, "array<string>"))
    elements = week_array.when(single_week.startswith("{"), array(single_week))
    return transform(
        elements, lambda e: when(e.startswith("{"), from_json(e, _WEEK_SCHEMA))
    )


def _parse_field_lists(objects: DataFrame) -> DataFrame:
    """Give each object's described `fields`, or null if it is not a complete JSON list."""
    spark_types = map_from_arrays(
        lit(list(FIELD_TYPES)),
        lit([dtype.simpleString() for dtype in FIELD_TYPES.values()]),
    )

    def normalize_field(field: Column) -> Column:
        return struct(
            field["name"].alias("field_name"),
            field["type"].alias("declared_type"),
            try_element_at(spark_types, upper(field["type"])).alias("data_type"),
            (~upper(field["mode"]).eqNullSafe("REQUIRED")).alias("nullable"),
        )

    json_array = when(col("document").startswith("["), col("document"))
    field_schema = _DECLARED_FIELD_SCHEMA
    # A non-object element makes the whole array fail to parse, so fall back to per-element parsing.
    per_element = transform(
        from_json(json_array, "array<string>"), lambda e: from_json(e, field_schema)
    )
    fields = transform(
        coalesce(from_json(json_array, f"array<{field_schema}>"), per_element),
        normalize_field,
    )
    return with_columns_no_pushdown(parse_json_documents(objects), {"fields": fields})
