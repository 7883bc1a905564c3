"""Parse delimited text by position or by per-file header, with optional type inference.

Fields are returned as untrimmed strings. Empty or missing fields are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    btrim,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loadwright.frames import column, with_columns_no_pushdown, create_small_dataframe
from loadwright.functions.delimited import (
    STANDARD_CSV,
    CsvDialect,
    first_record,
    record_fields,
    split_records,
)
from loadwright.functions.numbers import parse_decimal, parse_integer
from loadwright.functions.text import decode_bytes, empty_to_null, is_blank, strip_bom
from loadwright.operators.conform import REJECT_REASON, parse_as
from loadwright.operators.joins import join_lookup
from loadwright.schema import FIELD_TYPES, SchemaError
from loadwright.sources.blocks import record_blocks
from loadwright.sources.objects import make_object_splitter
from loadwright.workspace import stored

# Default limit on distinct header names. Exceeding it suggests that the files have no headers.
MAX_COLUMNS = 10_000

_PROFILE_COLUMNS = "column_name string, inferred_type string, filled bigint, missing bigint, total double"


def split_fields(
    lines: DataFrame,
    line_column: str,
    names: Sequence[str],
    dialect: CsvDialect = STANDARD_CSV,
) -> DataFrame:
    """Split a string or binary column, one record per line, into fields named by position.

    A line with the wrong field count keeps its parsed fields but has `REJECT_REASON` set.
    """
    record = column(line_column)
    if dict(lines.dtypes)[line_column] == "binary":
        record = decode_bytes(record, dialect.encoding)
    split_df = _with_cells(lines.withColumn("_record", record), dialect)
    field_count = coalesce(array_size("_cells"), lit(0))
    count_error = concat(
        lit(f"expected {len(names)} fields, found "), field_count.cast("string")
    )
    fields = {
        name: empty_to_null(get("_cells", index)) for index, name in enumerate(names)
    }
    reason = when(field_count != len(names), count_error)
    return split_df.withColumns({**fields, REJECT_REASON: reason}).drop("_cells")


def parse_records_by_position(
    lines: DataFrame, schema: StructType, dialect: CsvDialect = STANDARD_CSV
) -> DataFrame:
    """Parse each non-blank `line` of headerless files into `object_key` and typed fields.

    Unparseable fields are null and extra fields are dropped.
    """
    records = split_fields(
        lines.filter(~is_blank(col("line"))), "line", schema.names, dialect
    )
    typed_columns = [
        parse_as(column(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return records.select("object_key", *typed_columns)


def parse_records_by_header(
    objects: DataFrame,
    dialect: CsvDialect = STANDARD_CSV,
    names: Sequence[str] | None = None,
    compression: str | None = None,
    *,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Parse each file using its own header, returning `object_key` and one string column per name.

    Spark's CSV reader would apply one file's header to all files, by position. Without `names`, a
    first pass discovers up to `max_columns` columns and fails if there are more. Quoted fields may
    span lines, and blank lines are skipped. A file that cannot be decompressed fails the job.
    """
    text = col("text")

    def with_header(text_df: DataFrame) -> DataFrame:
        text_df = text_df.select(
            "object_key", text, first_record(text, dialect).alias("header")
        )
        return text_df.withColumn("header", record_fields(col("header"), dialect))

    def explode_records(text_df: DataFrame) -> DataFrame:
        exploded = posexplode(split_records(text, dialect)).alias("place", "_record")
        with_positions = with_header(text_df).withColumn("places", _places(names))
        return with_positions.select("object_key", "places", exploded).filter(
            col("place") > 0
        )

    split_objects = make_object_splitter(objects, dialect.encoding, compression)
    read_blocks = partial(record_blocks, dialect=dialect, compression=compression)
    if names is None:
        names = _collect_header_names(
            split_objects(partial(read_blocks, first_only=True), with_header),
            max_columns,
        )
    return _select_fields_by_position(
        split_objects(read_blocks, explode_records), names, dialect
    )


def parse_lines_by_header(
    lines: DataFrame,
    dialect: CsvDialect = STANDARD_CSV,
    names: Sequence[str] | None = None,
    *,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Like `parse_records_by_header`, but for numbered lines of files without multiline fields."""
    line, line_no = col("line"), col("line_no")
    without_bom = when(line_no == 1, strip_bom(line)).otherwise(line)
    trim_chars = lit(" \t".replace(dialect.delimiter, ""))
    records = lines.withColumn("_record", without_bom).filter(
        btrim("_record", trim_chars) != ""
    )
    first_records = records.groupBy("object_key").agg(
        F.min(line_no).alias("header_no"), min_by("_record", line_no).alias("header")
    )
    headers = stored(
        first_records.withColumn("header", record_fields(col("header"), dialect))
    )
    names = _collect_header_names(headers, max_columns) if names is None else names
    positions = headers.select(
        "object_key", "header_no", _places(names).alias("places")
    )
    joined_df = join_lookup(records, positions, ["object_key"], "inner")
    return _select_fields_by_position(
        joined_df.filter(line_no > col("header_no")), names, dialect
    )


def profile_columns(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Infer each string column's type from all its values, in one pass.

    A column is `INTEGER` if every value is a 64-bit integer, else `FLOAT` if every value is a plain
    decimal, else `STRING`. Also returns the non-null count (`filled`), the null count (`missing`)
    and, for numeric columns, the sum (`total`).
    """
    if not names:
        return create_small_dataframe(records.sparkSession, [], _PROFILE_COLUMNS)

    def profile_column(name: str) -> Column:
        text = column(name)
        number = parse_decimal(column(name))
        non_null_count = count(text)
        is_numeric = (non_null_count > 0) & (count(number) == non_null_count)
        inferred_type = (
            when(~is_numeric, "STRING")
            .when(count(parse_integer(text)) == non_null_count, "INTEGER")
            .otherwise("FLOAT")
        )
        return struct(
            lit(name).alias("column_name"),
            inferred_type.alias("inferred_type"),
            non_null_count.alias("filled"),
            (count("*") - non_null_count).alias("missing"),
            when(is_numeric, F.sum(number)).alias("total"),
        )

    profiles = records.agg(array(*map(profile_column, names)).alias("profiles"))
    return profiles.select(inline("profiles"))


def with_inferred_types(records: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast string columns to the types in a `profile_columns` result (one row per column)."""
    column_types = profile.select("column_name", "inferred_type").collect()
    return records.withColumns(
        {name: column(name).cast(FIELD_TYPES[dtype]) for name, dtype in column_types}
    )


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to names that collide under Spark's case-insensitive resolution.

    The lowercase spelling takes precedence: given `ID` and `id`, `ID` becomes `ID_`.
    """
    used_names, aliases = {"object_key"}, {}
    for name in sorted(names, key=lambda name: name != name.lower()):
        aliases[name] = name
        while aliases[name].lower() in used_names:
            aliases[name] += "_"
        used_names.add(aliases[name].lower())
    return [aliases[name] for name in names]


def _collect_header_names(headers: DataFrame, max_columns: int) -> list[str]:
    """Collect the distinct header names across all files, ordered by mean position."""
    header_fields = headers.select(posexplode("header").alias("place", "name"))
    positions = (
        header_fields.filter(col("name") != "")
        .groupBy("name")
        .agg(avg("place").alias("place"))
    )
    names = [
        row.name for row in positions.orderBy("place", "name").take(max_columns + 1)
    ]
    if len(names) > max_columns:
        raise SchemaError(f"the headers hold more than {max_columns} different names")
    return names


def _places(names: Sequence[str]) -> Column:
    """Return the 1-based position of each name in a file's `header`, or 0 if it is missing."""
    return array(*[array_position("header", name) for name in names]).cast("array<int>")


def _select_fields_by_position(
    records: DataFrame, names: Sequence[str], dialect: CsvDialect
) -> DataFrame:
    fields = [
        empty_to_null(get("_cells", get("places", index) - 1)).alias(name)
        for index, name in enumerate(_disambiguate_column_names(names))
    ]
    return _with_cells(records, dialect).select("object_key", *fields)


def _with_cells(records: DataFrame, dialect: CsvDialect) -> DataFrame:
    fields = record_fields(col("_record"), dialect)
    return with_columns_no_pushdown(records, {"_cells": fields}).drop("_record")
