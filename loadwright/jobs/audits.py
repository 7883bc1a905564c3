"""Data quality reports that surface invalid input the loads would otherwise drop silently."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when

from loadwright.frames import with_columns_no_pushdown, union_all
from loadwright.functions.jsontext import merge_maps, parse_entries
from loadwright.jobs.costs import COST_FIELDS, validate_costs
from loadwright.jobs.dish_sales import validate_till_lines
from loadwright.jobs.films import FILM_DIALECT, FILM_NUMERIC_SCHEMA
from loadwright.jobs.order_feed import validate_orders
from loadwright.jobs.people import validate_people
from loadwright.jobs.tills import TILL_DIALECT, TILL_SUFFIXES
from loadwright.operators.conform import REJECT_REASON, bad_rows, validate_text_columns
from loadwright.sources import ocr
from loadwright.sources.delimited import parse_records_by_header
from loadwright.sources.json_objects import find_calendar_errors, field_lists_to_ddl
from loadwright.sources.lines import skip_headers
from loadwright.sources.notifications import HISTORY_COLUMNS, PARSERS_BY_TYPE
from loadwright.sources.objects import (
    read_object_lines,
    select_objects,
    decompress_lines,
)


def audit_landed_files(objects: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `problem` per landed file.

    Each file type is validated with the same checks as the job that reads it. Rule files are
    skipped because any line is a valid rule.
    """
    select_files = partial(select_objects, objects)
    till_lines, corrupt_files = decompress_lines(
        select_files("pos/", TILL_SUFFIXES), TILL_DIALECT.encoding
    )
    films = parse_records_by_header(
        select_files("films/", ".csv"), FILM_DIALECT, FILM_NUMERIC_SCHEMA.names
    )
    validated_dfs = [
        validate_costs(
            parse_records_by_header(select_files("costs/", ".csv"), names=COST_FIELDS)
        ),
        validate_text_columns(films, FILM_NUMERIC_SCHEMA),
        validate_till_lines(till_lines),
        validate_people(read_object_lines(select_files("people/", ".jsonl"))),
        ocr.check_words(select_files("scans/", ".tsv")),
        ocr.check_boxes(select_files("scans/", ".box")),
        ocr.unused_orientation_lines(select_files("scans/", ".osd")),
    ]
    problem_dfs = [
        corrupt_files,
        find_calendar_errors(select_files("calendar/", ".json")),
        field_lists_to_ddl(select_files("schemas/", ".json")).drop("ddl").dropna(),
        *(bad_rows(df).select("object_key", REJECT_REASON) for df in validated_dfs),
    ]
    problems = union_all(df.toDF("object_key", "problem") for df in problem_dfs)
    return problems.groupBy("object_key", "problem").agg(
        count("*").alias("occurrences")
    )


def count_feed_rejects(lines: DataFrame) -> DataFrame:
    """Count rejected `lines` per order file and reject reason, excluding headers."""
    rejected = bad_rows(validate_orders(skip_headers(lines)))
    return rejected.groupBy("file_name", REJECT_REASON).agg(
        count("*").alias("lines"), F.min("line_no").alias("first_line_no")
    )


def count_lost_notification_values(deliveries: DataFrame) -> DataFrame:
    """Count parseable `deliveries` with a value the history load drops, per field and `reason`."""
    parsed = with_columns_no_pushdown(
        deliveries, {"entries": parse_entries(col("payload"))}
    )
    exploded = explode(merge_maps(col("entries"), col("attrs"))).alias(
        "field_name", "text"
    )
    fields = parsed.filter(col("entries").isNotNull()).select(exploded).dropna()

    name = col("field_name")
    reason = when(~name.isin(*HISTORY_COLUMNS), "no such column")
    for dtype, parse in PARSERS_BY_TYPE.items():
        columns = [
            column
            for column, column_type in HISTORY_COLUMNS.items()
            if column_type == dtype
        ]
        reason = reason.when(
            name.isin(columns) & parse(col("text")).isNull(), f"not a {dtype}"
        )
    dropped_values = fields.select(name, reason.alias("reason")).dropna()
    return dropped_values.groupBy("field_name", "reason").agg(
        count("*").alias("deliveries")
    )
