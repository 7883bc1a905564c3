"""Discovery jobs that scan landed files of unknown structure and report their findings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadwright.functions.delimited import STANDARD_CSV, CsvDialect
from loadwright.sinks.quarantine import append_report
from loadwright.sources import json_objects
from loadwright.sources.delimited import (
    profile_columns,
    parse_records_by_header,
    with_inferred_types,
)
from loadwright.workspace import cached, pin


def scan_calendar_replies(files: DataFrame, report: str) -> DataFrame:
    """Parse weeks from saved calendar responses, reporting error responses and malformed files."""
    append_report(json_objects.find_calendar_errors(files), report)
    return json_objects.parse_calendar_weeks(files)


def scan_field_lists(files: DataFrame, report: str) -> DataFrame:
    """Return the fields of all field lists and report each file's schema or error."""
    append_report(json_objects.field_lists_to_ddl(files), report)
    return json_objects.explode_field_lists(files).drop("declared_type")


def save_with_inferred_types(
    files: DataFrame, output: str, dialect: CsvDialect = STANDARD_CSV
) -> DataFrame:
    """Write CSV records with inferred types to a new Parquet folder and return a column profile."""
    with cached(parse_records_by_header(files, dialect).drop("object_key")) as records:
        profile = pin(profile_columns(records, records.columns))
        if records.columns:
            with_inferred_types(records, profile).write.parquet(output)
    return profile
