"""Tests for JSON parsing. The truncated and wrongly typed documents are synthetic."""

from pyspark.sql.types import StructType

from loadwright.sources import json_objects
from loadwright.sources.objects import read_object_lines
from tests.support import assert_same_rows, make_objects_df, collect_rows


def test_type_mismatch_does_not_affect_other_fields(spark):
    lines = b'{"id": 1, "name": 5}\n\n{"id": "2", "name": "b"}\r\n{"id": 3\n[]\n{}'
    schema = StructType.fromDDL("id bigint, name string")
    records = json_objects.parse_json_lines(
        read_object_lines(make_objects_df(spark, {"a": lines})), schema
    )
    malformed = (None, None, "not a JSON object")
    assert_same_rows(
        records.drop("object_key", "line"),
        [
            (1, 1, None, None),
            (3, None, "b", None),
            (4, *malformed),
            (5, *malformed),
            (6, None, None, None),
        ],
    )


def test_parses_calendar_responses_and_reports_errors(spark):
    responses = make_objects_df(
        spark,
        {
            "list": b'{"data": {"fiscalCalendarDate": {"week": 9},\n'
            b'"fiscalCalendar": [{"weekStart": "s", "year": "x", "week": 1}, null]}}',
            "one": b'{"data": {"fiscalCalendar": null, "fiscalCalendarDate": {"year": 2024}}}',
            "error": b'{"data": null, "errors": [{"message": "try later"}]}',
            "cut": b'{"data": {"fiscalCalendar": [{"week": 1}]}',
        },
    )
    weeks = json_objects.parse_calendar_weeks(responses).drop(
        "week_end", "fiscal_quarter", "fiscal_period"
    )
    assert_same_rows(
        weeks,
        [
            ("list", 0, "s", None, 1),
            ("list", 1, None, None, None),
            ("one", 0, None, 2024, None),
        ],
    )
    assert_same_rows(
        json_objects.find_calendar_errors(responses),
        [
            ("error", "no weeks in the reply: try later"),
            ("cut", "not complete JSON"),
            ("list", "a list element is not a week"),
        ],
    )


def test_converts_field_lists_to_valid_ddl_and_reports_errors(spark):
    field_lists = make_objects_df(
        spark,
        {
            "good": b'[{"name": "a `b`", "type": "float", "mode": "required"}]',
            "unknown": b'[{"name": "c", "type": "MONEY"}, 5]',
            "object": b'{"name": "a", "type": "DATE"}',
            "cut": b'[{"name": "a", "type": "DATE"}',
        },
    )
    assert_same_rows(
        json_objects.explode_field_lists(field_lists),
        [
            ("good", 0, "a `b`", "float", "double", False),
            ("unknown", 0, "c", "MONEY", None, True),
            ("unknown", 1, None, None, None, True),
        ],
    )
    results = {
        key: result
        for key, *result in collect_rows(json_objects.field_lists_to_ddl(field_lists))
    }
    assert StructType.fromDDL(results.pop("good")[0]) == StructType().add(
        "a `b`", "double", False
    )
    assert results == {
        "unknown": [None, "c has the unknown type MONEY"],
        "object": [None, "not a complete JSON list"],
        "cut": [None, "not a complete JSON list"],
    }
