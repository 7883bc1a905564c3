import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, create_map, lit, struct

from loadwright.functions import jsontext
from tests.support import evaluate

# Synthetic malformed payloads.
INVALID_JSON = [
    b"",
    b'{"a": 1',
    b'{"a": 1} x',
    b'{"a": 1}, {"a": 2}',
    b'{"a": 1}]}',
    b'{"a": 1}], "other": [{}',
    b'{"a": 1},{"end_of_json_text":1}]} junk',
    b"[" * 1100 + b"]" * 1100 + b',"b": 1',
    b"[" * 1100 + b"]" * 1100 + b",1",
    b"[" * 1101 + b"]" * 1100,
    b"{'a': 1}",
    b'{"a": NaN}',
    b'{"a": 01}',
    b'{"a": 1,}',
    b'{"z": "\\x"}',
    b'{"a": "\xff"}',
    b'{"a": "\t"}',
]


def test_object_parsers_require_single_complete_object(spark):
    invalid = [*INVALID_JSON, b"[]", b'[{"a": 1}]', b'"a"', b"null", None]
    for parsed in (
        jsontext.parse_object(col("x"), "a string"),
        jsontext.parse_entries(col("x")),
    ):
        actual = evaluate(
            spark, parsed.isNotNull(), "binary", [b" {} ", b'{"z": [1]}', *invalid]
        )
        assert actual == [True, True] + [False] * len(invalid)


def test_parse_object_conforms_to_schema(spark):
    parsed = jsontext.parse_object(col("x"), "a string, b bigint")
    assert evaluate(spark, parsed, "string", ['{"z": 0, "a": [1]}']) == [
        {"a": "[1]", "b": None}
    ]


def test_unparseable_field_does_not_affect_other_fields(spark):
    parsed = jsontext.parse_object(col("x"), "a variant, b bigint, c string")["c"]
    texts = ['{"a": {"k": 1, "k": 2}, "c": "kept"}', '{"b": "text", "c": "kept"}']
    assert evaluate(spark, parsed, "string", texts) == ["kept", "kept"]


def test_parse_value_accepts_any_valid_json_value(spark):
    values = [b'"\\u00e9\\n"', b'""', b"[1, 2]", b" true ", *INVALID_JSON]
    actual = evaluate(spark, jsontext.parse_value(col("x")), "binary", values)
    assert actual == ["é\n", "", "[1,2]", "true"] + [None] * len(INVALID_JSON)


def test_parses_deeply_nested_and_large_values(spark):
    nested_array = "[" * 1100 + "]" * 1100
    long_number = "7" * 1100
    long_string = "x" * 21_000_000
    actual = evaluate(
        spark,
        jsontext.parse_value(col("x")),
        "string",
        [nested_array, long_number, f'"{long_string}"'],
    )
    assert actual == [nested_array, long_number, long_string]
    payloads = [
        f'{{"skipped": {value}, "a": "kept"}}' for value in (nested_array, long_number)
    ]
    parsed = jsontext.parse_object(col("x"), "a string")["a"]
    assert evaluate(spark, parsed, "string", payloads) == ["kept", "kept"]


def test_variant_fields_preserve_json_type(spark):
    field = jsontext.parse_object(col("x"), "a variant")["a"]
    typed = struct(jsontext.json_integer(field), jsontext.json_string(field))
    cases = {
        '{"a": -5}': (-5, None),
        '{"a": "5"}': (None, "5"),
        '{"a": ""}': (None, ""),
        '{"a": 1, "a": 2}': (2, None),
        '{"a": 5.0}': (None, None),
        '{"a": 9223372036854775808}': (None, None),
        '{"a": true}': (None, None),
        '{"a": null}': (None, None),
        '{"A": 5}': (None, None),
    }
    actual = [tuple(row.values()) for row in evaluate(spark, typed, "string", cases)]
    assert actual == list(cases.values())


@given(st.lists(st.text(), min_size=100, max_size=100))
def test_to_ascii_json_emits_ascii_and_round_trips(spark, texts):
    encoded = evaluate(spark, jsontext.to_ascii_json(col("x")), "string", texts)
    assert all(value.isascii() for value in encoded)
    assert [json.loads(value) for value in encoded] == texts


def test_merge_maps_applies_overrides_including_null_values(spark):
    base = create_map(lit("a"), lit("1"), lit("b"), lit("2"))
    overrides = [{"a": None, "c": "3"}, None]
    actual = evaluate(
        spark, jsontext.merge_maps(base, col("x")), "map<string,string>", overrides
    )
    assert list(map(dict, actual)) == [
        {"a": None, "b": "2", "c": "3"},
        {"a": "1", "b": "2"},
    ]
