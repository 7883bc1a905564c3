import json

import pytest
from pyspark.sql.types import StructType

from loadwright.schema import (
    SchemaError,
    from_field_list,
    read_field_list,
    write_field_list,
)


def test_type_and_mode_are_case_insensitive_and_mode_defaults_to_nullable(
    spark, tmp_path
):
    fields = [
        {"name": "id", "type": "integer", "mode": "required"},
        {"name": "x", "type": "FLOAT"},
    ]
    path = tmp_path / "fields.json"
    path.write_text(json.dumps(fields, indent=2))
    assert read_field_list(str(path)) == StructType.fromDDL(
        "id bigint not null, x double"
    )


def test_nested_schema_round_trips_through_field_list(spark, tmp_path):
    schema = StructType.fromDDL(
        "id bigint not null, price decimal(4,0), data binary, at timestamp, "
        "devices array<struct<kind: string, seen: timestamp_ntz>>"
    )
    write_field_list(schema, f"file:{tmp_path}/new folder/fields.json")
    assert read_field_list(str(tmp_path / "new folder" / "fields.json")) == schema


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('[{"name": "a", "type": "MONEY"}]', "unknown type"),
        ('[{"name": "a", "type": "DATE", "mode": "OFTEN"}]', "unknown mode"),
        ('[{"type": "DATE"}]', "needs a name"),
        ('[{"name": "a", "type": "DATE"}, {"name": "A", "type": "DATE"}]', "repeated"),
        ('{"name": "a"}', "JSON list"),
        ('[{"name": "a"', "not complete"),
    ],
)
def test_invalid_field_list_raises_descriptive_error(text, complaint):
    with pytest.raises(SchemaError, match=complaint):
        from_field_list(text)
