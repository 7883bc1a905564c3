import pytest
from pyspark.sql.functions import col

from loadwright.frames import create_small_dataframe
from loadwright.operators import documents
from tests.support import collect_rows

FULL_DOCUMENT = {"age": 30, "contact": {"phone": "1", "opt_in": True}}


@pytest.fixture
def people(spark):
    return create_small_dataframe(
        spark,
        [(3, FULL_DOCUMENT), (1, None), (2, {"age": 50, "contact": None})],
        "id int, profile struct<age: int, contact: struct<phone: string, opt_in: boolean>>",
    )


def test_find_sorts_on_unprojected_field(people):
    result_df = documents.find(
        people, "id", project=["id"], sort={"profile.age": documents.DESCENDING}
    )
    assert collect_rows(result_df) == [(1, 2), (2, 3), (3, 1)]


def test_find_defaults_to_full_documents_in_id_order(people):
    result_df = documents.find(people, "id", limit=2)
    assert collect_rows(result_df) == [
        (1, 1, None),
        (2, 2, {"age": 50, "contact": None}),
    ]


def test_find_one_returns_lowest_matching_id_or_no_rows(people):
    assert collect_rows(
        documents.find_one(people, "id", col("profile.age") > 9, ["id"])
    ) == [(2,)]
    assert collect_rows(documents.find_one(people, "id", col("profile.age") > 99)) == []


def test_drop_fields_removes_top_level_and_nested_fields(people):
    result_df = documents.drop_fields(people, ["id", "profile.contact", "never.there"])
    assert collect_rows(result_df) == [({"age": 30},), (None,), ({"age": 50},)]


def test_find_filters_and_sorts_on_excluded_fields(people):
    pii_fields = ["profile.age", "profile.contact.phone"]
    options = {"where": col("profile.age") > 9, "exclude": pii_fields}
    result_df = documents.find(
        people, "id", sort={"profile.age": documents.ASCENDING}, **options
    )
    assert collect_rows(result_df) == [
        (1, 3, {"contact": {"opt_in": True}}),
        (2, 2, {"contact": None}),
    ]
    assert collect_rows(documents.find_one(people, "id", **options)) == [
        (2, {"contact": None})
    ]


def test_set_creates_missing_parent_structs(people):
    updated_df = documents.update(
        people, col("id") < 3, {"profile.contact.opt_in": False}
    )
    contact = {"phone": None, "opt_in": False}
    assert dict(collect_rows(updated_df)) == {
        1: {"age": None, "contact": contact},
        2: {"age": 50, "contact": contact},
        3: FULL_DOCUMENT,
    }


def test_unset_does_not_create_missing_parent_structs(people):
    updated_df = documents.update(
        people, None, unset_fields=["profile.contact.phone", "never.there"]
    )
    assert dict(collect_rows(updated_df)) == {
        1: None,
        2: {"age": 50, "contact": None},
        3: {"age": 30, "contact": {"phone": None, "opt_in": True}},
    }


def test_update_evaluates_filter_and_values_against_original_document(people):
    age = col("profile.age")
    updated_df = documents.update(
        people, age == 30, {"profile.age": 31, "profile.was.age": age}
    )
    projected_df = updated_df.select("id", age, "profile.was", col("profile").isNull())
    assert collect_rows(projected_df) == [
        (3, 31, {"age": 30}, False),
        (1, None, None, True),
        (2, 50, None, False),
    ]


def test_updating_field_and_its_parent_raises_conflict(people):
    with pytest.raises(ValueError, match="conflict"):
        documents.update(people, None, {"profile.age": 1}, ["profile"])
