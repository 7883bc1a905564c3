import pytest
from pyspark.sql.functions import col, raise_error

from loadwright.frames import create_small_dataframe
from loadwright.warehouse.documents import DocumentCollection
from loadwright.warehouse.tables import TableExistsError
from tests.support import (
    assert_same_rows,
    get_input_files,
    get_physical_plan,
    collect_rows,
)

EXISTING_DOCUMENTS = [(n, {"tier": "basic" if n % 2 else "gold"}) for n in range(12)]


@pytest.fixture
def members(spark, table):
    initial_df = create_small_dataframe(
        spark, EXISTING_DOCUMENTS, "id bigint, loyalty struct<tier: string>"
    )
    return DocumentCollection.create(initial_df, table.name, "id", buckets=3)


def test_update_one_rewrites_single_bucket(members):
    files_before = get_input_files(members.read())
    assert members.update_one(
        col("loyalty.tier") == "basic", {"loyalty.tier": "x", "note": "new"}
    )
    assert collect_rows(members.read().filter("note IS NOT NULL")) == [
        (1, {"tier": "x"}, "new")
    ]
    assert len(files_before - get_input_files(members.read())) == 1


def test_update_one_runs_single_full_scan(members, monkeypatch):
    dataframe_cls = type(members.read())
    queried_dfs = []
    original_first = dataframe_cls.first
    monkeypatch.setattr(
        dataframe_cls, "first", lambda df: queried_dfs.append(df) or original_first(df)
    )
    members.update_one(col("loyalty.tier") == "basic", {"loyalty.tier": "x"})
    assert sum("Scan parquet" in get_physical_plan(df) for df in queried_dfs) == 1


def test_bucket_count_uses_measured_size_when_input_size_is_unknown(
    spark, table, monkeypatch
):
    monkeypatch.setattr("loadwright.warehouse.documents.BYTES_PER_BUCKET", 800)
    unknown_size_df = spark.createDataFrame(
        [(n,) for n in range(1000)], "id bigint"
    ).rdd.toDF()
    assert (
        DocumentCollection.create(unknown_size_df, table.name, "id").read().count()
        == 1000
    )
    assert table.layout().partitioning.buckets == 20


def test_update_one_is_noop_without_match_and_updates_first_without_filter(members):
    assert not members.update_one(col("id") < 0, {"loyalty.tier": "x"})
    assert members.update_one(unset_fields=["loyalty"])
    assert_same_rows(members.read(), [(0, None), *EXISTING_DOCUMENTS[1:]])


def test_update_many_adds_new_nested_field_to_schema(members):
    assert members.update_many(col("id") < 2, {"loyalty.points": col("id") + 10}) == 2
    assert_same_rows(
        members.read().select("loyalty.points"), [(10,), (11,), *[(None,)] * 10]
    )


def test_failed_update_leaves_collection_unchanged(members):
    with pytest.raises(Exception, match="lost"):
        members.update_many(col("id") == 5, {"loyalty.tier": raise_error("lost")})
    assert_same_rows(members.read(), EXISTING_DOCUMENTS)


def test_insert_many_enforces_unique_ids_and_reports_reject_reasons(spark, members):
    new_df = create_small_dataframe(
        spark, [(20, 1), (21, 2), (21, 3), (3, 4), (None, 5)], "id bigint, age int"
    )
    report = members.insert_many(new_df)
    assert report.inserted == 1
    assert_same_rows(
        report.rejected.select("age", "reject_reason"),
        [
            (2, "repeated id"),
            (3, "repeated id"),
            (4, "id already stored"),
            (5, "missing id"),
        ],
    )
    assert members.insert_many(new_df).inserted == 0
    assert_same_rows(
        members.read(), [*((*row, None) for row in EXISTING_DOCUMENTS), (20, None, 1)]
    )


def test_insert_many_evolves_schema_even_if_all_documents_are_rejected(spark, members):
    members.insert_many(create_small_dataframe(spark, [(3, 4)], "id bigint, age int"))
    assert members.read().columns == ["id", "loyalty", "age"]


def test_create_raises_if_collection_exists(members):
    with pytest.raises(TableExistsError):
        DocumentCollection.create(members.read(), members.table.name, "id")
