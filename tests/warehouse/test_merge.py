import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from loadwright.frames import create_small_dataframe
from loadwright.session import temporary_settings
from loadwright.warehouse.layout import UNPARTITIONED, Layout, Partitioning
from loadwright.warehouse.merge import upsert
from loadwright.warehouse.tables import Table
from tests.support import (
    assert_same_rows,
    failing_on_call,
    get_input_files,
    get_physical_plan,
)

COLUMNS = "id int, version int, place string, note string"
BY_PLACE = Layout(Partitioning("place"))
EXISTING_ROWS = [(1, 1, "a", "moves"), (2, 5, "b", "stays"), (3, 1, "quiet", "stays")]
BATCH = [
    (1, 2, "b", None),
    (1, 2, "b", None),
    (2, 4, "quiet", "older"),
    (4, 1, None, "new"),
]
MERGED = [(1, 2, "b", None), *EXISTING_ROWS[1:], (4, 1, None, "new")]


def merge(table, rows):
    return upsert(
        table, create_small_dataframe(table.spark, rows, COLUMNS), ["id"], "version"
    )


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(table):
    merge(table.create(COLUMNS, BY_PLACE), EXISTING_ROWS)
    unaffected_files = get_input_files(table.read_partitions(["quiet"]))
    assert merge(table, BATCH) == 2
    assert_same_rows(table.read(), MERGED)
    assert get_input_files(table.read_partitions(["quiet"])) == unaffected_files

    files_before_rerun = get_input_files(table.read())
    assert merge(table, BATCH) == 0
    assert get_input_files(table.read()) == files_before_rerun


@pytest.mark.parametrize(
    "layout", [UNPARTITIONED, BY_PLACE], ids=["plain", "partitioned"]
)
def test_upsert_handles_out_of_order_batches(table, layout):
    for batch in (BATCH, EXISTING_ROWS):
        merge(table.create(COLUMNS, layout), batch)
    assert_same_rows(table.read(), MERGED)


@pytest.mark.parametrize("step", ["set_properties", "overwrite", "drop_partitions"])
def test_upsert_can_be_retried_after_partial_failure(table, step):
    merge(table.create(COLUMNS, BY_PLACE), EXISTING_ROWS)
    with failing_on_call(Table, step, 1):
        merge(table, BATCH)
    if step == "overwrite":
        # Simulate the worst case: a partition was deleted but its replacement was not committed.
        table.drop_partitions(["b"])
    merge(table, BATCH)
    assert_same_rows(table.read(), MERGED)


def test_upsert_can_be_retried_after_failed_table_swap(table):
    merge(table.create(COLUMNS), EXISTING_ROWS)
    with failing_on_call(Table, "_rename_to", 2):
        merge(table, BATCH)
    merge(table, BATCH)
    assert_same_rows(table.read(), MERGED)


@pytest.mark.parametrize("start_over", ["drop", "replace"])
def test_drop_or_replace_discards_pending_upsert(table, start_over):
    merge(table.create(COLUMNS, BY_PLACE), EXISTING_ROWS)
    with failing_on_call(Table, "overwrite", 1):
        merge(table, BATCH)
    if start_over == "drop":
        table.drop()
    else:
        table.replace(table.read().filter("false"))
    merge(table.create(COLUMNS, BY_PLACE), EXISTING_ROWS)
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_partially_dropped_staging_table_is_not_reapplied(table):
    merge(table.create(COLUMNS, BY_PLACE), EXISTING_ROWS)
    with failing_on_call(Table, "drop", 1):
        merge(table, BATCH)
    table.pending().drop_partitions(["b"])
    merge(table, BATCH)
    assert_same_rows(table.read(), MERGED)


def test_upsert_handles_batch_too_large_to_broadcast(table, as_if_large):
    for batch in (EXISTING_ROWS, BATCH):
        merge(table.create(COLUMNS, BY_PLACE), batch)
    assert_same_rows(table.read(), MERGED)


@pytest.mark.parametrize("limit", ["10MB", "-1"], ids=["small", "large"])
@pytest.mark.parametrize(
    "stored",
    [[], EXISTING_ROWS[1:], EXISTING_ROWS],
    ids=["first", "inserts", "replaces"],
)
def test_upsert_reads_batch_once(spark, table, stored, limit):
    merge(table.create(COLUMNS, BY_PLACE), stored)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    batch_df = create_small_dataframe(spark, BATCH, COLUMNS).filter(count_row("note"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        upsert(table, batch_df, ["id"], "version")
    assert rows_read.value == len(BATCH)


@pytest.mark.parametrize("limit", ["10MB", "-1"], ids=["small", "large"])
def test_upsert_shuffles_new_rows_by_partition_key_once(
    spark, table, monkeypatch, limit
):
    merge(table.create(COLUMNS, BY_PLACE), EXISTING_ROWS[:1])
    original_insert = DataFrameWriter.insertInto
    plans = []

    def record_plan_and_insert(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_insert(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", record_plan_and_insert)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        merge(table, BATCH)
    assert [plan.count("hashpartitioning(partition_key") for plan in plans] == [1]


def test_insert_only_batch_appends_new_rows_and_skips_stale_versions(table):
    merge(table.create(COLUMNS, BY_PLACE), EXISTING_ROWS[1:])
    files_before = get_input_files(table.read())
    assert merge(table, BATCH) == 2
    assert_same_rows(table.read(), MERGED)
    assert get_input_files(table.read()) > files_before


@pytest.mark.parametrize(
    "layout", [UNPARTITIONED, BY_PLACE], ids=["plain", "partitioned"]
)
def test_null_keys_never_match_and_null_versions_rank_lowest(table, layout):
    existing_rows = [
        (None, 1, "a", "no key"),
        (1, None, "a", "no version"),
        (2, 1, "", "stays"),
    ]
    batch = [(None, 2, "a", None), (1, 1, "b", ""), (2, None, "b", "no version")]
    assert merge(table.create(COLUMNS, layout), []) == 0
    assert [merge(table, rows) for rows in (existing_rows, [], batch * 2)] == [3, 0, 2]
    assert_same_rows(
        table.read(), [existing_rows[0], existing_rows[2], batch[0], batch[1]]
    )
