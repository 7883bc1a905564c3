from datetime import date, datetime, timezone
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from loadwright.frames import create_small_dataframe
from loadwright.warehouse.layout import (
    RangePartitioning,
    TimePartitioning,
    Layout,
    Partitioning,
)
from loadwright.warehouse.tables import (
    Table,
    TableExistsError,
    TableMissingError,
    save_table,
)
from tests.support import (
    assert_same_rows,
    failing_on_call,
    get_input_files,
    count_scanned_files,
    collect_rows,
)

BY_DAY = Layout(TimePartitioning("day"))
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def days(spark):
    return create_small_dataframe(
        spark, [(FIRST, 1), (SECOND, 2), (None, 3)], "day date, n int"
    )


def test_create_is_noop_if_table_exists_and_append_uses_stored_layout(
    spark, table, days
):
    table.create(
        days.schema,
        Layout(TimePartitioning("day", "month")),
        description="it's \\ monthly",
    )
    reopened_table = (
        Table(spark, table.name).create("other string").append(days.select("n", "day"))
    )
    assert reopened_table.partitions() == {"2024-01-01", "null"}
    assert reopened_table.description() == "it's \\ monthly"
    assert_same_rows(reopened_table.read(), days.collect())


def test_read_between_prunes_utc_time_partitions(spark, table):
    timestamps = [
        (datetime(2024, 1, day, 1, tzinfo=timezone.utc),) for day in range(1, 6)
    ]
    save_table(
        create_small_dataframe(spark, [*timestamps, (None,)], "at timestamp"),
        table.name,
        Layout(TimePartitioning("at")),
    )
    result_df = table.read_between(datetime(2024, 1, 2, 2), datetime(2024, 1, 3, 1))
    assert collect_rows(result_df) == [(datetime(2024, 1, 3, 1),)]
    assert count_scanned_files(result_df) == 2


def test_read_between_prunes_range_partitions(spark, table):
    values = [None, -(2**63), -11, -10, -1, 0, 9, 10, 14, 15, 2**63 - 1]
    save_table(
        create_small_dataframe(spark, zip(values), "n bigint"),
        table.name,
        Layout(RangePartitioning("n", -10, 15, 10)),
    )
    assert table.partitions() == {"null", "outside", "-10", "0", "10"}
    for low, high, expected_file_count in [
        (0, 9, 1),
        (-1, 0, 2),
        (14, 15, 2),
        (16, 99, 1),
    ]:
        result_df = table.read_between(low, high)
        assert_same_rows(result_df, [(n,) for n in values[1:] if low <= n <= high])
        assert count_scanned_files(result_df) == expected_file_count


@pytest.mark.parametrize(
    "partitioning",
    [None, RangePartitioning("part", 0, 2, 1)],
    ids=["plain", "partitioned"],
)
def test_clustered_files_are_sorted_and_overlap_only_at_boundaries(
    spark, table, as_if_large, partitioning
):
    customer_col = (
        when(col("id") % 3 == 0, 50).otherwise(col("id") * 7919 % 100).alias("customer")
    )
    skewed_df = spark.range(6000, numPartitions=8).select(
        customer_col, (col("id") % 2).alias("part")
    )
    save_table(skewed_df, table.name, Layout(partitioning, cluster_by="customer"))
    key_ranges = []
    for path in get_input_files(table.read()):
        customers = pq.ParquetFile(path).read()["customer"].to_pylist()
        assert customers == sorted(customers)
        assert len(customers) < 2000, "the hot customer should span files"
        key_ranges.append((path.parent, customers[0], customers[-1]))
    assert all(a[0] != b[0] or a[2] <= b[1] for a, b in pairwise(sorted(key_ranges)))


def test_replace_partitions_overwrites_or_clears_only_specified_partitions(
    spark, table, days
):
    save_table(days, table.name, BY_DAY)
    unaffected_files = get_input_files(table.read_partitions(["null"]))
    replacement_df = create_small_dataframe(
        spark, [(FIRST, 10), (None, 30)], "day date, n int"
    )
    for _ in range(2):
        table.replace_partitions(replacement_df, ["2024-01-01", "2024-01-02"])
        assert_same_rows(table.read(), [(FIRST, 10), (None, 3)])
    assert get_input_files(table.read_partitions(["null"])) == unaffected_files


def test_failed_replace_preserves_rows_and_drops_staging_table(
    spark, space, table, days
):
    save_table(days, table.name, BY_DAY)
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("n", raise_error("lost").cast("int")))
    assert_same_rows(table.read(), days.collect())
    assert [t.name for t in spark.catalog.listTables(space.dataset())] == ["subject"]


def test_replace_interrupted_between_renames_is_rolled_back(table, days):
    save_table(days, table.name, BY_DAY)
    with failing_on_call(Table, "_rename_to", 2):
        table.replace(days.filter("n = 1"))
    assert_same_rows(table.create(days.schema).read(), days.collect())


def test_replace_from_same_table_preserves_layout(table, days):
    save_table(days, table.name, BY_DAY).replace(table.read().filter("n > 1"))
    assert table.partitions() == {"2024-01-02", "null"}
    assert table.layout() == BY_DAY


def test_copy_preserves_layout_and_rows_after_source_is_dropped(space, table, days):
    copied_table = save_table(days, table.name, BY_DAY).copy_to(
        space.table("kept", dataset="archive")
    )
    with pytest.raises(TableExistsError):
        table.copy_to(copied_table.name)
    table.drop()
    table.drop()
    with pytest.raises(TableMissingError):
        table.copy_to(space.table("another"))
    assert copied_table.layout() == BY_DAY
    assert_same_rows(copied_table.read(), days.collect())


def test_snapshot_has_timestamp_suffix_and_is_isolated_from_later_writes(table, days):
    snapshot = save_table(days, table.name).snapshot(datetime(2024, 4, 1, 6, 30, 5))
    table.replace(days.filter("false"))
    assert snapshot.name == f"{table.name}_20240401_063005"
    assert (snapshot.read().count(), table.read().count()) == (3, 0)


def test_dotted_column_names_and_special_partition_values_round_trip(spark, table):
    values = [("",), (None,), ("a/b=c%20'd",)]
    layout = Layout(Partitioning("token.url"))
    save_table(
        create_small_dataframe(spark, values, "`token.url` string"), table.name, layout
    )
    assert table.layout() == layout
    assert_same_rows(table.read_partitions(table.partitions()), values)
    assert collect_rows(table.read_between("", "")) == [("",)]


@pytest.mark.parametrize(
    ("value", "files"), [("id div 50 * 2 + id % 2", 8), ("id % 40", 40)]
)
def test_write_shuffles_only_when_input_is_not_clustered_by_partition(
    spark, table, monkeypatch, value, files
):
    monkeypatch.setattr("loadwright.warehouse.tables.SMALL_INPUT_BYTES", 0)
    input_df = spark.range(100, numPartitions=4).selectExpr(f"{value} AS n")
    save_table(input_df, table.name, Layout(Partitioning("n")))
    assert len(get_input_files(table.read())) == files
    assert_same_rows(table.read(), input_df.collect())


def test_externally_created_table_can_be_copied_but_not_replaced(space, table, days):
    days.write.saveAsTable(table.name, format="json")
    assert_same_rows(table.copy_to(space.table("copy")).read(), days.collect())
    with pytest.raises(ValueError, match="made elsewhere"):
        table.replace(days)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [("n int", "unknown"), ("day date, Partition_Key int", "reserved")],
)
def test_create_rejects_unknown_or_reserved_columns(table, columns, complaint):
    with pytest.raises(ValueError, match=complaint):
        table.create(columns, BY_DAY)
