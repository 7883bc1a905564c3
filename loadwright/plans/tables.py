"""Queries that partition, cluster, load, copy and export warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from loadwright.frames import create_small_dataframe, union_all
from loadwright.functions.numbers import finite_or_null
from loadwright.jobs import load_bundled_schema, exports
from loadwright.jobs.extracts import conform_and_load
from loadwright.plans import read_table
from loadwright.schema import write_field_list
from loadwright.sources.files import read_csv
from loadwright.warehouse.layout import (
    PARTITION_KEY,
    TIME_UNITS,
    RangePartitioning,
    TimePartitioning,
    Layout,
)
from loadwright.warehouse.tables import (
    Table,
    TableExistsError,
    TableMissingError,
    save_table,
)
from loadwright.workspace import Workspace


def extract_conform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the order extracts to their warehouse schema, then stage and load them."""
    workspace = Workspace(spark, "extract")
    table = Table(spark, workspace.table("orders"))
    conform_and_load(
        read_table(spark, data_dir, "store_orders"),
        load_bundled_schema("conformed_orders"),
        table,
        workspace.path("staged"),
        layout=Layout(TimePartitioning("order_ts", "month"), cluster_by="store_id"),
        drop_unlisted=True,
        log_folder=workspace.path("logs"),
    )
    return table.read()


def table_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order tables partitioned by day, month and year, and return partition statistics."""
    orders = read_table(spark, data_dir, "store_orders")
    workspace = Workspace(spark, "by_time")

    def write_and_read_partitioned(unit: str) -> DataFrame:
        layout = Layout(TimePartitioning("order_ts", unit))
        table = save_table(orders, workspace.table(f"orders_by_{unit}"), layout)
        table.create(orders.schema, layout)
        partition_start = col(PARTITION_KEY).try_cast("date").alias("partition_start")
        df = table.read(with_partition_key=True)
        return df.select(lit(unit).alias("unit"), partition_start, "order_ts")

    return (
        union_all(map(write_and_read_partitioned, TIME_UNITS))
        .groupBy("unit", "partition_start")
        .agg(
            count("*").alias("n"),
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
        )
    )


def table_range_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders range-partitioned by receipt number, and return partition statistics."""
    layout = Layout(
        RangePartitioning("receipt_no", start=1000, end=490_000, interval=20_000)
    )
    table_name = Workspace(spark, "by_range").table("orders")
    table = save_table(read_table(spark, data_dir, "store_orders"), table_name, layout)
    range_start = col(PARTITION_KEY).try_cast("bigint")
    partition_kind = when(range_start.isNull(), col(PARTITION_KEY)).otherwise("range")
    return (
        table.read(with_partition_key=True)
        .groupBy(PARTITION_KEY)
        .agg(
            partition_kind.alias("kind"),
            range_start.alias("range_start"),
            count("*").alias("n"),
            F.min("receipt_no").alias("min_receipt"),
            F.max("receipt_no").alias("max_receipt"),
        )
        .drop(PARTITION_KEY)
    )


def table_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition orders by month, cluster by customer, and return monthly totals per customer."""
    layout = Layout(TimePartitioning("order_ts", "month"), cluster_by="customer_id")
    table_name = Workspace(spark, "clustered").table("orders")
    table = save_table(read_table(spark, data_dir, "store_orders"), table_name, layout)
    return (
        table.read(with_partition_key=True)
        .groupBy(
            col(PARTITION_KEY).try_cast("date").alias("order_month"), "customer_id"
        )
        .agg(
            count("*").alias("n"),
            F.sum(finite_or_null(col("subtotal"))).alias("subtotal_sum"),
        )
    )


def table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the order extracts as a table, export its schema and return its metadata."""
    orders = read_table(spark, data_dir, "store_orders")
    workspace = Workspace(spark, "described")
    save_table(orders, workspace.table("orders"), description="order extracts")
    table = Table(spark, workspace.table("orders"))
    write_field_list(table.schema(), workspace.path("orders.json"))
    return table.describe()


def table_copy_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the purchases table, drop the source, and report which steps succeed on a rerun."""
    workspace = Workspace(spark, "archive")
    purchases = read_table(spark, data_dir, "movie_guests")
    source = save_table(
        purchases,
        workspace.table("purchases"),
        Layout(TimePartitioning("create_ts", "month")),
    )
    target = Table(spark, workspace.table("purchases", dataset="archive"))
    steps: list[Callable[[], object]] = [
        lambda: source.copy_to(target.name),
        lambda: source.copy_to(target.name),
        source.drop,
        source.drop,
        lambda: source.copy_to(f"{target.name}_again"),
    ]
    results = []
    for step_no, step in enumerate(steps, 1):
        try:
            step()
            succeeded = True
        except (TableExistsError, TableMissingError):
            succeeded = False
        source_count = source.read().count() if source.exists() else None
        target_stats = target.read().agg(count("*"), F.sum("quantity")).first()
        results.append((step_no, succeeded, source_count, *target_stats))
    return create_small_dataframe(
        spark,
        results,
        "step_no int, succeeded boolean, source_rows bigint, "
        "copy_rows bigint, copy_quantity bigint",
    )


def table_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export an orders table as CSV and read the files back without data loss."""
    orders = read_table(spark, data_dir, "store_orders").select(
        *("order_id", "brand", "customer_id", "order_ts"),
        *("subtotal", "guest_count", "order_note", "updated_ts"),
    )
    workspace = Workspace(spark, "csv_export")
    exports.export_table(
        save_table(orders, workspace.table("orders")), workspace.path("export")
    )
    return read_csv(spark, workspace.path("export"), orders.schema)


def zipped_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reviews as zipped CSV files and read the archives back."""
    reviews = read_table(spark, data_dir, "reviews")
    workspace = Workspace(spark, "zip_export")
    exports.export_zipped(reviews, workspace.path("staged"), workspace.path("delivery"))
    return exports.read_zipped(spark, workspace.path("delivery"), reviews.schema)
