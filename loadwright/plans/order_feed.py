"""Queries over the partner channels' order files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from loadwright.frames import create_small_dataframe
from loadwright.jobs import audits, order_feed
from loadwright.jobs.transcoding import transcode_lines
from loadwright.operators.conform import bad_rows
from loadwright.plans import read_table, table_path
from loadwright.sources.lines import read_lines, skip_headers
from loadwright.warehouse.loads import TooManyBadRowsError
from loadwright.warehouse.tables import Table
from loadwright.workspace import Workspace, cached


def order_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all valid subtotals and the number of rejected lines."""
    return order_feed.mean_subtotal(spark, table_path(data_dir, "order_feed"))


def order_ltv_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each line with a valid subtotal as High or Low relative to the global mean."""
    return order_feed.classify_orders(spark, table_path(data_dir, "order_feed"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the partner order files against the order database."""
    orders = read_table(spark, data_dir, "store_orders")
    return order_feed.reconcile(table_path(data_dir, "order_feed"), orders)


def order_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected line count and first rejected line number per file and reason."""
    return audits.count_feed_rejects(
        read_lines(spark, table_path(data_dir, "order_feed"))
    )


def order_feed_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losslessly transcode each order file from its source encoding to UTF-8."""
    workspace = Workspace(spark, "transcode")
    lines = read_lines(spark, table_path(data_dir, "order_feed"))
    transcoded = transcode_lines(
        lines, workspace.path("lines.parquet"), report=workspace.path("unreadable")
    )
    return transcoded.withColumn("line_text", col("raw_line").cast("string")).drop(
        "raw_line"
    )


def order_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order table twice to show that the second load overwrites the first."""
    workspace = Workspace(spark, "order_load")
    table = Table(spark, workspace.table("orders"))
    for attempt in (1, 2):
        quarantine = workspace.path(f"rejected_{attempt}")
        order_feed.replace_orders(
            table_path(data_dir, "order_feed"), table, quarantine=quarantine
        )
    return table.read()


def order_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all date partitions, overwrite one, clear the next, and aggregate by date and load."""
    workspace = Workspace(spark, "order_reload")
    table = Table(spark, workspace.table("orders"))
    quarantine = workspace.path("rejected")
    lines = read_lines(spark, table_path(data_dir, "order_feed"))
    order_feed.load_all_dates(lines, table, 1, quarantine)
    order_feed.reload_date(lines, dt.date(2024, 1, 13), table, 2, quarantine)
    order_feed.reload_date(lines.filter(lit(False)), dt.date(2024, 1, 14), table, 3)
    grouped = table.read().groupBy("order_date", "load_no")
    return grouped.agg(count("*").alias("n"), F.sum("subtotal").alias("subtotal_sum"))


def order_tax_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders with tax applied and write them out by band (over or below the threshold)."""
    workspace = Workspace(spark, "order_tax")
    table = Table(spark, workspace.table("taxed_orders"))
    feed_path = table_path(data_dir, "order_feed")
    order_feed.load_taxed_orders(
        feed_path, table, workspace.path("bands"), quarantine=workspace.path("rejected")
    )
    return table.read()


def bulk_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two append loads and two replace loads, and return the outcome of each.

    The first replace sets `max_bad_rows` too low, so it fails if the feed has any bad rows.
    """
    table = Table(spark, Workspace(spark, "bulk_load").table("orders"))
    lines = read_lines(spark, table_path(data_dir, "order_feed"))
    outcomes = []
    # Each load builds the same query plan and reuses this cache, so the feed is parsed only once.
    with cached(order_feed.validate_orders(skip_headers(lines))) as validated:
        n_bad = bad_rows(validated).count()
        strict_limit = max(n_bad - 1, 0)
        attempts = [
            ("append", n_bad),
            ("append", n_bad),
            ("replace", strict_limit),
            ("replace", n_bad),
        ]
        for attempt, (mode, max_bad_rows) in enumerate(attempts, 1):
            try:
                report = order_feed.bulk_load(
                    lines, table, mode=mode, max_bad_rows=max_bad_rows
                )
                outcome = (True, report.rejected, report.loaded)
            except TooManyBadRowsError as exc:
                outcome = (False, exc.rejected, 0)
            table_stats = table.read().agg(count("*"), F.sum("subtotal")).first()
            outcomes.append((attempt, *outcome, *table_stats))
    return create_small_dataframe(
        spark,
        outcomes,
        "attempt int, succeeded boolean, bad_rows bigint, loaded_rows bigint, "
        "table_rows bigint, subtotal_sum double",
    )
