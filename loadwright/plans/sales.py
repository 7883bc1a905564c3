"""Reports, estimates and predictions over the order database extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, trunc, when

from loadwright.frames import create_small_dataframe
from loadwright.functions.numbers import is_finite
from loadwright.functions.temporal import timestamp_ntz_literal
from loadwright.jobs import sales
from loadwright.models.order_value import fit_order_value_model
from loadwright.operators import estimates, grouping, sketches
from loadwright.operators.calendar import build_date_spine, with_fiscal_calendar
from loadwright.operators.metrics import label_high_low
from loadwright.plans import read_table
from loadwright.warehouse.tables import Table
from loadwright.workspace import Workspace, pin


def fiscal_calendar_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine for 2021 through 2025 with fiscal year, week, quarter and period."""
    date_spine = build_date_spine(spark, dt.date(2021, 1, 1), dt.date(2025, 12, 31))
    return with_fiscal_calendar(date_spine, read_table(spark, data_dir, "fiscal_weeks"))


def fiscal_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store and fiscal week, overwrite the report table and return its rows."""
    stores, weeks = (
        read_table(spark, data_dir, name) for name in ("stores", "fiscal_weeks")
    )
    report = sales.aggregate_fiscal_week_sales(
        _read_order_extracts(spark, data_dir), stores, weeks
    )
    return (
        Table(spark, Workspace(spark, "sales").table("fiscal_sales"))
        .replace(report)
        .read()
    )


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per store so that missing days are visible."""
    return sales.gap_fill_store_sales(_read_order_extracts(spark, data_dir))


def customer_value_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer as High or Low based on their spend including tax."""
    return sales.classify_customer_value(_read_order_extracts(spark, data_dir))


def rolling_window_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily sales as of 2024-03-21, then refresh a 14-day lookback window as of 2024-04-01."""
    extracts = _read_order_extracts(spark, data_dir)
    table = Table(spark, Workspace(spark, "sales").table("daily_sales"))
    sales.refresh_daily_sales(extracts, table, dt.datetime(2024, 3, 21), run_no=1)
    sales.refresh_daily_sales(
        extracts, table, dt.datetime(2024, 4, 1), run_no=2, rollback=13
    )
    return table.read()


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each customer's receipt numbers into a sorted array and add its size."""
    extracts = _read_order_extracts(spark, data_dir)
    customer_receipts = grouping.group_values(
        extracts, ["customer_id"], "receipt_no", "receipts"
    )
    return customer_receipts.withColumn("n", size("receipts").cast("bigint"))


def customer_receipt_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each customer's receipt numbers, with counts, for arrays too large for one row."""
    pages = grouping.group_values_paginated(
        _read_order_extracts(spark, data_dir), ["customer_id"], "receipt_no"
    )
    return pages.withColumnRenamed("values", "receipts")


def population_max_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's maximum receipt number, using each till's receipts as a sample."""
    extracts = _read_order_extracts(spark, data_dir)
    return estimates.estimate_population(
        extracts, ["store_id", "till_no"], "receipt_no"
    )


def pooled_estimate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's receipt count estimates over all combinations of its three tills."""
    orders = _read_order_extracts(spark, data_dir).filter(col("store_id").isNotNull())
    return estimates.summarize_pooled_estimates(
        orders, ["store_id"], "till_no", "receipt_no", [1, 2, 3]
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per store and month, per store, per month and overall."""
    month = trunc(col("order_ts").cast("date"), "month")
    orders = _read_order_extracts(spark, data_dir).withColumn("order_month", month)
    counts = sketches.approx_distinct_rollup(
        orders, ["store_id", "order_month"], "customer_id"
    )
    has_store = col("store_id").isNotNull()
    has_month = col("order_month").isNotNull()
    level = (
        when(has_store & has_month, "store_month")
        .when(has_store, "store")
        .when(has_month, "month")
        .otherwise("all")
    )
    return counts.select(level.alias("level"), "*").withColumnRenamed(
        "distinct", "customers"
    )


def approx_subtotal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile subtotals for each store."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.approx_quantiles(
        _read_order_extracts(spark, data_dir), ["store_id"], "subtotal", quantiles
    )


def ltv_label_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a High/Low classifier on orders before March 2024 and score the later orders."""
    input_columns = (
        "brand",
        "store_id",
        "channel_id",
        "order_ts",
        "guest_count",
        "subtotal",
    )
    orders = sales.get_current_orders(
        _read_order_extracts(spark, data_dir), *input_columns
    )
    orders = pin(
        orders.filter(col("order_ts").isNotNull() & is_finite(col("subtotal")))
    )
    is_training = col("order_ts") < timestamp_ntz_literal(dt.datetime(2024, 3, 1))
    model = fit_order_value_model(orders.filter(is_training))
    if model is None:
        return create_small_dataframe(
            spark, [], "order_id bigint, ltv string, p_high double"
        )
    label = label_high_low(col("subtotal"), model.mean_subtotal).alias("ltv")
    return model.score(orders.filter(~is_training)).select("order_id", label, "p_high")


def _read_order_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_orders")
