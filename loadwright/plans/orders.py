"""Row-level queries over the order database extracts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from loadwright.frames import union_all
from loadwright.functions import temporal
from loadwright.functions.numbers import sum_integers
from loadwright.jobs.costs import priced_items
from loadwright.jobs.sales import with_local_times
from loadwright.operators.conform import bad_rows
from loadwright.operators.filters import (
    validate_timestamp_text,
    where_day,
    where_equals,
)
from loadwright.operators.metrics import TAX_RATE
from loadwright.operators.ordering import get_top_rows
from loadwright.operators.usercode import map_rows
from loadwright.plans import register_table, read_table
from loadwright.sinks.quarantine import append_report
from loadwright.sources.stores import read_store_dimension
from loadwright.workspace import Workspace

_VERSION_KEY_COLUMNS = ("order_id", "updated_ts")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter orders by a specific, empty and null brand, and union the labelled results."""
    orders = read_table(spark, data_dir, "store_orders").select(
        *_VERSION_KEY_COLUMNS, "brand"
    )
    brand_filters = {"text": "Café Olvane", "empty": "", "null": None}
    return union_all(
        where_equals(orders, "brand", brand).select(
            lit(label).alias("filter_label"), "*"
        )
        for label, brand in brand_filters.items()
    )


def filter_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter orders to business date 2024-01-13 and quarantine rows with invalid timestamps."""
    orders = read_table(spark, data_dir, "store_orders")
    invalid = bad_rows(
        validate_timestamp_text(
            orders.select(*_VERSION_KEY_COLUMNS, "business_date"), "business_date"
        )
    )
    append_report(invalid, Workspace(spark, "business_day").path("invalid"))
    filtered = where_day(
        orders, "business_date", dt.date(2024, 1, 13), output="business_ts"
    )
    return filtered.select(*_VERSION_KEY_COLUMNS, "business_ts", "subtotal")


def top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 order versions by subtotal, deduplicating rows of the same version."""
    orders = read_table(spark, data_dir, "store_orders").select(
        *_VERSION_KEY_COLUMNS, "store_id", "subtotal"
    )
    order_by = [desc("subtotal"), asc("order_id"), desc("updated_ts")]
    top_rows = get_top_rows(
        orders.dropna(subset="subtotal"), order_by, 100, distinct=True
    )
    return top_rows.withColumn("place", col("place").cast("int"))


def order_date_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive due dates and lookback windows relative to each row's `updated_ts`."""
    reference_ts = col("updated_ts")
    window_start, window_end = temporal.date_window(reference_ts, offset=-1, rollback=6)
    new_year_ts = temporal.timestamp_ntz_literal(dt.datetime(2024, 1, 1))
    return read_table(spark, data_dir, "store_orders").select(
        *_VERSION_KEY_COLUMNS,
        temporal.format_date(reference_ts).alias("today_text"),
        temporal.subtract_one_day(reference_ts).alias("yesterday_ts"),
        temporal.day_offset(reference_ts, 30).alias("due_date"),
        window_start.alias("window_first"),
        window_end.alias("window_last"),
        temporal.format_date(window_start, "yyyyMMdd").alias("window_first_text"),
        temporal.days_between(col("order_ts"), new_year_ts).alias("days_to_new_year"),
    )


def epoch_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert payment epochs to timestamps, and order and business timestamps to epoch seconds."""
    business_ts = temporal.parse_datetime(col("business_date"), allow_date=True)
    return read_table(spark, data_dir, "store_orders").select(
        *_VERSION_KEY_COLUMNS,
        temporal.epoch_to_time(col("paid_epoch")).alias("paid_ts"),
        temporal.time_to_epoch(col("order_ts")).alias("order_epoch"),
        temporal.time_to_epoch(business_ts).alias("business_epoch"),
    )


def store_dimension_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store dimension from the catalog, with columns renamed for lookups."""
    dataset = Workspace(spark, "stores").dataset()
    register_table(spark, data_dir, "stores", dataset)
    return read_store_dimension(spark, dataset, "stores")


def store_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert order timestamps to each store's time zone and local business timestamps to UTC."""
    orders, stores = (
        read_table(spark, data_dir, name) for name in ("store_orders", "stores")
    )
    return with_local_times(orders, stores).select(
        *_VERSION_KEY_COLUMNS, "zone", "local_ts", "business_utc"
    )


def tender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the payment amounts for each order."""
    paid_cents = sum_integers(col("tender_cents")).alias("paid_cents")
    return read_table(spark, data_dir, "store_orders").select(
        *_VERSION_KEY_COLUMNS, paid_cents
    )


def user_function_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total with tax, rounded to two decimals, using a Python function."""

    def apply_tax(subtotal: float | None, rate: float) -> float | None:
        return (
            None
            if subtotal is None or math.isnan(subtotal)
            else round(subtotal * rate, 2)
        )

    orders = read_table(spark, data_dir, "store_orders")
    taxed_orders = map_rows(
        orders, apply_tax, ["subtotal"], "taxed_total", "double", rate=TAX_RATE
    )
    return taxed_orders.select(*_VERSION_KEY_COLUMNS, "taxed_total")


def composite_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same typed pricing pipeline to orders and movies with different tax rates."""
    orders = read_table(spark, data_dir, "store_orders").select("order_id", "subtotal")
    movies = read_table(spark, data_dir, "movies")
    movies = movies.select("mid", col("price").cast("double"), "title")
    priced_dfs = {
        "orders": orders.toDF("id", "cost").transform(priced_items, TAX_RATE),
        "movies": movies.toDF("id", "cost", "name").transform(priced_items, 1.05),
    }
    return union_all(
        df.select(lit(name).alias("source"), "*") for name, df in priced_dfs.items()
    )
