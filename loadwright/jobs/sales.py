"""Sales reports over overlapping extracts of the order database.

An order may appear in several versions. Orders are deduplicated to the latest `updated_ts` before
any other filter is applied, so that a correction can remove an order from a report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from loadwright.functions.numbers import finite_or_null, is_finite
from loadwright.functions.temporal import (
    convert_timezone,
    format_date,
    parse_leading_datetime,
    timestamp_ntz_literal,
)
from loadwright.operators.calendar import fill_missing_days, with_fiscal_calendar
from loadwright.operators.grouping import get_latest_versions
from loadwright.operators.joins import join_lookup, prefilter_by_keys
from loadwright.operators.metrics import TAX_RATE, classify_by_mean
from loadwright.sources.stores import get_store_time_zones
from loadwright.warehouse.layout import TimePartitioning, Layout
from loadwright.warehouse.merge import upsert
from loadwright.warehouse.tables import Table

CURRENT_ORDER_COLUMNS = (
    "order_id bigint, brand string, customer_id bigint, store_id bigint, channel_id bigint, "
    "order_ts timestamp_ntz, subtotal double, updated_ts timestamp_ntz"
)
DAILY_SALES_COLUMNS = (
    "business_date date, run_no int, orders bigint, subtotal_sum double"
)


def get_current_orders(extracts: DataFrame, *columns: str) -> DataFrame:
    """Return `order_id` and the given columns from the latest version of each order."""
    versions = extracts.select("order_id", "updated_ts", *columns)
    return get_latest_versions(versions, ["order_id"], "updated_ts").drop("updated_ts")


def merge_extract(extract: DataFrame, table: Table) -> int:
    """Merge an extract into the table of current orders, which is partitioned by month."""
    table.create(CURRENT_ORDER_COLUMNS, Layout(TimePartitioning("order_ts", "month")))
    return upsert(table, extract, ["order_id"], "updated_ts")


def with_local_times(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's `zone`, `order_ts` as `local_ts`, and `business_date` as `business_utc`.

    A missing time zone defaults to UTC. A zone that is not a valid IANA name yields null timestamps.
    """
    orders_with_zone = join_lookup(orders, get_store_time_zones(stores), ["store_id"])
    resolved_zone = when(col("zone").isNull(), "UTC").otherwise(col("iana_zone"))
    business_time = parse_leading_datetime(col("business_date"))
    return orders_with_zone.withColumns(
        {
            "zone": coalesce("zone", lit("UTC")),
            "local_ts": convert_timezone(col("order_ts"), "UTC", resolved_zone),
            "business_utc": convert_timezone(business_time, resolved_zone, "UTC"),
        }
    ).drop("iana_zone")


def aggregate_fiscal_week_sales(
    extracts: DataFrame,
    stores: DataFrame,
    fiscal_weeks: DataFrame,
    rate: float = TAX_RATE,
) -> DataFrame:
    """Aggregate sales by store and fiscal week, using the store's local date.

    A missing or invalid time zone defaults to UTC, and dates outside the calendar get a null week,
    so every order with a timestamp and a finite subtotal is counted exactly once.
    """
    orders = get_current_orders(extracts, "store_id", "order_ts", "subtotal")
    orders = orders.filter(col("order_ts").isNotNull() & is_finite(col("subtotal")))
    local_time = convert_timezone(
        col("order_ts"), "UTC", coalesce("iana_zone", lit("UTC"))
    )
    daily = (
        join_lookup(
            orders, get_store_time_zones(stores), ["store_id"], keys_from=extracts
        )
        .groupBy("store_id", local_time.cast("date").alias("business_date"))
        .agg(count("*").alias("orders"), F.sum("subtotal").alias("subtotal"))
    )
    order_count = F.sum("orders")
    subtotal_sum = F.sum("subtotal")
    return (
        with_fiscal_calendar(daily, fiscal_weeks)
        .groupBy("store_id", "fiscal_year", "fiscal_week")
        .agg(
            order_count.alias("orders"),
            subtotal_sum.alias("subtotal_sum"),
            (subtotal_sum * rate).alias("taxed_sum"),
            (subtotal_sum / order_count).alias("subtotal_mean"),
        )
    )


def daily_sales(extracts: DataFrame, *keys: str) -> DataFrame:
    """Count orders and sum finite subtotals by `keys` and UTC date, skipping null timestamps."""
    orders = get_current_orders(extracts, *keys, "order_ts", "subtotal").dropna(
        subset="order_ts"
    )
    return orders.groupBy(
        *keys, col("order_ts").cast("date").alias("business_date")
    ).agg(
        count("*").alias("orders"),
        F.sum(finite_or_null(col("subtotal"))).alias("subtotal_sum"),
    )


def gap_fill_store_sales(extracts: DataFrame) -> DataFrame:
    """Return daily sales per store, zero-filling missing days between its first and last order."""
    fill_values = {"orders": 0, "subtotal_sum": 0.0}
    daily = (
        daily_sales(extracts, "store_id").dropna(subset="store_id").fillna(fill_values)
    )
    filled = fill_missing_days(daily, ["store_id"], "business_date", fill_values)
    date_text = format_date(col("business_date")).alias("date_text")
    return filled.select("store_id", "business_date", date_text, *fill_values)


def classify_customer_value(extracts: DataFrame, rate: float = TAX_RATE) -> DataFrame:
    """Sum each customer's taxed spend and label it High or Low relative to the customer mean."""
    orders = get_current_orders(extracts, "customer_id", "subtotal")
    totals = (
        orders.filter(col("customer_id").isNotNull() & is_finite(col("subtotal")))
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            F.sum(col("subtotal") * rate).alias("taxed_total"),
        )
    )
    return classify_by_mean(totals, "taxed_total")


def refresh_daily_sales(
    extracts: DataFrame,
    table: Table,
    run_time: dt.datetime,
    run_no: int,
    offset: int = -1,
    rollback: int | None = None,
) -> None:
    """Refresh daily sales partitions from the order versions updated before `run_time`.

    The refresh window ends `offset` days from the run date and starts `rollback` days before that.
    Partitions in the window with no orders are dropped. Partitions outside it are left untouched,
    even if stale. If `rollback` is None, a full refresh is performed.
    """
    snapshot = extracts.filter(col("updated_ts") < timestamp_ntz_literal(run_time))
    table.create_or_verify(
        DAILY_SALES_COLUMNS, Layout(TimePartitioning("business_date", "day"))
    )

    def aggregate_daily(versions: DataFrame) -> DataFrame:
        return daily_sales(versions).withColumn("run_no", lit(run_no))

    if rollback is None:
        # Repartition, or this small result would go to one task that writes every file serially.
        parallelism = extracts.sparkSession.sparkContext.defaultParallelism
        table.replace(
            aggregate_daily(snapshot).repartition(parallelism, "business_date"),
            in_place=True,
        )
        return
    window = [
        run_time.date() + dt.timedelta(days=offset - lag) for lag in range(rollback + 1)
    ]
    # Only orders with a version in the window matter, but deduplication needs all their versions.
    in_window = snapshot.filter(col("order_ts").cast("date").isin(window))
    daily = aggregate_daily(prefilter_by_keys(snapshot, in_window, ["order_id"]))
    table.replace_partitions(daily, [day.isoformat() for day in window])
