"""Queries that publish to topics and message folders, or consume topic, order and log streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.functions.temporal import format_datetime
from loadwright.plans import (
    read_table,
    read_table_stream,
    create_stream_target,
    table_path,
)
from loadwright.streaming import messages, topics
from loadwright.streaming.alerts import upsert_log_alerts
from loadwright.streaming.runner import StreamRun
from loadwright.streaming.sales import upsert_store_sales, build_order_records
from loadwright.streaming.tables import append_stream
from loadwright.workspace import Workspace


def topic_publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders to a topic, keyed by store, and decode the published records."""
    workspace = Workspace(spark, "publish")
    records = build_order_records(read_table_stream(spark, data_dir, "store_orders"))
    topics.publish(
        records,
        workspace.path("broker"),
        "orders",
        StreamRun(workspace.path("checkpoint")),
    )
    published_df = topics.read_published(spark, workspace.path("broker"))
    return topics.decode_values(published_df, "order_id bigint, brand string").select(
        "kind",
        col("key_bytes").cast("string").alias("record_key"),
        "object.order_id",
        "object.brand",
        col("bare_string").alias("note"),
        "partition_no",
    )


def topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the till topics from their earliest offsets, with a printable line per record."""
    records = topics.subscribe(
        spark, table_path(data_dir, "topic_records"), pattern=r"till\..*"
    )
    lines = topics.with_record_line(records).drop("record_ts")
    return append_stream(lines, *create_stream_target(spark, "till_records"))


def stream_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all topics into a typed table, flagging malformed records instead of failing."""
    records = topics.subscribe(spark, table_path(data_dir, "topic_records"))
    return append_stream(
        topics.decode_till_records(records), *create_stream_target(spark, "decoded")
    )


def stream_topic_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest value for each key, emulating log compaction."""
    records = topics.subscribe(spark, table_path(data_dir, "topic_records"))
    return topics.upsert_latest_values(
        records, *create_stream_target(spark, "latest_values")
    )


def message_publish_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each order version with the store as ordering key, and read the messages back."""
    orders = read_table(spark, data_dir, "store_orders")
    messages_df = messages.build_numbered_messages(
        orders.select("order_id", "updated_ts", "store_id").distinct(),
        key=col("store_id"),
        order=["updated_ts", "order_id"],
        text=format_datetime(col("updated_ts")),
        attributes={"format": "String", "order_by": "datetime"},
    )
    output_dir = Workspace(spark, "announce").path("messages")
    messages.publish_ordered(
        messages_df.drop("updated_ts", "store_id"), output_dir, is_sorted=True
    )
    return messages.read_messages(spark, output_dir, "order_id bigint").select(
        "ordering_key",
        "seq",
        "order_id",
        col("data").cast("string"),
        col("attributes")["format"].alias("attr_format"),
        col("attributes")["order_by"].alias("attr_order_by"),
    )


def stream_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each store's mean order amounts as orders and corrections arrive."""
    orders = read_table_stream(spark, data_dir, "store_orders")
    stores = read_table(spark, data_dir, "stores")
    return upsert_store_sales(
        orders, stores, *create_stream_target(spark, "store_sales")
    )


def stream_log_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each 10-minute window in which a job logs an error or at least three warnings."""
    log_lines = read_table_stream(spark, data_dir, "job_logs")
    return upsert_log_alerts(log_lines, *create_stream_target(spark, "log_alerts"))
