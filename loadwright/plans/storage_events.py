"""Streaming and batch queries over object storage notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs import audits, storage_history
from loadwright.plans import read_table, read_table_stream, create_stream_target
from loadwright.streaming import notifications


def notification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all available notifications into the typed history table."""
    stream_df = read_table_stream(spark, data_dir, "bucket_messages")
    return notifications.load_history(
        stream_df, *create_stream_target(spark, "history")
    )


def stream_bucket_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each object's latest version and whether it still exists."""
    stream_df = read_table_stream(spark, data_dir, "bucket_messages")
    return notifications.upsert_object_state(
        stream_df, *create_stream_target(spark, "objects")
    )


def stream_bucket_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly storage event counts, deduplicating redelivered messages."""
    stream_df = read_table_stream(spark, data_dir, "bucket_messages")
    return notifications.upsert_hourly_counts(
        stream_df, *create_stream_target(spark, "hourly_events")
    )


def stream_overwrite_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each overwriting upload to the removal event for the version it replaced."""
    stream_df = read_table_stream(spark, data_dir, "bucket_messages")
    return notifications.append_overwrite_pairs(
        stream_df, *create_stream_target(spark, "overwrites")
    )


def notification_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile notification fields to detect drift from the history table's schema."""
    return storage_history.profile_fields(
        read_table(spark, data_dir, "bucket_messages")
    )


def notification_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values omitted from the history table due to unknown fields or parse failures."""
    return audits.count_lost_notification_values(
        read_table(spark, data_dir, "bucket_messages")
    )


def object_version_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each object version back to its earliest known ancestor."""
    return storage_history.build_version_lineage(
        read_table(spark, data_dir, "bucket_messages")
    )
