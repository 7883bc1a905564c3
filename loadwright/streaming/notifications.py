"""Streaming jobs for object-store notifications, which may be late, duplicated or out of order."""

from __future__ import annotations

import datetime as dt
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    size,
    struct,
    when,
)

from loadwright.functions.temporal import floor_time, micros_between
from loadwright.operators.conform import REJECT_REASON, bad_rows, good_rows
from loadwright.sources.notifications import (
    HISTORY_COLUMNS,
    METADATA_UPDATE_EVENT,
    REMOVAL_EVENTS,
    UPLOAD_EVENT,
    parse_history_rows,
    parse_storage_events,
)
from loadwright.streaming.runner import StreamRun, deduplicate_stream
from loadwright.streaming.tables import BatchTable, append_stream, upsert_stream
from loadwright.warehouse.loads import LoadMode
from loadwright.workspace import cached

_OBJECT_KEY_COLUMNS = ["bucket_id", "object_id"]


def drain_subscription(deliveries: DataFrame, table: str, run: StreamRun) -> DataFrame:
    """Append every delivery unchanged, and return each saved message with a `deliveries` count."""
    saved = append_stream(deliveries, table, run)
    attribute_count = when(col("attrs").isNull(), 0).otherwise(size("attrs"))
    message_columns = ["message_id", "publish_time", "payload", "ordering_key"]
    per_message = saved.groupBy(
        *message_columns, attribute_count.alias("attribute_count")
    )
    return per_message.agg(count("*").alias("deliveries"))


def load_history(
    deliveries: DataFrame, table: str, run: StreamRun, mode: LoadMode = "append"
) -> DataFrame:
    """Load one history row per valid delivery, and write invalid ones to `<table>_rejected`.

    In `replace` mode, batches from earlier runs are dropped from both tables once this run has
    drained the stream, so a run with no new input empties them. A run that fails or times out
    drops nothing, and its restart is treated as part of the same run.
    """
    if mode not in get_args(LoadMode):
        raise ValueError(f"the mode must be one of {get_args(LoadMode)}")
    spark = deliveries.sparkSession
    parsed = parse_history_rows(deliveries)
    history = BatchTable(spark, table, parsed.select(*HISTORY_COLUMNS).schema)
    rejected_schema = parsed.select(
        "message_id", "rejected_payload", REJECT_REASON
    ).schema
    rejected = BatchTable(spark, f"{table}_rejected", rejected_schema)

    def save_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            history.save(good_rows(cached_df), batch_id)
            rejected.save(bad_rows(cached_df), batch_id)

    last_finished_batch = int(history.table.properties().get("last_finished_batch", -1))
    if run.execute(spark, parsed.writeStream.foreachBatch(save_batch)):
        latest_batch = max(
            [last_finished_batch, *history.batch_ids(), *rejected.batch_ids()]
        )
        if mode == "replace":
            history.drop_through(last_finished_batch)
            rejected.drop_through(last_finished_batch)
        history.table.set_properties(last_finished_batch=str(latest_batch))
    return history.read()


def upsert_object_state(deliveries: DataFrame, table: str, run: StreamRun) -> DataFrame:
    """Upsert each object's latest `generation` and that generation's `is_live` flag.

    The state is the maximum (generation, removal flag) pair. It is unaffected by arrival order or
    duplicates, and the removal of an older generation cannot override a newer one.
    """
    event_type = col("event_type")
    events = parse_storage_events(deliveries).filter(
        event_type.isin(UPLOAD_EVENT, METADATA_UPDATE_EVENT, *REMOVAL_EVENTS)
    )
    latest = F.max(
        struct("generation", event_type.isin(*REMOVAL_EVENTS).alias("removed"))
    )
    state = (
        events.dropna(subset=[*_OBJECT_KEY_COLUMNS, "generation"])
        .groupBy(*_OBJECT_KEY_COLUMNS)
        .agg(
            latest["generation"].alias("generation"),
            (~latest["removed"]).alias("is_live"),
            F.max("publish_time").alias("last_publish_time"),
        )
    )
    return upsert_stream(state, table, _OBJECT_KEY_COLUMNS, run)


def upsert_hourly_counts(
    deliveries: DataFrame, table: str, run: StreamRun
) -> DataFrame:
    """Count `events` and `overwrites` per hour of event time, bucket and event type."""
    hour = floor_time(col("event_time"), dt.timedelta(hours=1)).alias("hour_start")
    keys = ["hour_start", "bucket_id", "event_type"]
    events = parse_storage_events(deliveries).select(
        "message_id", hour, *keys[1:], "is_overwrite"
    )
    counts = (
        deduplicate_stream(events.dropna(subset=keys), "message_id")
        .groupBy(*keys)
        .agg(count("*").alias("events"), count_if("is_overwrite").alias("overwrites"))
    )
    return upsert_stream(counts, table, keys, run)


def append_overwrite_pairs(
    deliveries: DataFrame,
    table: str,
    run: StreamRun,
    max_gap: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Join each overwriting upload to the removals of the old generation within `max_gap`.

    The join key includes a time bin of width `2 * max_gap`, and each upload is exploded into the
    two bins that its match range overlaps. Messages far apart in time are therefore never compared.
    """
    events = parse_storage_events(deliveries)
    publish_time = col("publish_time")
    bin_width = 2 * max_gap
    version_keys = [*_OBJECT_KEY_COLUMNS, "old_generation"]

    def build_join_side(
        id_column: str, event_types: tuple[str, ...], generation_column: str
    ) -> DataFrame:
        filtered = events.filter(col("event_type").isin(*event_types))
        renamed = filtered.withColumnsRenamed(
            {"message_id": id_column, generation_column: "old_generation"}
        )
        return deduplicate_stream(
            renamed.select(id_column, *version_keys, publish_time).dropna(), id_column
        )

    time_bins = array(
        *[
            floor_time(bound, bin_width)
            for bound in (publish_time - max_gap, publish_time + max_gap)
        ]
    )
    uploads = build_join_side("upload_id", (UPLOAD_EVENT,), "overwrote_generation")
    uploads = uploads.withColumn("slot", explode(time_bins))
    uploads = uploads.withColumnRenamed("publish_time", "uploaded")
    removals = build_join_side("removal_id", REMOVAL_EVENTS, "generation")
    removals = removals.withColumn("slot", floor_time(publish_time, bin_width))

    gap_micros = micros_between(col("uploaded"), publish_time)
    pairs = (
        uploads.join(removals, [*version_keys, "slot"])
        .filter(F.abs(gap_micros) <= max_gap // dt.timedelta(microseconds=1))
        .select(
            "upload_id", "removal_id", *version_keys, gap_micros.alias("gap_micros")
        )
    )
    return append_stream(pairs, table, run)
