"""Parse object store notifications, each delivered as a JSON `payload` and an `attrs` map.

All transformations are row-wise, so they work on both streaming and batch DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    map_keys,
    try_element_at,
    when,
)

from loadwright.frames import with_columns_no_pushdown
from loadwright.functions.jsontext import parse_object
from loadwright.functions.numbers import parse_integer
from loadwright.functions.temporal import parse_utc_time
from loadwright.operators.conform import REJECT_REASON

DELIVERY_COLUMNS = (
    "message_id bigint, publish_time timestamp_ntz, payload binary, attrs map<string,string>, "
    "ordering_key string"
)

# Event types emitted by the object store.
UPLOAD_EVENT = "OBJECT_FINALIZE"
METADATA_UPDATE_EVENT = "OBJECT_METADATA_UPDATE"
REMOVAL_EVENTS = ("OBJECT_DELETE", "OBJECT_ARCHIVE")

# History table schema. Column names match the notification field names.
HISTORY_COLUMNS = {
    "kind": "string",
    "id": "string",
    "selfLink": "string",
    "name": "string",
    "bucket": "string",
    "generation": "bigint",
    "metageneration": "bigint",
    "contentType": "string",
    "timeCreated": "timestamp",
    "updated": "timestamp",
    "storageClass": "string",
    "timeStorageClassUpdated": "timestamp",
    "size": "bigint",
    "md5Hash": "string",
    "mediaLink": "string",
    "crc32c": "string",
    "etag": "string",
    "objectGeneration": "bigint",
    "objectId": "string",
    "eventType": "string",
    "payloadFormat": "string",
    "notificationConfig": "string",
    "eventTime": "timestamp",
    "overwroteGeneration": "bigint",
    "bucketId": "string",
    "overwrittenByGeneration": "bigint",
}
PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "bigint": parse_integer,
    "timestamp": parse_utc_time,
}


def parse_history_rows(deliveries: DataFrame) -> DataFrame:
    """Merge payload and attributes into the history columns, with attributes taking precedence.

    Rows keep their `message_id`. If the payload is not a complete JSON object, `REJECT_REASON` is
    set and the raw payload is kept in `rejected_payload`. Unparseable values are null.
    """
    payload_schema = ", ".join(f"{name} string" for name in HISTORY_COLUMNS)
    payload = parse_object(col("payload"), payload_schema)
    parsed_df = with_columns_no_pushdown(
        deliveries, {"_payload": payload, "_keys": map_keys("attrs")}
    )
    is_malformed = col("_payload").isNull()

    def resolve_field(name: str) -> Column:
        is_attribute = array_contains("_keys", name)
        return (
            when(is_attribute, _attribute(name))
            .otherwise(col("_payload")[name])
            .alias(name)
        )

    merged_df = parsed_df.select(
        "message_id",
        *map(resolve_field, HISTORY_COLUMNS),
        when(is_malformed, col("payload")).alias("rejected_payload"),
        when(is_malformed, "the payload is not a JSON object").alias(REJECT_REASON),
    )
    target_types = {
        name: dtype for name, dtype in HISTORY_COLUMNS.items() if dtype != "string"
    }
    return merged_df.withColumns(
        {
            name: PARSERS_BY_TYPE[dtype](col(name))
            for name, dtype in target_types.items()
        }
    )


def parse_storage_events(deliveries: DataFrame) -> DataFrame:
    """Extract storage events from the message attributes without reading the payload."""
    return deliveries.select(
        "message_id",
        "publish_time",
        _attribute("bucketId").alias("bucket_id"),
        _attribute("objectId").alias("object_id"),
        _attribute("eventType").alias("event_type"),
        parse_utc_time(_attribute("eventTime"), "timestamp_ntz").alias("event_time"),
        parse_integer(_attribute("objectGeneration")).alias("generation"),
        parse_integer(_attribute("overwroteGeneration")).alias("overwrote_generation"),
        array_contains(map_keys("attrs"), "overwroteGeneration").alias("is_overwrite"),
    )


def _attribute(name: str) -> Column:
    return try_element_at("attrs", lit(name))
