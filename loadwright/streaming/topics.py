"""Partitioned topics of keyed JSON records.

An address is either `kafka://host:port[,host:port]`, which requires Spark's Kafka connector, or a
directory of Parquet records that emulates a broker.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    max_by,
    pmod,
    raise_error,
    struct,
    when,
)

from loadwright.frames import with_columns_no_pushdown
from loadwright.functions.jsontext import (
    json_string,
    parse_object,
    parse_value,
    to_ascii_json,
)
from loadwright.functions.numbers import parse_integer
from loadwright.functions.temporal import timestamp_to_utc_ntz
from loadwright.functions.text import decode_bytes
from loadwright.storage import exists, rename
from loadwright.streaming.runner import StreamRun, read_folder_stream, stream_id
from loadwright.streaming.tables import upsert_stream

RECORD_COLUMNS = (
    "topic string, partition_no int, offset_no bigint, record_ts timestamp_ntz, "
    "key_bytes binary, value_bytes binary"
)

_KAFKA = "kafka://"


def build_json_record(value: Column, key: Column | None = None) -> Column:
    """Build a record struct with an ASCII JSON value and an optional UTF-8 encoded key."""
    return struct(
        lit(key).cast("string").cast("binary").alias("key_bytes"),
        to_ascii_json(value).cast("binary").alias("value_bytes"),
    )


def publish(
    records: DataFrame,
    address: str,
    topic: str,
    run: StreamRun,
    num_partitions: int = 12,
) -> None:
    """Publish a stream of `key_bytes` and `value_bytes`, hash-partitioned by key.

    Records without a key are partitioned by value, so a replay assigns the same partitions. A
    directory sink is exactly-once, supports multiple publishers and leaves offsets null; a Kafka
    sink is at-least-once.
    """
    partitioned_df = records.withColumn(
        "partition_no",
        pmod(F.hash(coalesce("key_bytes", "value_bytes")), lit(num_partitions)),
    )
    if address.startswith(_KAFKA):
        output_df = to_kafka_columns(partitioned_df)
        writer = output_df.writeStream.format("kafka").options(
            topic=topic, **_broker_options(address)
        )
    else:
        output_df = partitioned_df.select(
            lit(topic).alias("topic"),
            "partition_no",
            timestamp_to_utc_ntz(current_timestamp()).alias("record_ts"),
            "key_bytes",
            "value_bytes",
        )
        writer = output_df.writeStream.foreachBatch(partial(_publish_batch, address))
    run.execute(records.sparkSession, writer)


def subscribe(
    spark: SparkSession,
    address: str,
    *,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Stream the given `topics`, the topics that fully match `pattern`, or all topics by default.

    A new checkpoint starts at the earliest offset. `batch_limit` caps each micro-batch, counting
    records for Kafka and files for a directory.
    """
    if topics and pattern:
        raise ValueError("subscribe by name or by pattern, not both")
    if address.startswith(_KAFKA):
        return _read_kafka_stream(spark, address, topics, pattern, batch_limit)
    records = read_folder_stream(
        spark, address, RECORD_COLUMNS, max_files=batch_limit, nested=True
    )
    if topics:
        return records.filter(col("topic").isin(*topics))
    return (
        records.filter(col("topic").rlike(rf"(?s)\A(?:{pattern})\z"))
        if pattern
        else records
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records published to `folder` so far as a batch DataFrame."""
    return spark.read.schema(RECORD_COLUMNS).parquet(folder, recursiveFileLookup=True)


def with_record_line(records: DataFrame) -> DataFrame:
    """Add a `line` column formatted as `topic:partition:offset: key=K value=V`.

    Keys and values are decoded as Latin-1, one character per byte. Null parts, such as the offset
    of a record read from a directory, are rendered as `None`.
    """
    position = [
        col(name).cast("string") for name in ("topic", "partition_no", "offset_no")
    ]
    payload = [
        decode_bytes(col(name), "latin-1") for name in ("key_bytes", "value_bytes")
    ]
    *position, key, value = (
        coalesce(part, lit("None")) for part in (*position, *payload)
    )
    line = concat(concat_ws(":", *position), lit(": key="), key, lit(" value="), value)
    return records.withColumn("line", line)


def decode_values(records: DataFrame, fields: str) -> DataFrame:
    """Parse values as JSON and add the `kind`, `object` and `bare_string` columns.

    `object` holds JSON objects parsed with the DDL schema `fields`, and `bare_string` holds
    top-level JSON strings. `kind` is `tombstone`, `object`, `string`, `other` (any other valid
    JSON) or `invalid`. Malformed values never raise an error.
    """
    value = col("value_bytes")
    text = btrim(value.cast("string"), lit(" \t\r\n"))
    is_object = text.startswith("{")
    is_string = text.startswith('"')
    parsed_df = with_columns_no_pushdown(
        records,
        {
            "object": when(is_object, parse_object(value, fields)),
            "_other": when(~is_object, parse_value(value)),
        },
    )
    is_json = col("_other").isNotNull()
    kind = (
        when(value.isNull(), "tombstone")
        .when(col("object").isNotNull(), "object")
        .when(is_json & is_string, "string")
        .when(is_json | (text == "null"), "other")
        .otherwise("invalid")
    )
    decoded_cols = {"kind": kind, "bare_string": when(is_string, col("_other"))}
    return parsed_df.withColumns(decoded_cols).drop("_other")


def decode_till_records(records: DataFrame) -> DataFrame:
    """Parse till messages (objects with an `index` or `key`, or strings) into typed columns."""
    return decode_values(records, "index string, key variant").select(
        "topic",
        "partition_no",
        "offset_no",
        "value_bytes",
        "kind",
        parse_integer(col("object.index")).alias("index_value"),
        coalesce("bare_string", json_string(col("object.key"))).alias("text_value"),
    )


def upsert_latest_values(records: DataFrame, table: str, run: StreamRun) -> DataFrame:
    """Upsert the highest-offset record for each key. A null value (tombstone) deletes the key.

    Tombstones are retained in state, so a late-arriving older record cannot restore a deleted key.
    """
    keys = ["topic", "partition_no", "key_bytes"]
    offset = coalesce("offset_no", raise_error("records without offsets have no order"))
    latest_record = max_by(struct("offset_no", "record_ts", "value_bytes"), offset)
    keyed_df = records.filter(col("key_bytes").isNotNull())
    latest_df = (
        keyed_df.groupBy(*keys)
        .agg(latest_record.alias("newest"))
        .select(*keys, "newest.*")
    )
    return upsert_stream(latest_df, table, keys, run, visible="value_bytes IS NOT NULL")


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Select and rename the record columns that Spark's Kafka sink expects."""
    return records.select("key_bytes", "value_bytes", "partition_no").toDF(
        "key", "value", "partition"
    )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the `RECORD_COLUMNS` schema."""
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        timestamp_to_utc_ntz(col("timestamp")).alias("record_ts"),
        col("key").alias("key_bytes"),
        col("value").alias("value_bytes"),
    )


def _publish_batch(folder: str, records: DataFrame, batch_id: int) -> None:
    """Commit a micro-batch with a single rename to a subdirectory named by stream and batch ID."""
    spark = records.sparkSession
    batch_path = f"{folder}/{stream_id(spark)}-{batch_id:012d}"
    if not exists(spark, batch_path):
        staging_path = f"{folder}/_writing-{uuid.uuid4().hex}"
        records.write.parquet(staging_path)
        rename(spark, staging_path, batch_path)


def _broker_options(address: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": address.removeprefix(_KAFKA)}


def _read_kafka_stream(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] | None,
    pattern: str | None,
    batch_limit: int | None,
) -> DataFrame:
    options = {**_broker_options(address), "startingOffsets": "earliest"}
    options |= (
        {"subscribe": ",".join(topics)}
        if topics
        else {"subscribePattern": pattern or ".*"}
    )
    if batch_limit is not None:
        options["maxOffsetsPerTrigger"] = str(batch_limit)
    return from_kafka_columns(
        spark.readStream.format("kafka").options(**options).load()
    )
