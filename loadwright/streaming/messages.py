"""Publish messages with attributes, preserving order within each ordering key.

A message has `ordering_key`, `seq` (its 0-based position within the key), `data` and `attributes`.
A directory emulates the message broker.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, create_map, lit
from pyspark.sql.types import LongType, StructField, StructType

from loadwright.functions.text import format_sequence_number
from loadwright.operators.joins import join_lookup
from loadwright.operators.ordering import SortKeys, add_row_numbers, sort_rows
from loadwright.storage import exists, rename

_PUBLISH_NO = "publish_no"
_STORED_COLUMNS = (
    "ordering_key string, seq bigint, data binary, attributes map<string,string>, "
    f"batch_start bigint, {_PUBLISH_NO} int"
)


@dataclass(frozen=True)
class BatchLimits:
    """Maximum message count and data bytes per batch. An oversized message gets its own batch."""

    max_messages: int = 10
    max_bytes: int = 1024

    def __post_init__(self) -> None:
        if self.max_messages < 1 or self.max_bytes < 1:
            raise ValueError("a batch must have room for something")


def build_numbered_messages(
    df: DataFrame,
    key: Column,
    order: SortKeys,
    text: Column,
    attributes: Mapping[str, str],
) -> DataFrame:
    """Turn each row into the message `NNNN message: <text>`, numbered within its key by `order`.

    A null key becomes the empty ordering key. The result keeps the input columns and is sorted.
    """
    keyed = df.withColumn("ordering_key", coalesce(key.cast("string"), lit("")))
    numbered = add_row_numbers(keyed, order, "seq", within=["ordering_key"], start=0)
    data = concat(format_sequence_number(col("seq")), lit(" message: "), text).cast(
        "binary"
    )
    entries = [lit(part) for entry in attributes.items() for part in entry]
    return numbered.withColumns(
        {"data": data, "attributes": create_map(*entries).cast("map<string,string>")}
    )


def assign_batches(messages: DataFrame, limits: BatchLimits) -> DataFrame:
    """Add `batch_start`, the first `seq` of each message's batch, to sorted messages.

    Each Arrow record batch is processed independently, so a hot key can be spread across tasks.
    """

    def add_batch_starts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            batch_starts = record_batch["seq"].take(
                _compute_batch_starts(record_batch, limits)
            )
            yield record_batch.append_column("batch_start", batch_starts)

    schema = StructType([*messages.schema, StructField("batch_start", LongType())])
    return messages.mapInArrow(add_batch_starts, schema)


def publish_ordered(
    messages: DataFrame,
    topic_dir: str,
    limits: BatchLimits | None = None,
    *,
    is_sorted: bool = False,
) -> None:
    """Publish the messages after each key's last published `seq`.

    Each publish is atomic. After a failure, retry with the same messages: every key resumes where
    it stopped, without gaps or duplicates. Pass `is_sorted` for messages that come directly from
    `build_numbered_messages`, to avoid a shuffle.
    """
    spark, publish_no = messages.sparkSession, 0
    if exists(spark, topic_dir):
        published = read_messages(spark, topic_dir)
        publish_no = published.agg(coalesce(F.max(_PUBLISH_NO) + 1, lit(0))).first()[0]
        offsets = published.groupBy("ordering_key").agg(
            F.max("seq").alias("_published_to")
        )
        is_new = col("seq") > coalesce("_published_to", lit(-1))
        with_offsets = join_lookup(messages, offsets, ["ordering_key"])
        messages = with_offsets.filter(is_new).drop("_published_to")
        is_sorted = False
    if not is_sorted:
        messages = sort_rows(messages, ["ordering_key", "seq"])
    # Readers skip directories whose names start with an underscore.
    staging_dir = f"{topic_dir}/_publishing-{uuid.uuid4().hex}"
    assign_batches(messages, limits or BatchLimits()).write.parquet(staging_dir)
    rename(spark, staging_dir, f"{topic_dir}/{_PUBLISH_NO}={publish_no}")


def read_messages(
    spark: SparkSession, topic_dir: str, *extra_columns: str
) -> DataFrame:
    """Read all published messages, and any `extra_columns` (DDL) that they were published with.

    Ordered by `publish_no` and then by name, the files contain each key's messages in `seq` order.
    """
    return spark.read.schema(", ".join([*extra_columns, _STORED_COLUMNS])).parquet(
        topic_dir
    )


def _compute_batch_starts(messages: pa.RecordBatch, limits: BatchLimits) -> np.ndarray:
    """Fill batches greedily, and return the row index at which each message's batch starts."""
    indices = np.arange(len(messages))
    sizes = pc.binary_length(messages["data"]).fill_null(0).to_numpy()
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    key_ends = pc.run_end_encode(messages["ordering_key"]).run_ends.to_numpy()

    # The exclusive end index of a batch starting at each row.
    ends_by_bytes = np.searchsorted(
        end_offsets, end_offsets - sizes + limits.max_bytes, side="right"
    )
    ends_by_key = key_ends[np.searchsorted(key_ends, indices, side="right")]
    batch_ends = np.clip(
        np.minimum(ends_by_bytes, ends_by_key),
        indices + 1,
        indices + limits.max_messages,
    )

    batch_starts, start = np.empty_like(indices), 0
    while start < len(indices):
        batch_starts[start : batch_ends[start]] = start
        start = batch_ends[start]
    return batch_starts
