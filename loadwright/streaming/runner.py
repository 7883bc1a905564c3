"""Read a directory as a stream, and run streaming queries from their checkpoints."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loadwright.session import temporary_settings
from loadwright.sources.lines import is_parquet_path
from loadwright.workspace import is_local_mode

BATCH_BYTES_PER_CORE = 256 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_DEFAULTS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Run settings for a streaming query. All executors must share the checkpoint directory.

    By default the query processes all available data and stops. With a trigger interval in `every`,
    such as `"1 minute"`, it keeps running. `timeout` stops it after that many seconds in either
    case. A batch is committed only once it is saved, and the next run with the same checkpoint
    resumes from there.
    """

    checkpoint: str
    timeout: float | None = None
    every: str | None = None

    def execute(self, spark: SparkSession, writer: DataStreamWriter) -> bool:
        """Run the query, and return whether it terminated without timing out."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with temporary_settings(spark, _state_settings(spark)):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            return query.awaitTermination(self.timeout) is not False
        finally:
            query.stop()


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    max_files: int | None = None,
    max_bytes: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream Parquet files in micro-batches limited by `max_files` or, if unset, by `max_bytes`.

    The default batch size scales with the cluster. If `schema` is omitted, it is inferred from the
    existing files, so there must be at least one. With `nested`, subdirectories are read too.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    # By default, the file source ignores files over a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d").option("recursiveFileLookup", nested)
    if max_files is None:
        default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_bytes or default_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source rejects a single file's path, but accepts a glob that matches only that file.
    return reader.parquet(
        path.rstrip("/")[:-1] + "[t]" if is_parquet_path(path) else path
    )


def stream_id(spark: SparkSession) -> str:
    """Return the query id stored in the checkpoint. Only available while a batch is being saved."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by an integer id over its entire lifetime.

    Streaming deduplication has no map-side step, so each task first drops the duplicates within its
    Arrow batches. This keeps a constantly redelivered message from overloading one state partition.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(drop_local_duplicates, stream.schema).dropDuplicates(
        [id_column]
    )


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state store options. A query copies them when it starts."""
    settings = {
        k: v for k, v in _STATE_DEFAULTS.items() if spark.conf.get(k, None) is None
    }
    if _STATE_PROVIDER_KEY in settings:
        # This format, which needs RocksDB, keeps a join's state in one store instead of four.
        settings["spark.sql.streaming.join.stateFormatVersion"] = "3"
    if is_local_mode(spark):
        # Each partition has its own state stores, and more partitions than cores won't help locally.
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
        settings[_SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
    return settings
