"""Idempotent Parquet table sinks for streams: replaying a batch leaves the table unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from loadwright.operators.grouping import get_latest_versions
from loadwright.operators.joins import prefilter_by_keys
from loadwright.sqltext import quote_name, quote_table
from loadwright.streaming.runner import StreamRun, stream_id
from loadwright.warehouse.layout import Layout, Partitioning
from loadwright.warehouse.tables import Table

BATCH_ID = "batch_id"
BATCHES_PER_FOLD = 16


class BatchTable:
    """A table with one partition per micro-batch, tied to a single checkpoint."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        table_schema = StructType([*schema, StructField(BATCH_ID, LongType())])
        self.table = Table(spark, name).create_or_verify(
            table_schema, Layout(Partitioning(BATCH_ID))
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any output from an earlier attempt at it."""
        self._refuse_other_checkpoints()
        self.table.overwrite(
            batch_df.withColumn(BATCH_ID, lit(batch_id)), in_place=True
        )
        self.table.refresh()

    def batch_ids(self) -> list[int]:
        """Return the stored batch ids in ascending order."""
        return sorted(map(int, self.table.partitions()))

    def drop_through(self, batch_id: int) -> None:
        """Drop all batches up to and including `batch_id`."""
        self.table.drop_partitions(
            [str(batch) for batch in self.batch_ids() if batch <= batch_id]
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.table.read().drop(BATCH_ID)

    def _refuse_other_checkpoints(self) -> None:
        """Reject other checkpoints, whose batch ids restart at 0 and would overwrite stored data."""
        owner_id = self.table.properties().get("stream_id")
        current_id = stream_id(self.table.spark)
        if owner_id is None:
            self.table.set_properties(stream_id=current_id)
        elif owner_id != current_id:
            raise RuntimeError(
                f"{self.table.name} is fed by a stream with another checkpoint"
            )


class KeyedTable:
    """A merge-on-read view of the latest row per key, backed by a per-batch changelog table.

    A batch writes only its changed rows, regardless of table size. Every 16 batches are compacted
    into one, every 16 of those again, and so on, so a row is rewritten a logarithmic number of
    times. `visible` is a SQL predicate that rows must satisfy to appear in the view, for example to
    exclude tombstones. `hidden` lists internal columns to omit from the view.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        visible: str = "true",
        hidden: Sequence[str] = (),
    ):
        self._spark = spark
        self._name = name
        self._keys = list(keys)
        self.changes = BatchTable(spark, f"{name}__changes", schema)
        keys_sql = ", ".join(map(quote_name, keys))
        value_columns = [
            quote_name(column) for column in schema.names if column not in keys
        ]
        latest_sql = ", ".join(
            f"max_by({column}, {BATCH_ID}) AS {column}" for column in value_columns
        )
        projection_sql = ", ".join(
            quote_name(column) for column in schema.names if column not in hidden
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_table(name)} AS SELECT {projection_sql} FROM ("
            f"SELECT {keys_sql}, {latest_sql} FROM {quote_table(self.changes.table.name)} "
            f"GROUP BY {keys_sql}) WHERE {visible}"
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows, one per key."""
        self._fold_before(batch_id)
        self.changes.save(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Read the view."""
        return self._spark.table(quote_table(self._name))

    def before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Return the latest full rows prior to `batch_id` for at least the keys in `keys_df`."""
        # Compact now so that `save` does not remove files the returned DataFrame has yet to read.
        self._fold_before(batch_id)
        earlier_partitions = [
            str(batch) for batch in self.changes.batch_ids() if batch < batch_id
        ]
        changelog = self.changes.table.read_partitions(earlier_partitions)
        if earlier_partitions:
            changelog = prefilter_by_keys(changelog, keys_df, self._keys)
        return get_latest_versions(changelog, self._keys, BATCH_ID).drop(BATCH_ID)

    def _fold_before(self, batch_id: int) -> None:
        """Compact the latest rows of committed batches into the last one. This is idempotent."""
        span = 1
        while batch_id and batch_id % (span * BATCHES_PER_FOLD) == 0:
            span *= BATCHES_PER_FOLD
        target_id = batch_id - 1
        table = self.changes.table
        stored_ids = self.changes.batch_ids() if span > 1 else []
        source_partitions = [
            str(batch) for batch in stored_ids if batch_id - span <= batch < target_id
        ]
        if not source_partitions:
            return
        latest_rows = get_latest_versions(
            table.read_partitions([*source_partitions, str(target_id)]),
            self._keys,
            BATCH_ID,
        )
        rows_to_move = latest_rows.filter(col(BATCH_ID) < target_id).withColumn(
            BATCH_ID, lit(target_id)
        )
        table.append(rows_to_move, in_place=True)
        table.drop_partitions(source_partitions)


def append_stream(stream: DataFrame, name: str, run: StreamRun) -> DataFrame:
    """Append every row of a stream to a table exactly once, and return the table."""
    target = BatchTable(stream.sparkSession, name, stream.schema)
    run.execute(stream.sparkSession, stream.writeStream.foreachBatch(target.save))
    return target.read()


def upsert_stream(
    aggregate: DataFrame,
    name: str,
    keys: Sequence[str],
    run: StreamRun,
    visible: str = "true",
) -> DataFrame:
    """Upsert a streaming aggregate into a `KeyedTable` by key, and return its view."""
    target = KeyedTable(
        aggregate.sparkSession, name, aggregate.schema, keys, visible=visible
    )
    writer = aggregate.writeStream.outputMode("update").foreachBatch(target.save)
    run.execute(aggregate.sparkSession, writer)
    return target.read()
