"""Create, load, copy and describe catalog tables."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Collection, Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from loadwright.frames import column, estimate_size_bytes, create_small_dataframe
from loadwright.functions.temporal import (
    utc_ntz_to_timestamp,
    timestamp_to_utc_ntz,
    timestamp_ntz_literal,
)
from loadwright.operators.ordering import sort_rows
from loadwright.schema import to_field_list
from loadwright.sqltext import quote_table, quote_string_literal
from loadwright.warehouse.layout import (
    NULL_PARTITION,
    PARTITION_KEY,
    UNPARTITIONED,
    Layout,
)
from loadwright.workspace import cached

logger = logging.getLogger(__name__)

# Small inputs are always shuffled; larger ones only if they would produce too many files.
SMALL_INPUT_BYTES = 16 << 20
MAX_FILES_PER_TASK = 8

_PROPERTY_PREFIX = "loadwright."


class TableExistsError(RuntimeError):
    """Raised when a table that must be new, such as a copy destination, already exists."""


class TableMissingError(RuntimeError):
    """Raised when a required table, such as a copy source, does not exist."""


class Table:
    """A handle to the catalog table `dataset.name`, which may not exist yet.

    The layout given at creation is stored with the table and applied to every subsequent write.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._quoted = quote_table(name)

    def sibling(self, suffix: str) -> Table:
        """Return the table in the same dataset with `suffix` appended to this table's name."""
        return Table(self.spark, self.name + suffix)

    def pending(self) -> Table:
        """Return the staging table that holds a merge's new partitions until they are committed."""
        return self.sibling("__pending")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._quoted)

    def create(
        self,
        schema: StructType | str,
        layout: Layout = UNPARTITIONED,
        description: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> Table:
        """Create the table if it does not exist. An existing table is left unchanged."""
        if self.restore():
            return self
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if unknown_cols := layout.columns() - set(schema.names):
            raise ValueError(
                f"the layout of {self.name} names unknown columns: {sorted(unknown_cols)}"
            )
        if PARTITION_KEY in map(str.lower, schema.names):
            raise ValueError(f"the column name {PARTITION_KEY} is reserved")
        clauses = [
            f"CREATE TABLE {self._quoted} ({_to_nullable_schema(schema).toDDL()}) USING parquet",
            "OPTIONS (partitionOverwriteMode 'dynamic')",
            f"PARTITIONED BY ({PARTITION_KEY} string)" if layout.partitioning else "",
            (
                f"COMMENT {quote_string_literal(description)}"
                if description is not None
                else ""
            ),
            _properties_clause({**(properties or {}), "layout": layout.to_json()}),
        ]
        self.spark.sql(" ".join(clauses))
        return self

    def create_or_verify(self, schema: StructType | str, layout: Layout) -> Table:
        """Like `create`, but verify the partitioning, for jobs that address partitions by key."""
        actual_scheme = self.create(schema, layout).layout().partitioning
        if actual_scheme != layout.partitioning:
            raise ValueError(
                f"{self.name} is partitioned by {actual_scheme}, not {layout.partitioning}"
            )
        return self

    def restore(self) -> bool:
        """Roll back a `replace` interrupted between renames and return whether the table exists."""
        if self.exists():
            return True
        backup_table = self._retired()
        if not backup_table.exists():
            return False
        logger.warning("restoring %s after an interrupted replacement", self.name)
        backup_table._rename_to(self)
        return True

    def drop(self) -> None:
        """Drop the table if it exists."""
        # Also drop leftover staging and backup tables, or a later operation would restore them.
        for table in (self.pending(), self._retired(), self):
            table._drop_if_exists()

    def add_columns(self, columns: StructType) -> None:
        """Add columns without rewriting any files. They are null in existing rows."""
        self.spark.sql(
            f"ALTER TABLE {self._quoted} ADD COLUMNS ({_to_nullable_schema(columns).toDDL()})"
        )

    def refresh(self) -> None:
        """Invalidate the cached file listing to pick up writes from other sessions."""
        self.spark.catalog.refreshTable(self._quoted)

    def schema(self) -> StructType:
        """Return the table schema, excluding the partition key."""
        return self.read().schema

    def description(self) -> str | None:
        """Return the description that the table was created with."""
        return self.spark.catalog.getTable(self._quoted).description

    def properties(self) -> dict[str, str]:
        """Return the table properties managed by this library."""
        all_properties = self.spark.sql(f"SHOW TBLPROPERTIES {self._quoted}").collect()
        library_properties = (
            row for row in all_properties if row.key.startswith(_PROPERTY_PREFIX)
        )
        return {
            key.removeprefix(_PROPERTY_PREFIX): bytes.fromhex(v).decode()
            for key, v in library_properties
        }

    def set_properties(self, **properties: str) -> None:
        """Set table properties under this library's prefix."""
        self.spark.sql(
            f"ALTER TABLE {self._quoted} SET {_properties_clause(properties)}"
        )

    def layout(self) -> Layout:
        """Give the stored layout. A table made elsewhere counts as unpartitioned."""
        layout_json = self.properties().get("layout")
        return Layout.from_json(layout_json) if layout_json else UNPARTITIONED

    def partitions(self) -> set[str]:
        """Return the partition keys of a partitioned table, using only catalog metadata."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self._quoted}").collect()
        return {
            unquote(row.partition.removeprefix(f"{PARTITION_KEY}="))
            for row in partition_rows
        }

    def read(self, *, with_partition_key: bool = False) -> DataFrame:
        """Read all rows."""
        df = self.spark.table(self._quoted)
        return df if with_partition_key else df.drop(PARTITION_KEY)

    def read_partitions(self, keys: Collection[str]) -> DataFrame:
        """Read only the given partitions."""
        df = self.read(with_partition_key=True)
        return df.filter(col(PARTITION_KEY).isin(sorted(keys))).drop(PARTITION_KEY)

    def read_between(self, low: Any, high: Any) -> DataFrame:
        """Read the rows whose partitioning column is between `low` and `high`, inclusive.

        Spark cannot prune partitions from a filter on that column, so a partition filter is added.
        """
        scheme = self.layout().partitioning
        if scheme is None:
            raise ValueError(f"{self.name} is not partitioned")
        df = self.read(with_partition_key=True)
        data_type = df.schema[scheme.column].dataType
        bounds = [_literal(value, data_type) for value in (low, high)]
        partition_filter = scheme.may_hold(
            *(_to_timezone_naive(bound, data_type) for bound in bounds)
        )
        return df.filter(
            partition_filter & column(scheme.column).between(*bounds)
        ).drop(PARTITION_KEY)

    def partition_key(self) -> Column:
        """Return the expression that computes a row's partition key."""
        return _partition_key(self.layout(), self.schema())

    def append(self, df: DataFrame, *, in_place: bool = False) -> Table:
        """Append rows, matching columns by name.

        Set `in_place` to skip the shuffle when `df` is already grouped by partition.
        """
        return self._insert(df, in_place, overwrite=False)

    def overwrite(self, df: DataFrame, *, in_place: bool = False) -> Table:
        """Dynamically overwrite the partitions in `df`, committing once all rows are written."""
        return self._insert(df, in_place, overwrite=True)

    def replace_partitions(self, df: DataFrame, keys: Collection[str]) -> Table:
        """Replace the given partitions with their rows from `df`, leaving all others unchanged.

        Any partition in `keys` that has no rows in `df` is dropped.
        """
        partition_expr = self.partition_key()
        with cached(df.filter(partition_expr.isin(sorted(keys)))) as filtered_df:
            non_empty_partitions = filtered_df.agg(collect_set(partition_expr)).first()[
                0
            ]
            if non_empty_partitions:
                self.overwrite(filtered_df)
        self.drop_partitions(set(keys) - set(non_empty_partitions))
        return self

    def add_partitions(self, keys: Collection[str]) -> None:
        """Register the given partitions in the catalog if they do not already exist."""
        self._alter_partitions("ADD IF NOT EXISTS", keys, separator=" ")

    def drop_partitions(self, keys: Collection[str]) -> None:
        """Drop the given partitions if they exist."""
        self._alter_partitions("DROP IF EXISTS", keys, separator=", ")

    def replace(
        self, df: DataFrame, *, schema: StructType | None = None, in_place: bool = False
    ) -> Table:
        """Replace all rows, and also the schema if `schema` is given.

        Rows are written to a staging table that is swapped in only after the write completes.
        `df` may therefore read from this table, and a failure preserves the existing data.
        """
        if "layout" not in self.create(schema or df.schema).properties():
            raise ValueError(
                f"{self.name} was made elsewhere, and would lose its format and place"
            )
        staging_table = self._stage_beside(self, df, schema or self.schema(), in_place)
        backup_table = self._retired()
        backup_table._drop_if_exists()
        self._rename_to(backup_table)
        staging_table._rename_to(self)
        self.pending()._drop_if_exists()
        backup_table._drop_if_exists()
        logger.info("replaced the rows of %s", self.name)
        return self

    def copy_to(self, name: str) -> Table:
        """Create a deep copy with the same schema and layout. The destination must not exist."""
        target = Table(self.spark, name)
        if not self.exists():
            raise TableMissingError(f"{self.name} does not exist")
        if target.exists():
            raise TableExistsError(f"{name} already exists")
        self._stage_beside(
            target, self.read(), self.schema(), in_place=True
        )._rename_to(target)
        logger.info("copied %s to %s", self.name, name)
        return target

    def snapshot(self, as_of: dt.datetime) -> Table:
        """Copy the table to `<name>_<yyyyMMdd_HHmmss>`."""
        return self.copy_to(f"{self.name}_{as_of:%Y%m%d_%H%M%S}")

    def describe(self) -> DataFrame:
        """Return one row per column with its type and mode, the table description and row count."""
        df = self.read()
        table_info = (self.description(), df.count())
        fields = [(f["name"], f["type"], f["mode"]) for f in to_field_list(df.schema)]
        return create_small_dataframe(
            self.spark,
            [(position, *field, *table_info) for position, field in enumerate(fields)],
            "column_pos int, column_name string, column_type string, column_mode string, "
            "description string, table_rows bigint",
        )

    def _insert(self, df: DataFrame, in_place: bool, overwrite: bool) -> Table:
        """Conform `df` to the table schema, distribute it according to the layout and write it."""
        layout, schema = self.layout(), self.schema()
        df = df.select(*map(column, schema.names)).to(schema)
        partition_cols = [PARTITION_KEY] if layout.partitioning else []
        if partition_cols:
            df = df.withColumn(PARTITION_KEY, _partition_key(layout, schema))
        elif overwrite:
            raise ValueError(f"{self.name} has no partitions to overwrite")
        if layout.cluster_by:
            df = sort_rows(df, [*partition_cols, column(layout.cluster_by)])
        elif partition_cols and not in_place:
            df = _rebalance_by_partition(df)
        df.write.insertInto(self._quoted, overwrite=overwrite)
        return self

    def _stage_beside(
        self, target: Table, df: DataFrame, schema: StructType, in_place: bool
    ) -> Table:
        """Write `df` to a staging table in the target's dataset, copying this table's metadata."""
        staging_table = target.sibling(f"__staged_{uuid.uuid4().hex[:8]}")
        staging_table.create(
            schema, self.layout(), self.description(), self.properties()
        )
        try:
            return staging_table.append(df, in_place=in_place)
        except Exception:
            staging_table.drop()
            raise

    def _alter_partitions(
        self, action: str, keys: Collection[str], separator: str
    ) -> None:
        partition_specs = [
            f"PARTITION ({PARTITION_KEY} = {quote_string_literal(key)})" for key in keys
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self._quoted} {action} {separator.join(partition_specs)}"
            )

    def _drop_if_exists(self) -> None:
        if self.exists():
            self.spark.sql(f"DROP TABLE {self._quoted}")

    def _rename_to(self, target: Table) -> None:
        self.spark.sql(f"ALTER TABLE {self._quoted} RENAME TO {target._quoted}")

    def _retired(self) -> Table:
        return self.sibling("__retired")


def save_table(
    df: DataFrame,
    name: str,
    layout: Layout = UNPARTITIONED,
    description: str | None = None,
) -> Table:
    """Append `df` to a table, creating it with the schema of `df` if it does not exist.

    Large inputs often arrive in time order, so each task spans only a few partitions. This is
    detected by scanning just the partitioning column, and such inputs are written without a shuffle.
    """
    table = Table(df.sparkSession, name).create(df.schema, layout, description)
    may_skip_shuffle = layout.partitioning and not layout.cluster_by
    if may_skip_shuffle and estimate_size_bytes(df) >= SMALL_INPUT_BYTES:
        return table.append(
            df, in_place=_is_clustered_by_key(df, table.partition_key())
        )
    return table.append(df)


def _rebalance_by_partition(df: DataFrame) -> DataFrame:
    """Shuffle by partition key, using a rebalance to split large partitions across tasks.

    Small inputs are repartitioned instead, because a rebalance would coalesce them into one task.
    """
    if estimate_size_bytes(df) < SMALL_INPUT_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, PARTITION_KEY
        )
    return df.hint("rebalance", PARTITION_KEY)


def _is_clustered_by_key(df: DataFrame, key: Column) -> bool:
    task_keys_df = df.select(
        spark_partition_id().alias("task"), key.alias("key")
    ).distinct()
    file_count, task_count, key_count = task_keys_df.agg(
        count("*"), count_distinct("task"), count_distinct("key")
    ).first()
    return file_count <= MAX_FILES_PER_TASK * task_count + key_count


def _partition_key(layout: Layout, schema: StructType) -> Column:
    scheme = layout.partitioning
    if scheme is None:
        raise ValueError("the table is not partitioned")
    value = _to_timezone_naive(column(scheme.column), schema[scheme.column].dataType)
    return when(value.isNull(), NULL_PARTITION).otherwise(scheme.key(value))


def _to_timezone_naive(value: Column, data_type: DataType) -> Column:
    return (
        timestamp_to_utc_ntz(value) if isinstance(data_type, TimestampType) else value
    )


def _literal(value: Any, data_type: DataType) -> Column:
    literal = (
        timestamp_ntz_literal(value) if isinstance(value, dt.datetime) else lit(value)
    )
    return (
        utc_ntz_to_timestamp(literal)
        if isinstance(data_type, TimestampType)
        else literal.cast(data_type)
    )


def _to_nullable_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(field.name, field.dataType) for field in schema.toNullable()]
    )


def _properties_clause(properties: Mapping[str, str]) -> str:
    """Build a TBLPROPERTIES clause.

    Values are hex-encoded because Spark redacts any that contain a word like `url` or `token`.
    """
    pairs = (
        f"{quote_string_literal(_PROPERTY_PREFIX + key)} = {quote_string_literal(value.encode().hex())}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"
