"""A table-backed collection of nested documents with unique IDs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, min_by
from pyspark.sql.types import StructType

from loadwright.frames import column, estimate_size_bytes
from loadwright.operators import documents
from loadwright.operators.conform import (
    REJECT_REASON,
    bad_rows,
    ensure_columns,
    good_rows,
)
from loadwright.operators.joins import measure_size_bytes
from loadwright.warehouse.layout import PARTITION_KEY, HashPartitioning, Layout
from loadwright.warehouse.merge import recover_pending_rewrite, rewrite_partitions
from loadwright.warehouse.tables import Table, TableExistsError, save_table
from loadwright.workspace import pin

logger = logging.getLogger(__name__)

BYTES_PER_BUCKET = 2 << 30
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000


@dataclass(frozen=True)
class InsertReport:
    """The number of inserted documents, and the rejected documents with their `reject_reason`."""

    inserted: int
    rejected: DataFrame


class DocumentCollection:
    """Documents in a table hash-partitioned by ID, so an update rewrites only matching buckets."""

    def __init__(self, spark: SparkSession, name: str):
        self.table = Table(spark, name)
        recover_pending_rewrite(self.table)
        self.id_field = self.table.layout().partitioning.column

    @classmethod
    def create(
        cls, df: DataFrame, name: str, id_field: str, buckets: int | None = None
    ) -> DocumentCollection:
        """Create a collection from documents with unique IDs.

        By default, the bucket count is estimated from the data size.
        """
        if Table(df.sparkSession, name).restore():
            raise TableExistsError(
                f"{name} already exists; use insert_many to add to it"
            )
        save_table(
            df,
            name,
            Layout(HashPartitioning(id_field, buckets or _estimate_bucket_count(df))),
        )
        return cls(df.sparkSession, name)

    def read(self) -> DataFrame:
        """Return all documents."""
        recover_pending_rewrite(self.table)
        return self.table.read()

    def find(
        self,
        where: Column | None = None,
        project: Sequence[str] | None = None,
        sort: Mapping[str, int] | None = None,
        limit: int = 0,
        *,
        exclude: Sequence[str] = (),
    ) -> DataFrame:
        """Return the matching documents; see `loadwright.operators.documents.find`."""
        df = self.read()
        return documents.find(
            df, self.id_field, where, project, sort, limit, exclude=exclude
        )

    def find_one(
        self,
        where: Column | None = None,
        project: Sequence[str] | None = None,
        *,
        exclude: Sequence[str] = (),
    ) -> DataFrame:
        """Return the matching document with the lowest ID, or an empty DataFrame."""
        return documents.find_one(
            self.read(), self.id_field, where, project, exclude=exclude
        )

    def update_many(
        self,
        where: Column | None = None,
        set_fields: Mapping[str, Any] | None = None,
        unset_fields: Sequence[str] = (),
    ) -> int:
        """Set and unset fields on all matching documents, save them and return the match count."""
        matched_df = self._matching(where, [*(set_fields or {}), *unset_fields])
        matched_count, buckets = matched_df.agg(
            count("*"), collect_set(PARTITION_KEY)
        ).first()
        logger.info(
            "%d documents of %s match the update", matched_count, self.table.name
        )
        if matched_count:
            self._update_buckets(buckets, where, set_fields, unset_fields)
        return matched_count

    def update_one(
        self,
        where: Column | None = None,
        set_fields: Mapping[str, Any] | None = None,
        unset_fields: Sequence[str] = (),
    ) -> bool:
        """Update the matching document with the lowest ID and return whether one was found."""
        id_col = column(self.id_field)
        matched_df = self._matching(where, [*(set_fields or {}), *unset_fields])
        min_id, bucket = matched_df.agg(
            F.min(id_col), min_by(PARTITION_KEY, id_col)
        ).first()
        if min_id is not None:
            self._update_buckets([bucket], id_col == min_id, set_fields, unset_fields)
        return min_id is not None

    def insert_many(self, df: DataFrame) -> InsertReport:
        """Append documents with a non-null, unused ID, merging any new fields into the schema."""
        existing_df = self.read()
        # Checkpoint because the append changes the IDs that the documents were validated against.
        validated_df = pin(
            documents.validate_new_documents(df, existing_df, self.id_field)
        )
        valid_df = good_rows(validated_df)
        total_count, rejected_count = validated_df.agg(
            count("*"), count(REJECT_REASON)
        ).first()
        inserted_count = total_count - rejected_count
        if rejected_count:
            logger.warning(
                "rejected %d of %d documents for %s",
                rejected_count,
                total_count,
                self.table.name,
            )
        merged_df = existing_df.unionByName(valid_df, allowMissingColumns=True)
        if not self._accommodate(merged_df.schema):
            self.table.replace(merged_df, schema=merged_df.schema)
        elif inserted_count:
            self.table.append(ensure_columns(valid_df, merged_df.schema))
        return InsertReport(inserted_count, bad_rows(validated_df))

    def _matching(
        self, where: Column | None, changed_paths: Sequence[str]
    ) -> DataFrame:
        """Return the documents matched by an update, including their partition key."""
        if self.id_field in changed_paths:
            raise ValueError("a document's id cannot be changed")
        recover_pending_rewrite(self.table)
        return self.table.read(with_partition_key=True).filter(documents.matches(where))

    def _update_buckets(self, buckets: Sequence[str], *update_args: Any) -> None:
        """Rewrite the given buckets, or the whole table if the update changes a field's type."""
        updated_buckets_df = documents.update(
            self.table.read_partitions(buckets), *update_args
        )
        if self._accommodate(updated_buckets_df.schema):
            rewrite_partitions(self.table, updated_buckets_df, buckets, in_place=True)
        else:
            updated_table_df = documents.update(self.table.read(), *update_args)
            self.table.replace(
                updated_table_df, schema=updated_buckets_df.schema, in_place=True
            )

    def _accommodate(self, schema: StructType) -> bool:
        """Add new top-level fields to the table, or return False if an existing type differs."""
        existing_types = dict(self.table.read().dtypes)
        if any(
            schema[name].dataType.simpleString() != dtype
            for name, dtype in existing_types.items()
        ):
            return False
        new_fields = [field for field in schema if field.name not in existing_types]
        if new_fields:
            self.table.add_columns(StructType(new_fields))
        return True


def _estimate_bucket_count(df: DataFrame) -> int:
    size_bytes = estimate_size_bytes(df)
    # Spark reports an extremely large estimate when a DataFrame's size is unknown.
    if size_bytes > MAX_BUCKETS * BYTES_PER_BUCKET:
        size_bytes = measure_size_bytes(df)
    return min(max(size_bytes // BYTES_PER_BUCKET, MIN_BUCKETS), MAX_BUCKETS)
