"""Upserts and updates that rewrite only the affected partitions.

A reload can always be retried from its source, but a merge reads from the table it overwrites. The
new partitions are therefore written to a staging table first, then copied into the target. If the
copy is interrupted, the next merge completes it.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, collect_set, count, lit

from loadwright.frames import column
from loadwright.operators.grouping import get_latest_versions
from loadwright.operators.joins import measure_for_broadcast, prefilter_by_keys
from loadwright.warehouse.layout import PARTITION_KEY
from loadwright.warehouse.tables import Table
from loadwright.workspace import cached, pin

logger = logging.getLogger(__name__)


def upsert(
    table: Table, batch_df: DataFrame, keys: Sequence[str], version_col: str
) -> int:
    """Insert rows with new keys and update existing rows that have a lower `version_col` value.

    The key and version columns must not be null. An updated row may move to another partition, and
    unaffected partitions are not rewritten. The batch is read once. Returns the number of rows
    inserted or updated.
    """
    recover_pending_rewrite(table)
    is_partitioned = table.layout().partitioning is not None
    partition_expr = table.partition_key() if is_partitioned else lit("")
    column_names = table.schema().names

    with (
        cached(
            get_latest_versions(
                batch_df.select(*map(column, column_names)), keys, version_col
            )
        ) as incoming_df,
        cached(
            _find_existing_keys(table, incoming_df, keys, version_col)
        ) as matched_df,
    ):
        changes_df = _filter_changed_rows(incoming_df, matched_df, keys)
        changed_count, current_partitions, target_partitions = changes_df.agg(
            count("*"), collect_set("_home"), collect_set(partition_expr)
        ).first()
        if current_partitions:
            outdated_keys_df = matched_df.filter("_is_outdated").select(
                *map(column, keys)
            )
            _replace_rows(
                table,
                changes_df,
                outdated_keys_df,
                keys,
                {*current_partitions, *target_partitions},
            )
        elif changed_count:
            # Checkpoint because adding partitions invalidates every cache derived from the table.
            changes_df = _filter_changed_rows(incoming_df, pin(matched_df), keys)
            # A retry would miss files in an unregistered partition and write duplicates.
            table.add_partitions(target_partitions if is_partitioned else [])
            table.append(changes_df)
    logger.info("merged %d new or changed rows into %s", changed_count, table.name)
    return changed_count


def rewrite_partitions(
    table: Table,
    df: DataFrame,
    partition_keys: Collection[str],
    *,
    in_place: bool = False,
) -> None:
    """Overwrite the given partitions with `df`, which is derived from the same table."""
    layout = table.layout()
    if layout.partitioning is None or table.partitions() <= set(partition_keys):
        table.replace(df, in_place=in_place)
        return
    staging_table = table.pending().create(table.schema(), layout)
    staging_table.append(df, in_place=in_place)
    staging_table.set_properties(replaces=json.dumps(sorted(partition_keys)))
    recover_pending_rewrite(table)


def recover_pending_rewrite(table: Table) -> None:
    """Commit a fully staged rewrite, or discard a partially staged one."""
    table.restore()
    staging_table = table.pending()
    if not staging_table.exists():
        return
    if partition_keys_json := staging_table.properties().get("replaces"):
        table.overwrite(staging_table.read(), in_place=True)
        table.drop_partitions(
            set(json.loads(partition_keys_json)) - staging_table.partitions()
        )
        # Clear the marker first so that a partially dropped staging table is never applied.
        staging_table.set_properties(replaces="")
    staging_table.drop()


def _find_existing_keys(
    table: Table, incoming_df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return incoming keys found in the table, with their partition (`_home`) and `_is_outdated`.

    A sort-merge join leaves the result co-partitioned with `incoming_df`, so joining it back needs
    no shuffle.
    """
    current_partition = (
        col(PARTITION_KEY) if table.layout().partitioning is not None else lit("")
    )
    existing_df = prefilter_by_keys(
        table.read(with_partition_key=True), incoming_df, keys
    ).select(
        *map(column, keys),
        column(version_col).alias("_stored_version"),
        current_partition.alias("_home"),
    )
    is_newer = col("_stored_version").isNull() | (
        column(version_col) > col("_stored_version")
    )
    return incoming_df.join(existing_df.hint("merge"), list(keys)).select(
        *map(column, keys),
        "_home",
        coalesce(is_newer, lit(False)).alias("_is_outdated"),
    )


def _filter_changed_rows(
    incoming_df: DataFrame, matched_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that are new or supersede an existing row."""
    joined_df = incoming_df.join(matched_df.hint("merge"), list(keys), "left")
    return joined_df.filter(col("_is_outdated").isNull() | col("_is_outdated"))


def _replace_rows(
    table: Table,
    changes_df: DataFrame,
    outdated_keys_df: DataFrame,
    keys: Sequence[str],
    affected_partitions: Collection[str],
) -> None:
    """Rewrite the affected partitions with the changes applied.

    If the outdated keys are small enough to broadcast, unchanged rows are not shuffled.
    """
    existing_df = table.read()
    upserts_df = changes_df.select(*map(column, existing_df.columns))
    outdated_keys_df, can_broadcast = measure_for_broadcast(outdated_keys_df)
    if table.layout().partitioning is not None:
        existing_df = table.read_partitions(affected_partitions)
        # Unlike other writes, an in-place write does not group rows by partition, so do it here.
        if can_broadcast:
            keyed_df = upserts_df.withColumn(PARTITION_KEY, table.partition_key())
            upserts_df = keyed_df.hint("rebalance", PARTITION_KEY).drop(PARTITION_KEY)
    unchanged_df = existing_df.join(
        broadcast(outdated_keys_df) if can_broadcast else outdated_keys_df,
        list(keys),
        "left_anti",
    )
    rewrite_partitions(
        table,
        unchanged_df.unionByName(upserts_df),
        affected_partitions,
        in_place=can_broadcast,
    )
