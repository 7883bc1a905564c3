"""Flatten nested documents into warehouse tables, excluding PII fields."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from loadwright.operators.documents import matches, drop_fields
from loadwright.operators.flattening import flatten
from loadwright.warehouse.tables import Table

# Member PII that must not be stored in the warehouse.
PII_FIELDS = ("member_name", "profile.contact.email", "devices.last_seen")


def load_flat_tables(
    documents: DataFrame,
    id_field: str,
    table: Table,
    *,
    where: Column | None = None,
    exclude: Sequence[str] = (),
) -> dict[str, Table]:
    """Flatten matching documents into `table` and one `<table>_<array>` child table per array.

    All fields are stored except the `exclude` paths, which may refer to fields inside arrays. Each
    table is fully overwritten, and child tables for arrays that are no longer loaded are dropped.
    Returns the child tables keyed by array name.
    """
    parent_df, child_dfs = flatten(
        drop_fields(documents.filter(matches(where)), exclude), [id_field]
    )
    child_tables = {
        name: table.sibling(f"_{name}").replace(df, schema=df.schema)
        for name, df in child_dfs.items()
    }
    table.replace(parent_df, schema=parent_df.schema)
    for name in set(json.loads(table.properties().get("lists", "[]"))) - set(child_dfs):
        table.sibling(f"_{name}").drop()
    table.set_properties(lists=json.dumps(list(child_dfs)))
    return child_tables
