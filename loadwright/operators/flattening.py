"""Flatten a nested DataFrame into a parent table and one child table per array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.types import ArrayType, DataType, StructType

from loadwright.frames import column
from loadwright.schema import SchemaError

LIST_POSITION = "list_pos"
ELEMENT = "element"


def flatten(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the flattened parent table and a dict of child tables by array name, with no shuffle.

    Columns are named by joining their path with underscores, and are null if a parent is null.
    Each child row has the `keys`, a zero-based `list_pos`, and either the element's struct fields
    or `element`. A nested array gets its own table, which includes the outer array position.
    """
    leaves = [
        leaf
        for f in df.schema
        for leaf in _iter_leaf_fields(column(f.name), f.name, f.dataType)
    ]
    names = [name.lower() for name, _, _ in leaves]
    if duplicates := {name for name in names if names.count(name) > 1}:
        raise SchemaError(f"several fields would be named {sorted(duplicates)}")
    parent_cols, child_tables = [], {}
    for name, value, data_type in leaves:
        if isinstance(data_type, ArrayType):
            child_tables |= _flatten_array_to_tables(
                df.select(*map(column, keys), value.alias(name)), keys, name
            )
        else:
            parent_cols.append(value.alias(name))
    return df.select(*parent_cols), child_tables


def _flatten_array_to_tables(
    df: DataFrame, keys: Sequence[str], array_col: str
) -> dict[str, DataFrame]:
    pos_col = f"{array_col}_pos"
    key_cols = [column(key) for key in keys]
    exploded_df = df.select(
        *key_cols, posexplode(column(array_col)).alias(pos_col, ELEMENT)
    )
    if isinstance(exploded_df.schema[ELEMENT].dataType, StructType):
        exploded_df = exploded_df.select(*key_cols, column(pos_col), f"{ELEMENT}.*")
    flat_df, child_tables = flatten(exploded_df, [*keys, pos_col])
    nested_tables = {
        f"{array_col}_{child_name}": table for child_name, table in child_tables.items()
    }
    return {
        array_col: flat_df.withColumnRenamed(pos_col, LIST_POSITION),
        **nested_tables,
    }


def _iter_leaf_fields(
    value: Column, name: str, data_type: DataType
) -> Iterator[tuple[str, Column, DataType]]:
    if not isinstance(data_type, StructType):
        yield name, value, data_type
        return
    for field in data_type:
        yield from _iter_leaf_fields(
            value[field.name], f"{name}_{field.name}", field.dataType
        )
