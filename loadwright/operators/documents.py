"""Query and update nested documents. Paths use dot notation, and missing fields are null."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from loadwright.frames import column
from loadwright.operators.conform import REJECT_REASON
from loadwright.operators.joins import join_lookup
from loadwright.operators.ordering import get_top_rows
from loadwright.sqltext import quote_name

ASCENDING, DESCENDING = 1, -1
RESULT_POSITION = "result_pos"


def find(
    df: DataFrame,
    id_field: str,
    where: Column | None = None,
    project: Sequence[str] | None = None,
    sort: Mapping[str, int] | None = None,
    limit: int = 0,
    *,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return the matching documents, numbered in `result_pos`. A `limit` of 0 means no limit.

    `sort` maps paths to `ASCENDING` or `DESCENDING`; nulls sort lowest, and the id breaks ties.
    `project` lists the paths to select, each named after its last segment, and `exclude` lists the
    paths to drop. The filter and sort can reference any field. By default, full documents are
    returned in id order.
    """
    directions = dict(sort or {})
    directions.setdefault(id_field, ASCENDING)
    temp_names = {path: f"_sort_{i}" for i, path in enumerate(directions)}
    order = [
        desc(temp_names[path]) if direction == DESCENDING else asc(temp_names[path])
        for path, direction in directions.items()
    ]
    sort_cols = [col(path).alias(name) for path, name in temp_names.items()]
    matched_df = drop_fields(df.filter(matches(where)).select("*", *sort_cols), exclude)
    if project:
        matched_df = matched_df.select(*project, *temp_names.values())
    return get_top_rows(matched_df, order, limit, RESULT_POSITION).drop(
        *temp_names.values()
    )


def find_one(
    df: DataFrame,
    id_field: str,
    where: Column | None = None,
    project: Sequence[str] | None = None,
    *,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Return the matching document with the lowest id, or an empty DataFrame if none match."""
    first_match_df = df.filter(matches(where)).orderBy(column(id_field)).limit(1)
    return drop_fields(first_match_df, exclude).select(*(project or ["*"]))


def drop_fields(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Drop the fields at `paths`, at any nesting depth.

    A path through an array applies to every element. Structs left with no fields are also dropped.
    """
    split_paths = [path.split(".") for path in paths]
    return df.select(*_remaining_fields(column, df.schema, split_paths))


def matches(where: Column | None) -> Column:
    """Return `where`, or an always-true predicate if it is None."""
    return lit(True) if where is None else where


def update(
    df: DataFrame,
    where: Column | None,
    set_fields: Mapping[str, Any] | None = None,
    unset_fields: Sequence[str] = (),
) -> DataFrame:
    """Set and unset fields on the matching documents, leaving the others unchanged.

    The filter and the new values, which may be columns, are evaluated against the original
    documents. Setting creates missing parents and new fields. Unsetting leaves a null parent null.
    """
    assignments = {path: lit(value) for path, value in (set_fields or {}).items()}
    _validate_no_overlapping_paths([*assignments, *unset_fields])
    for path, value in assignments.items():
        if _get_type_at_path(df.schema, path) is None:
            df = _add_field(df, path, value)

    changes: dict[str, Any] = {}
    unset_paths = [
        path for path in unset_fields if _get_type_at_path(df.schema, path) is not None
    ]
    for path, value in {**assignments, **dict.fromkeys(unset_paths)}.items():
        *parents, leaf = path.split(".")
        node = changes
        for name in parents:
            node = node.setdefault(name, {})
        node[leaf] = value

    def update_column(name: str) -> Column:
        new_value = _apply_changes(
            column(name), df.schema[name].dataType, changes[name]
        )
        return when(matches(where), new_value).otherwise(column(name))

    return df.withColumns({name: update_column(name) for name in changes})


def validate_new_documents(
    new_df: DataFrame, existing_df: DataFrame, id_field: str
) -> DataFrame:
    """Reject new documents whose id is null, already stored or duplicated within the batch."""
    id_col = column(id_field)
    ids_df = new_df.select(id_col, lit(False).alias("_stored")).unionByName(
        existing_df.select(id_col, lit(True).alias("_stored"))
    )
    reason = when(col("_stored"), "id already stored").otherwise("repeated id")
    duplicates_df = (
        ids_df.groupBy(id_col)
        .agg(count("*").alias("_holders"), F.max("_stored").alias("_stored"))
        .filter(col("_holders") > 1)
        .select(id_col, reason.alias(REJECT_REASON))
    )
    validated_df = join_lookup(new_df, duplicates_df, [id_field])
    null_reason = when(id_col.isNull(), "missing id")
    return validated_df.withColumn(
        REJECT_REASON, coalesce(null_reason, col(REJECT_REASON))
    )


def _remaining_fields(
    get_field: Callable[[str], Column], schema: StructType, paths: list[list[str]]
) -> list[Column]:
    remaining = []
    for field in schema:
        subpaths = [rest for name, *rest in paths if name.lower() == field.name.lower()]
        pruned = (
            _drop_nested_fields(get_field(field.name), field.dataType, subpaths)
            if all(subpaths)
            else None
        )
        if pruned is not None:
            remaining.append(pruned.alias(field.name))
    return remaining


def _drop_nested_fields(
    value: Column, data_type: DataType, paths: list[list[str]]
) -> Column | None:
    """Drop the nested fields at `paths` from `value`. Return None if no fields remain."""
    if paths and isinstance(data_type, StructType):
        remaining = _remaining_fields(value.getField, data_type, paths)
        return when(value.isNotNull(), struct(*remaining)) if remaining else None
    if paths and isinstance(data_type, ArrayType):
        prune = partial(
            _drop_nested_fields, data_type=data_type.elementType, paths=paths
        )
        return (
            None
            if prune(value[0]) is None
            else transform(value, lambda item: prune(item))
        )
    return value


def _apply_changes(current: Column, data_type: DataType, change: Any) -> Column:
    """Recursively apply a tree of changes. Each leaf is a new value, or None to unset the field."""
    if not isinstance(change, dict):
        return lit(change).cast(data_type)
    parent = current
    if _has_assignment(change):
        null_fields = [
            lit(None).cast(field.dataType).alias(field.name) for field in data_type
        ]
        parent = coalesce(current, struct(*null_fields))
    for name, child_change in change.items():
        child = _apply_changes(current[name], data_type[name].dataType, child_change)
        parent = parent.withField(quote_name(name), child)
    return parent


def _has_assignment(change: Any) -> bool:
    if isinstance(change, dict):
        return any(_has_assignment(child_change) for child_change in change.values())
    return change is not None


def _get_type_at_path(schema: StructType, path: str) -> DataType | None:
    data_type: DataType = schema
    for name in path.split("."):
        if not isinstance(data_type, StructType):
            raise ValueError(f"{path} leads through a value that has no fields")
        if name not in data_type.names:
            return None
        data_type = data_type[name].dataType
    return data_type


def _add_field(df: DataFrame, path: str, value: Column) -> DataFrame:
    """Add a field at `path` with the type of `value`, set to null in every document."""
    root_name, *nested_names = path.split(".")
    for name in reversed(nested_names):
        value = struct(value.alias(name))
    empty_df = df.select(value.alias(root_name)).filter(lit(False))
    return df.unionByName(empty_df, allowMissingColumns=True)


def _validate_no_overlapping_paths(paths: Sequence[str]) -> None:
    for previous, current in pairwise(sorted(f"{path}." for path in paths)):
        if current.startswith(previous):
            raise ValueError(
                f"the changes to {previous[:-1]} and {current[:-1]} conflict"
            )
