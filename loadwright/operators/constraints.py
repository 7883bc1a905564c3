"""Validate relational constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    length,
    lit,
    struct,
    when,
)

from loadwright.frames import column, union_all
from loadwright.operators.joins import join_lookup

VERDICT = "verdict"
LOADED = "loaded"


@dataclass(frozen=True)
class TableConstraints:
    """A table's column definitions (DDL) and constraints.

    `foreign_keys` maps each column to its parent table, whose primary key has the same name.
    Primary and foreign key columns must not be null. Nulls pass the length and range checks.
    """

    name: str
    columns: str
    primary_key: tuple[str, ...]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)


class _Check(NamedTuple):
    column_name: str
    rule: str
    broken: Column


def list_checks(constraints: TableConstraints) -> list[tuple[str, str]]:
    """Return `(column_name, rule)` for each check, excluding referential integrity checks."""
    return [(check.column_name, check.rule) for check in _build_checks(constraints)]


def find_violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Return each row once per failed check, with the check's `column_name` and `rule`."""
    labels = [
        when(check.broken, _check_label(check)) for check in _build_checks(constraints)
    ]
    invalid_df = _flag_duplicate_keys(df, constraints).filter(
        _violates_any(constraints)
    )
    return invalid_df.select(
        *map(column, df.columns), inline(array_compact(array(*labels)))
    )


def find_missing_parent_keys(
    tables: Mapping[str, DataFrame], constraints: TableConstraints
) -> DataFrame:
    """Return foreign key values missing from their parent table, with the child row count `n`."""
    return union_all(
        _find_orphan_keys(tables[constraints.name], tables[parent], key).select(
            lit(constraints.name).alias("child_table"),
            lit(key).alias("child_column"),
            column(key).alias("missing_id"),
            col("count").alias("n"),
        )
        for key, parent in constraints.foreign_keys.items()
    )


def classify_rows(
    df: DataFrame, constraints: TableConstraints, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `verdict` column with the first status that applies to each row.

    In order of precedence: `null_key`, `bad_value`, `duplicate_key` (all rows sharing a key, since
    none takes priority), `orphan` (no matching row in `parents`) and `loaded`.
    """
    flagged_df = _flag_duplicate_keys(df, constraints)
    is_orphan = lit(False)
    for key, parent in constraints.foreign_keys.items():
        flag_col = f"_lacks_{key}"
        orphans_df = _find_orphan_keys(df, parents[parent], key).select(
            key, lit(True).alias(flag_col)
        )
        flagged_df = join_lookup(flagged_df, orphans_df, [key], keys_from=df)
        is_orphan = is_orphan | column(flag_col)
    verdict = (
        when(_violates_any(constraints, "not_null"), "null_key")
        .when(_violates_any(constraints, "max_length", "range"), "bad_value")
        .when(_violates_any(constraints, "unique"), "duplicate_key")
        .when(is_orphan, "orphan")
        .otherwise(LOADED)
    )
    return flagged_df.select(*map(column, df.columns), verdict.alias(VERDICT))


def _build_checks(constraints: TableConstraints) -> list[_Check]:
    """Build the violation conditions to evaluate on the output of `_flag_duplicate_keys`."""
    checks = [_Check(",".join(constraints.primary_key), "unique", col("_shared"))]
    for name in dict.fromkeys([*constraints.primary_key, *constraints.foreign_keys]):
        checks.append(_Check(name, "not_null", column(name).isNull()))
    for name, max_length in constraints.max_lengths.items():
        checks.append(_Check(name, "max_length", length(column(name)) > max_length))
    for name, (low, high) in constraints.ranges.items():
        checks.append(_Check(name, "range", ~column(name).between(low, high)))
    return checks


def _violates_any(constraints: TableConstraints, *rules: str) -> Column:
    conditions = (
        check.broken
        for check in _build_checks(constraints)
        if not rules or check.rule in rules
    )
    return reduce(or_, conditions, lit(False))


def _check_label(check: _Check) -> Column:
    return struct(
        lit(check.column_name).alias("column_name"), lit(check.rule).alias("rule")
    )


def _flag_duplicate_keys(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    keys = list(constraints.primary_key)
    counts_df = df.dropna(subset=keys).groupBy(*keys).count()
    duplicates_df = counts_df.filter(col("count") > 1).select(
        *keys, lit(True).alias("_shared")
    )
    return join_lookup(df, duplicates_df, keys)


def _find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return orphan keys with their row counts, aggregating before the join to avoid skew."""
    counts_df = child_df.filter(column(key).isNotNull()).groupBy(column(key)).count()
    return counts_df.join(parent_df.select(column(key)), key, "left_anti")
