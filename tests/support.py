"""Test helpers for comparing results and inspecting query plans and files."""

from __future__ import annotations

import datetime as dt
import io
import math
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from typing import Any
from urllib.parse import unquote, urlparse

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from loadwright.frames import create_small_dataframe

OBJECT_COLUMNS = "object_key string, size_bytes bigint, last_modified timestamp_ntz, file_bytes binary"


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order as tuples, converting timezone-aware timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"extra: {extra[:5]}, missing: {missing[:5]}"
    mismatches = [
        pair for pair in zip(extra, missing, strict=True) if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (found, wanted): {mismatches[:3]}"


def assert_matches_sql(
    df: DataFrame, database: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB query."""
    expected = database.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(df, _to_tuples(expected))


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: Iterable
) -> list:
    """Evaluate an expression on column `x` for each value, preserving input order."""
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    # Spark interprets expressions over a local relation, so shuffle to force code generation.
    indexed_df = df.selectExpr(
        "monotonically_increasing_id() AS place", "x"
    ).repartition(1)
    return [
        value
        for _, value in sorted(collect_rows(indexed_df.select("place", expression)))
    ]


def make_objects_df(
    spark: SparkSession,
    files: Mapping[str, bytes],
    last_modified: dt.datetime = dt.datetime(2024, 1, 1),
) -> DataFrame:
    """Build a DataFrame of storage objects from a mapping of object keys to contents."""
    rows = [(key, len(data), last_modified, data) for key, data in files.items()]
    return create_small_dataframe(spark, rows, OBJECT_COLUMNS)


def write_files(directory: Path, files: Mapping[str, bytes]) -> str:
    """Write files under a directory and return its path."""
    for name, data in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(data)
    return str(directory)


def make_zip(members: Mapping[str, bytes]) -> bytes:
    """Build a ZIP archive in memory and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


@contextmanager
def failing_on_call(owner: type, method: str, number: int) -> Iterator[None]:
    """Inject an error on the given call (1-based) to a method and expect the block to raise it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) == number:
            raise OSError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row[0] for row in collect_rows(df.selectExpr("spark_partition_id()", "*"))
    )
    return max(sizes.values()) / sizes.total()


def get_input_files(df: DataFrame) -> set[Path]:
    """Return the paths of the input files that contribute rows to a DataFrame."""
    uris = df.selectExpr("input_file_name()").distinct().collect()
    return {Path(unquote(urlparse(uri).path)) for (uri,) in uris}


def count_scanned_files(df: DataFrame) -> int:
    """Execute a DataFrame's query and return the number of files selected by its scan."""
    df = df.select("*")
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def list_part_files(directory: Path) -> list[Path]:
    """Recursively list the part files under a directory, sorted by path."""
    return sorted(directory.rglob("part-*"))


def _to_tuples(table: Any) -> list[tuple]:
    columns = [
        [_as_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def _as_utc(value: Any) -> Any:
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple((key, _normalize_value(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), doubles


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted
