"""Predefined queries over data from a restaurant group and its movie shop.

Each query takes a SparkSession and a directory of input tables stored as `<name>.parquet`, and
returns a DataFrame. Intermediate output is written to a new `Workspace`. Each module has a `_sql`
counterpart with equivalent DuckDB queries, used to verify the results independently.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadwright.sources.objects import read_objects, select_objects
from loadwright.sqltext import quote_table
from loadwright.storage import qualify_uri
from loadwright.streaming.runner import StreamRun, read_folder_stream
from loadwright.workspace import Workspace


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(table_path(data_dir, name))


def register_table(spark: SparkSession, data_dir: str, name: str, dataset: str) -> None:
    """Register an input table in the catalog as `<dataset>.<name>`, without copying its data."""
    location = qualify_uri(spark, table_path(data_dir, name))
    spark.catalog.createTable(quote_table(f"{dataset}.{name}"), location, "parquet")


def landing_files(
    spark: SparkSession, data_dir: str, prefix: str = "", *suffixes: str
) -> DataFrame:
    """Read objects from the landing zone, filtered by key prefix and suffixes."""
    objects_df = read_objects(spark, table_path(data_dir, "landing_files"), prefix)
    return select_objects(objects_df, suffixes=suffixes)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    return read_folder_stream(spark, table_path(data_dir, name))


def create_stream_target(spark: SparkSession, name: str) -> tuple[str, StreamRun]:
    """Return a new table name and a `StreamRun` that drains a stream using a new checkpoint."""
    workspace = Workspace(spark, name)
    return workspace.table(name), StreamRun(workspace.path("checkpoint"))
