"""Distributed, recursive directory listing by prefix.

Spark's built-in listing is held on the driver, and omits empty files and names that start with
`_` or `.`.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema

from loadwright.frames import create_small_dataframe
from loadwright.storage import exists, open_filesystem, qualify_uri
from loadwright.workspace import stored

_ENTRY_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp_ntz"


def list_folder(spark: SparkSession, root: str, prefixes: Sequence[str]) -> DataFrame:
    """Materialize a listing of files whose path relative to `root` starts with one of `prefixes`.

    Directories outside the prefixes are not traversed. `location` is the file's URI, and
    `file_bytes` is read only if used. `etag` and `storage_class` are null because directory
    listings do not provide them.
    """
    if not exists(spark, root):
        raise FileNotFoundError(root)
    root = qualify_uri(spark, root).rstrip("/")
    disjoint_prefixes = {
        p for p in prefixes if not any(p != q and p.startswith(q) for q in prefixes)
    }
    prefix_df = create_small_dataframe(
        spark, [(prefix, None, None) for prefix in disjoint_prefixes], _ENTRY_SCHEMA
    )
    top_level_df = _expand_prefixes(prefix_df, root, recursive=False).repartition(
        spark.sparkContext.defaultParallelism
    )
    location = concat(lit(f"{root}/"), "object_key")
    null_string = lit(None).cast("string")
    return stored(_expand_prefixes(top_level_df, root, recursive=True)).withColumns(
        {
            "etag": null_string,
            "storage_class": null_string,
            "file_bytes": arrow_udf(_read_file_bytes, "binary")(location),
            "location": location,
        }
    )


def _expand_prefixes(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each prefix entry (null `size_bytes`) with the entries under that prefix."""
    arrow_schema = to_arrow_schema(entries.schema)

    def list_prefix(prefix: str) -> Iterator[dict]:
        filesystem, root_path = open_filesystem(root)
        directory = posixpath.join(root_path, posixpath.dirname(prefix)).rstrip("/")
        selector = fs.FileSelector(directory, allow_not_found=True, recursive=recursive)
        for info in filesystem.get_file_info(selector):
            key = info.path[len(root_path) :].lstrip("/")
            if key.startswith(prefix) and info.is_file:
                yield {
                    "object_key": key,
                    "size_bytes": info.size,
                    "last_modified": info.mtime,
                }
            elif (
                key.startswith(prefix)
                and info.type == fs.FileType.Directory
                and not recursive
            ):
                yield {"object_key": f"{key}/"}

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid())
            for prefix in (
                batch["object_key"].filter(batch["size_bytes"].is_null()).to_pylist()
            ):
                yield pa.RecordBatch.from_pylist(
                    list(list_prefix(prefix)), arrow_schema
                )

    return entries.mapInArrow(expand_batches, entries.schema)


def _read_file_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for locations in batches:
        for location in locations.to_pylist():
            filesystem, path = open_filesystem(location)
            with filesystem.open_input_file(path) as file:
                yield pa.array([file.read()], pa.binary())
