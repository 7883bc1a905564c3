"""Direct access to shared storage, for operations that Spark's readers and writers do not cover."""

from __future__ import annotations

import os
import posixpath
import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]+):(?://(?P<host>[^/]*))?(?P<path>/.*|)"
)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that Spark would use for a location."""
    filesystem, path = _hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def get_uri_path(uri: str) -> str:
    """Return the path of a URI, without its scheme and host."""
    return _URI.fullmatch(uri)["path"]


def open_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or a Hadoop-style URI to a PyArrow file system and path."""
    uri_match = _URI.fullmatch(location)
    if uri_match is None:
        return fs.LocalFileSystem(), os.path.abspath(location)
    scheme = "s3" if uri_match["scheme"] in ("s3a", "s3n") else uri_match["scheme"]
    return fs.FileSystem.from_uri(
        f"{scheme}://{uri_match['host'] or ''}{quote(uri_match['path'])}"
    )


def read_small_text(location: str) -> str:
    """Read a small UTF-8 file, such as a config file."""
    filesystem, path = open_filesystem(location)
    with filesystem.open_input_stream(path) as stream:
        return stream.read().decode()


def write_small_text(location: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent directory if needed."""
    filesystem, path = open_filesystem(location)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path) as stream:
        stream.write(text.encode())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    filesystem, path = _hadoop_path(spark, location)
    return filesystem.exists(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising `OSError` if the target exists or the rename fails."""
    filesystem, source_path = _hadoop_path(spark, source)
    if exists(spark, target) or not filesystem.rename(
        source_path, _hadoop_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def _hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
