"""Writers for sharded text, CSV and JSON Lines files.

`mode` controls how an existing output directory is handled: `error` fails, `append` adds files,
and `replace` swaps in the new output once it is fully written. Nothing is deleted. A replaced
directory is kept next to the new one, hidden from readers as `_<name>.replaced-<id>`.
"""

from __future__ import annotations

import posixpath
import uuid
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame

from loadwright.functions.delimited import STANDARD_CSV, CsvDialect
from loadwright.functions.text import add_prefix, mask_non_ascii, replace_line_breaks
from loadwright.operators.conform import nan_to_null
from loadwright.sources.files import csv_options
from loadwright.storage import exists, qualify_uri, rename

FileMode = Literal["error", "append", "replace"]

# Multiline CSV files are not splittable on read, so limit the size of each shard.
CSV_ROWS_PER_FILE = 1_000_000


def write_text(
    df: DataFrame, line: Column | str, path: str, mode: FileMode = "error"
) -> None:
    """Write one line of UTF-8 text per row."""
    _write_files(df.select(line), "text", path, mode, {})


def write_ascii_text(
    df: DataFrame, line: Column, path: str, prefix: str = "", mode: FileMode = "error"
) -> None:
    """Write one line per row, prepending `prefix` and replacing non-ASCII characters with `?`."""
    write_text(
        df, mask_non_ascii(replace_line_breaks(add_prefix(line, prefix))), path, mode
    )


def write_csv(
    df: DataFrame,
    path: str,
    dialect: CsvDialect = STANDARD_CSV,
    mode: FileMode = "error",
    compression: str = "none",
) -> None:
    """Write CSV in a format compatible with other tools, with a header in every file.

    Embedded quotes are doubled, whitespace is preserved and timestamps keep microsecond precision.
    Null, NaN and empty strings are all written as empty fields.
    """
    options = {
        **csv_options(dialect),
        "ignoreLeadingWhiteSpace": "false",
        "emptyValue": "",
        # Quote single-column output so that an empty field does not produce a blank line.
        "quoteAll": str(len(df.columns) == 1).lower(),
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "compression": compression,
        "maxRecordsPerFile": str(CSV_ROWS_PER_FILE),
    }
    _write_files(nan_to_null(df), "csv", path, mode, options)


def write_json_lines(
    df: DataFrame, path: str, mode: FileMode = "error", *, split_by: str | None = None
) -> None:
    """Write one JSON object per row, with explicit nulls and microsecond-precision timestamps.

    `split_by` partitions the output into `<column>=<value>` subdirectories. The partition column
    is omitted from the JSON objects.
    """
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    _write_files(df, "json", path, mode, options, split_by)


def _write_files(
    df: DataFrame,
    file_format: str,
    path: str,
    mode: FileMode,
    options: dict[str, str],
    split_by: str | None = None,
) -> None:
    if mode not in get_args(FileMode):
        raise ValueError(f"the mode must be one of {get_args(FileMode)}")
    spark = df.sparkSession
    writer = df.write.format(file_format).options(**options)
    if split_by is not None:
        writer = writer.partitionBy(split_by)
    if mode != "replace":
        writer.mode(mode).save(path)
        return
    parent, name = posixpath.split(qualify_uri(spark, path))
    attempt_id = uuid.uuid4().hex[:12]
    temp_path = f"{parent}/_{name}.writing-{attempt_id}"
    writer.save(temp_path)
    if exists(spark, path):
        rename(spark, path, f"{parent}/_{name}.replaced-{attempt_id}")
    rename(spark, temp_path, path)
