"""Read lines or CSV records from files of any size that match the given patterns.

`root` is a directory or a packed `.parquet` table of objects; both use the same parsing rules.
Files in a directory are streamed, so they need not fit in memory. Compression is inferred from the
file extension, and a corrupt archive fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadwright.functions.delimited import STANDARD_CSV, CsvDialect
from loadwright.sources.delimited import (
    MAX_COLUMNS,
    parse_lines_by_header,
    parse_records_by_header,
)
from loadwright.sources.objects import (
    Patterns,
    repeat_per_matching_pattern,
    read_matching,
    decompress_lines,
)


def read_file_lines(
    spark: SparkSession, root: str, patterns: Patterns, encoding: str = "utf-8"
) -> DataFrame:
    """Return `object_key`, `line_no` (1-based) and `line` for every line of the matching files."""
    lines, _ = decompress_lines(
        read_matching(spark, root, patterns), encoding, strict=True
    )
    return repeat_per_matching_pattern(lines, patterns)


def read_file_records(
    spark: SparkSession,
    root: str,
    patterns: Patterns,
    dialect: CsvDialect = STANDARD_CSV,
    names: Sequence[str] | None = None,
    *,
    multiline: bool = True,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Read each matching file using its own header, returning `object_key` and string columns.

    Without `names`, columns are discovered from the headers. Pass `multiline=False` if no field
    contains a line break, so that a large file can be split across tasks. Otherwise a single task
    reads each file and only parsing runs in parallel.
    """
    objects = read_matching(spark, root, patterns)
    if multiline:
        records = parse_records_by_header(
            objects, dialect, names, "infer", max_columns=max_columns
        )
    else:
        lines, _ = decompress_lines(objects, dialect.encoding, strict=True)
        records = parse_lines_by_header(lines, dialect, names, max_columns=max_columns)
    return repeat_per_matching_pattern(records, patterns)
