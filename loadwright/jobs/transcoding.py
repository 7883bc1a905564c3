"""Lossless transcoding of files from various encodings to UTF-8."""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, when

from loadwright.functions.text import decode_bytes, is_valid_encoding, strip_bom
from loadwright.operators.joins import join_lookup
from loadwright.sinks.quarantine import append_report
from loadwright.workspace import stored

# Ordered from strictest to most permissive; Latin-1 accepts any byte.
DEFAULT_ENCODINGS = ("utf-8", "cp1252", "latin-1")


def detect_encodings(
    lines: DataFrame, encodings: Sequence[str] = DEFAULT_ENCODINGS
) -> DataFrame:
    """Return the first `encoding` valid for all lines of each `file_name`, or null if none is."""
    matches = [
        when(bool_and(is_valid_encoding(col("raw_line"), name)), name)
        for name in encodings
    ]
    return lines.groupBy("file_name").agg(coalesce(*matches).alias("encoding"))


def transcode_lines(
    lines: DataFrame,
    output_path: str,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
    report: str | None = None,
) -> DataFrame:
    """Transcode `read_lines` output to UTF-8, write it to a new Parquet directory and return it.

    Rows keep their file name and line number and gain the source `encoding`, so the directory can
    be read as a packed feed. The byte order mark is stripped from UTF-8 files only. Files that
    match none of the encodings are skipped and listed in `report`.
    """
    if not encodings:
        raise ValueError("name at least one encoding")
    detected = stored(detect_encodings(lines, encodings))
    if report is not None:
        append_report(
            detected.filter(col("encoding").isNull()).drop("encoding"), report
        )
    text = coalesce(
        *(when(col("encoding") == name, _decode_line(name)) for name in encodings)
    )
    transcoded = join_lookup(lines, detected.dropna(), ["file_name"], "inner").select(
        "file_name", "line_no", "encoding", text.cast("binary").alias("raw_line")
    )
    transcoded.write.parquet(output_path)
    return lines.sparkSession.read.schema(transcoded.schema).parquet(output_path)


def _decode_line(encoding: str) -> Column:
    text = decode_bytes(col("raw_line"), encoding)
    if codecs.lookup(encoding).name != "utf-8":
        return text
    return when(col("line_no") == 1, strip_bom(text)).otherwise(text)
