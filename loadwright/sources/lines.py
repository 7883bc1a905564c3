"""Read line-oriented text files of any size.

Each reader takes a file path, a directory or a glob pattern. A path ending in `.parquet` is read as
a table of pre-packed lines instead, the usual way to store large numbers of small files.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    endswith,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from loadwright.functions.text import decode_bytes
from loadwright.operators.joins import broadcast_if_small


def is_parquet_path(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 lines as `text`, in one pass and in no particular order."""
    if is_parquet_path(path):
        return spark.read.parquet(path).select("text")
    return spark.read.text(path).select(make_valid_utf8("value").alias("text"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name`, `line_no` (1-based) and `raw_line`, the bytes without the LF or CRLF."""
    if is_parquet_path(path):
        return spark.read.parquet(path).select("file_name", "line_no", "raw_line")
    return number_lines(spark.read.text(path, lineSep="\n"), col("file_name"))


def number_lines(
    scan: DataFrame, name_expr: Column, *, keep_mark: bool = False
) -> DataFrame:
    """Assign per-file line numbers to a text scan, even when a file is split across tasks.

    A first pass counts the lines in each split. A line's number is its position in its split plus
    the line count of the file's earlier splits, so the text is neither shuffled nor materialized.
    `name_expr` derives the output file name from the URI in `file_name`. For uncompressed files,
    `keep_mark` restores the UTF-8 byte order mark (BOM) that the scan skips.
    """
    lines = _with_fixed_splits(
        scan.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_size").alias("file_size"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("slot"),
            col("value").cast("binary").alias("data"),
        )
    )
    split_stats = lines.groupBy("file_name", "file_size", "split").agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("size"),
        F.sum(length("data") + 1).alias("bytes"),
    )
    file_window = Window.partitionBy("file_name")
    offset = (
        F.sum("size").over(file_window.orderBy("split"))
        - col("size")
        - col("first_slot")
        + 1
    )
    restore_bom = lit(keep_mark) & (F.sum("bytes").over(file_window) < col("file_size"))
    offsets = split_stats.select(
        "file_name",
        "split",
        name_expr.alias("name"),
        offset.alias("shift"),
        restore_bom.alias("had_mark"),
    )
    line_no = col("slot") + col("shift")
    data = col("data")
    line = substr(data, lit(1), length(data) - endswith(data, lit(b"\r")).cast("int"))
    with_bom = when(
        col("had_mark") & (line_no == 1), concat(lit(codecs.BOM_UTF8), line)
    )
    joined_df = lines.join(broadcast_if_small(offsets), ["file_name", "split"])
    numbered_df = joined_df.select("name", line_no, with_bom.otherwise(line))
    return numbered_df.toDF("file_name", "line_no", "raw_line")


def skip_headers(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Drop the first `header_lines` lines of every file, regardless of their content."""
    return lines.filter(col("line_no") > header_lines)


def read_job_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read log files named `<job>_<yyyyMMdd-HHmmss>...log` for `loadwright.operators.logs`."""
    if is_parquet_path(path):
        return spark.read.parquet(path).select(
            "log_file", "line_no", "job_name", "log_line"
        )
    base_name = substring_index("file_name", "/", -1)
    return read_lines(spark, path).select(
        col("file_name").alias("log_file"),
        "line_no",
        regexp_replace(base_name, r"(?:_[0-9]{8}-[0-9]{6}.*)?\.log\z", "").alias(
            "job_name"
        ),
        decode_bytes(col("raw_line")).alias("log_line"),
    )


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Plan a scan once, so that each task gets the same splits on every pass and retry.

    Spark would otherwise replan the splits for each action, based on the cores available then.
    """
    spark = scan.sparkSession
    planned_jdf = spark._jsparkSession.createDataFrame(
        scan._jdf.rdd(), scan._jdf.schema()
    )
    return DataFrame(planned_jdf, spark)
