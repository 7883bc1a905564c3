"""Job log analysis over DataFrames with `log_file`, `line_no`, `job_name` and `log_line`.

A *record line* has the format `yyyy-MM-dd HH:mm:ss [LEVEL] : <source> : message`. Any other line,
such as part of a traceback, continues the previous record. A single run can dominate the table,
so order-dependent operations partition by line bucket (`band`) within each file to avoid skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    instr,
    lit,
    split,
    substr,
    substring,
    when,
)

from loadwright.frames import with_columns_no_pushdown
from loadwright.functions.temporal import DATETIME_PATTERN, time_to_epoch
from loadwright.operators.grouping import collect_in_order
from loadwright.runlog import END_MESSAGE

# Log levels that cause a line to be flagged.
WARNING_LEVEL = "WARNING"
ERROR_LEVELS = ("ERROR", "CRITICAL")

LINES_PER_BUCKET = 16_384

_HEADER_COLUMNS = ("logged_at", "level", "source")
_SOURCE_DELIMITER = "> : "
_RECORD_LINE_PATTERN = (
    rf"(?s)\A{DATETIME_PATTERN} \[[A-Z]++\] : <.*?{_SOURCE_DELIMITER}"
)
_LEVEL_START_POS = len("yyyy-MM-dd HH:mm:ss [") + 1


def is_flagged(line: Column) -> Column:
    """Check whether a line contains WARNING, ERROR or CRITICAL anywhere, including the message."""
    return reduce(
        or_, (line.contains(level) for level in (WARNING_LEVEL, *ERROR_LEVELS))
    )


def parse_log_lines(lines_df: DataFrame) -> DataFrame:
    """Add `logged_at`, `level`, `source` and `message`, which are null for continuation lines."""
    line = col("log_line")
    timestamp = when(
        line.rlike(_RECORD_LINE_PATTERN),
        substring(line, 1, 19).try_cast("timestamp_ntz"),
    )
    level_end = instr(line, "]")
    source_end = instr(line, _SOURCE_DELIMITER)
    source_start = level_end + len("] : <")
    fields = {
        "level": substr(line, lit(_LEVEL_START_POS), level_end - _LEVEL_START_POS),
        "source": substr(line, source_start, source_end - source_start),
        "message": substr(line, source_end + len(_SOURCE_DELIMITER)),
    }
    is_record = col("logged_at").isNotNull()
    timestamped_df = with_columns_no_pushdown(lines_df, {"logged_at": timestamp})
    return timestamped_df.withColumns(
        {name: when(is_record, value) for name, value in fields.items()}
    )


def flagged_lines(lines_df: DataFrame) -> DataFrame:
    """Filter and parse flagged lines, splitting `source` into `module` and `function_name`."""
    parsed_df = parse_log_lines(lines_df.filter(is_flagged(col("log_line"))))
    source_parts = split("source", r"\.", 2)
    return parsed_df.withColumns(
        {"module": get(source_parts, 0), "function_name": get(source_parts, 1)}
    )


def severity_counts() -> list[Column]:
    """Return aggregate expressions that count `warnings` and `errors` in parsed lines."""
    level = col("level")
    return [
        count_if(level == WARNING_LEVEL).alias("warnings"),
        count_if(level.isin(*ERROR_LEVELS)).alias("errors"),
    ]


def summarize_runs(lines_df: DataFrame) -> DataFrame:
    """Return each run's line count, start time, duration, severity counts and completion flag."""
    started_at = F.min("logged_at")
    ended_at = F.max("logged_at")
    return (
        parse_log_lines(lines_df)
        .groupBy("log_file", "job_name")
        .agg(
            count("*").alias("lines"),
            started_at.alias("started_at"),
            (time_to_epoch(ended_at) - time_to_epoch(started_at)).alias("seconds"),
            *severity_counts(),
            (count_if(col("message").startswith(END_MESSAGE)) > 0).alias("finished"),
        )
    )


def collect_flagged_text(
    lines_df: DataFrame, lines_per_band: int = LINES_PER_BUCKET
) -> DataFrame:
    """For each run with flagged lines, count them and concatenate them as `text` in file order."""
    flagged_df = _with_line_bucket(
        lines_df.filter(is_flagged(col("log_line"))), lines_per_band
    )
    run_keys = ["log_file", "job_name"]
    terminated_line = concat("log_line", lit("\n")).alias("text")
    text_df = flagged_df.select(*run_keys, "band", "line_no", terminated_line)
    buckets_df = _concat_text_by_key(text_df, [*run_keys, "band"], "line_no", "")
    return _concat_text_by_key(buckets_df, run_keys, "band", "").withColumnRenamed(
        "lines", "flagged_lines"
    )


def assemble_records(
    lines_df: DataFrame, lines_per_band: int = LINES_PER_BUCKET
) -> DataFrame:
    """Return one row per log record, with its continuation lines appended to `message`.

    Lines before a file's first record are dropped. The input is scanned, parsed and shuffled once,
    then concatenated within each bucket. Only a bucket's first and last fragments can belong to a
    record that spans buckets, so only those are shuffled again.
    """
    parsed_df = _with_line_bucket(parse_log_lines(lines_df), lines_per_band).select(
        "log_file",
        "band",
        "line_no",
        *_HEADER_COLUMNS,
        when(col("logged_at").isNotNull(), col("line_no")).alias("record_no"),
        coalesce("message", "log_line").alias("text"),
    )
    bucket_window = Window.partitionBy("log_file", "band").orderBy("line_no")
    max_record_no = F.max("record_no")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tagged_df = parsed_df.withColumns(
        {
            "owner": max_record_no.over(bucket_window),
            "last": max_record_no.over(full_window),
        }
    )
    fragments_df = _concat_text_by_key(
        tagged_df,
        ["log_file", "band", "owner", "last"],
        "line_no",
        "\n",
        _HEADER_COLUMNS,
    )

    is_interior = coalesce(col("owner") < col("last"), lit(False))
    file_window = Window.partitionBy("log_file").orderBy("band", "owner")
    boundary_df = fragments_df.filter(~is_interior).withColumn(
        "owner", F.max("owner").over(file_window)
    )
    assigned_df = boundary_df.dropna(subset="owner")
    merged_df = _concat_text_by_key(
        assigned_df, ["log_file", "owner"], "band", "\n", _HEADER_COLUMNS
    )
    records_df = merged_df.unionByName(
        fragments_df.filter(is_interior).select(*merged_df.columns)
    )
    return records_df.withColumnsRenamed({"owner": "line_no", "text": "message"})


def _concat_text_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    separator: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Concatenate `text` and count `lines` per key, from individual lines or partial aggregates."""
    line_count = F.sum("lines") if "lines" in df.columns else count("*")
    text = array_join(collect_in_order(order_col, "text"), separator)
    passthrough_aggs = [F.max(name).alias(name) for name in passthrough_cols]
    return df.groupBy(*keys).agg(
        *passthrough_aggs, line_count.alias("lines"), text.alias("text")
    )


def _with_line_bucket(lines_df: DataFrame, lines_per_band: int) -> DataFrame:
    return lines_df.withColumn(
        "band", call_function("div", col("line_no"), lit(lines_per_band))
    )
