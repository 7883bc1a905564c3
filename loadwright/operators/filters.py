"""Row filters that handle nulls and malformed strings during loads."""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from loadwright.frames import column
from loadwright.functions.temporal import parse_datetime
from loadwright.operators.conform import REJECT_REASON, good_rows, valid_rows_or_fail


def where_equals(df: DataFrame, col_name: str, value: Any) -> DataFrame:
    """Filter to rows where `col_name` equals `value`, using null-safe equality."""
    return df.filter(column(col_name).eqNullSafe(value))


def validate_timestamp_text(df: DataFrame, col_name: str) -> DataFrame:
    """Set `reject_reason` where `col_name` is not a valid `yyyy-MM-dd HH:mm:ss` timestamp."""
    is_invalid = parse_datetime(column(col_name)).isNull()
    return df.withColumn(REJECT_REASON, when(is_invalid, f"invalid {col_name}"))


def where_day(
    df: DataFrame, col_name: str, day: dt.date, *, output: str, strict: bool = False
) -> DataFrame:
    """Filter to rows whose timestamp string falls on `day` and add the parsed value as `output`.

    Rows with invalid timestamps are dropped (use `validate_timestamp_text` to find them), or fail
    the job if `strict` is set. Lenient mode pushes a prefix filter down to the scan, so other days
    are never parsed.
    """
    is_on_day = column(col_name).startswith(f"{day.isoformat()} ")
    if strict:
        validated_df = validate_timestamp_text(df, col_name)
        valid_df = valid_rows_or_fail(
            validated_df.filter(is_on_day | col(REJECT_REASON).isNotNull())
        )
    else:
        valid_df = good_rows(validate_timestamp_text(df.filter(is_on_day), col_name))
    return valid_df.withColumn(output, parse_datetime(column(col_name)))


def threshold_band(amount: Column, threshold: float) -> Column:
    """Label an amount `over` if it is strictly above the threshold, otherwise `below`."""
    return when(amount > threshold, "over").otherwise("below")
