"""Alerts from a stream of job log lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadwright.functions.temporal import floor_time
from loadwright.operators.logs import (
    ERROR_LEVELS,
    WARNING_LEVEL,
    flagged_lines,
    severity_counts,
)
from loadwright.streaming.runner import StreamRun
from loadwright.streaming.tables import upsert_stream

LOG_COLUMNS = "job_name string, log_line string"


def upsert_log_alerts(
    lines: DataFrame,
    table: str,
    run: StreamRun,
    window: dt.timedelta = dt.timedelta(minutes=10),
    min_errors: int = 1,
    min_warnings: int = 3,
) -> DataFrame:
    """Upsert one alert per job and window that reaches the error or warning threshold.

    Lines are windowed by event time, so a late line can update an alert or trigger a new one.
    """
    keys = ["job_name", "window_start"]
    counts = (
        flagged_lines(lines)
        .filter(col("level").isin(WARNING_LEVEL, *ERROR_LEVELS))
        .withColumn("window_start", floor_time(col("logged_at"), window))
        .groupBy(*keys)
        .agg(*severity_counts(), F.min("logged_at").alias("first_at"))
    )
    alert_condition = f"errors >= {min_errors:d} OR warnings >= {min_warnings:d}"
    return upsert_stream(counts, table, keys, run, visible=alert_condition)
