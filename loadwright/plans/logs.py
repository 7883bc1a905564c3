"""Queries over the job logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.jobs import alerts
from loadwright.operators import logs
from loadwright.operators.suppression import drop_suppressed
from loadwright.plans import landing_files, table_path
from loadwright.sinks.files import write_ascii_text
from loadwright.sources.lines import read_job_logs
from loadwright.workspace import Workspace

_LINE_KEY_COLUMNS = ("log_file", "line_no")


def log_severity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log lines that mention a warning or error, parsed into fields."""
    return logs.flagged_lines(_read_log_lines(spark, data_dir)).select(
        *_LINE_KEY_COLUMNS,
        "log_line",
        "logged_at",
        "level",
        "module",
        "function_name",
        "message",
    )


def log_suppress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop log lines that match a suppression rule for known noise."""
    rules_df = alerts.read_rules(landing_files(spark, data_dir))
    return drop_suppressed(
        _read_log_lines(spark, data_dir).drop("job_name"),
        "log_line",
        rules_df,
        _LINE_KEY_COLUMNS,
    )


def log_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert digest per run and write the unsuppressed digests to an outbox."""
    rules_df = alerts.read_rules(landing_files(spark, data_dir))
    outbox_path = Workspace(spark, "alerts").path("outbox")
    return alerts.send_digests(_read_log_lines(spark, data_dir), rules_df, outbox_path)


def log_record_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble multiline log records, including tracebacks and other continuation lines."""
    return logs.assemble_records(_read_log_lines(spark, data_dir))


def job_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's duration, warning and error counts, and completion status."""
    return logs.summarize_runs(_read_log_lines(spark, data_dir))


def prefixed_ascii_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each log line as prefixed ASCII text and read the result back."""
    output_path = Workspace(spark, "ascii_export").path("lines")
    write_ascii_text(
        _read_log_lines(spark, data_dir),
        col("log_line"),
        output_path,
        prefix="Demo >> ",
    )
    return spark.read.text(output_path).toDF("line")


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_job_logs(spark, table_path(data_dir, "job_logs"))
