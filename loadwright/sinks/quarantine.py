"""Quarantine rejected rows for later inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from loadwright.operators.conform import bad_rows, good_rows, valid_rows_or_fail


def append_report(report_df: DataFrame, path: str) -> None:
    """Append rows to a Parquet directory, adding a `reported_at` timestamp to distinguish runs."""
    report_df.withColumn("reported_at", current_timestamp()).write.mode(
        "append"
    ).parquet(path)


def quarantine_rejected_rows(
    checked_df: DataFrame, path: str | None, *, strict: bool = False
) -> DataFrame:
    """Append rejected rows and their rejection reasons to `path`, if set, and return valid rows.

    In `strict` mode, nothing is quarantined and the first rejected row fails the job when the
    returned DataFrame is evaluated.
    """
    if strict:
        return valid_rows_or_fail(checked_df)
    if path is not None:
        append_report(bad_rows(checked_df), path)
    return good_rows(checked_df)
