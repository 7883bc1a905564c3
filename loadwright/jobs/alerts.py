"""Send one alert digest per job run that logged warnings or errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, replace

from loadwright.frames import create_small_dataframe
from loadwright.operators.logs import collect_flagged_text
from loadwright.operators.suppression import mark_suppressed, parse_rules
from loadwright.sinks.files import write_json_lines
from loadwright.sources.files import read_json_lines
from loadwright.sources.lines import read_text
from loadwright.sources.objects import read_object_lines, select_objects
from loadwright.storage import exists
from loadwright.workspace import pin

# Chat markup: a bold code header for the job name, and the blockquote prefix.
HEADER_FORMAT = "*`[%s]`*\n"
QUOTE_MARK = ">"


def read_rules(objects: DataFrame, prefix: str = "rules/") -> DataFrame:
    """Read suppression rules from the files under a prefix. Returns no rows if there are none."""
    return parse_rules(read_object_lines(select_objects(objects, prefix)))


def read_rule_file(spark: SparkSession, path: str | None) -> DataFrame:
    """Read suppression rules from a file. Returns no rows if `path` is None or does not exist."""
    file_exists = path is not None and exists(spark, path)
    lines = (
        read_text(spark, path)
        if file_exists
        else create_small_dataframe(spark, [], "text string")
    )
    return parse_rules(lines, "text")


def build_digests(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a `digest` and a `suppressed` flag for each run with flagged log lines.

    Rules match against a run's combined flagged lines, so a rule's terms may be on different lines.
    """
    runs = mark_suppressed(
        collect_flagged_text(lines), "text", rules, ["log_file", "job_name"]
    )
    quoted = replace(col("text"), lit("\n"), lit("\n" + QUOTE_MARK))
    digest = concat(format_string(HEADER_FORMAT, "job_name"), lit(QUOTE_MARK), quoted)
    return runs.withColumn("digest", digest).drop("text")


def send_digests(lines: DataFrame, rules: DataFrame, outbox: str) -> DataFrame:
    """Append unsuppressed digests to `outbox` as JSON Lines and return all digests.

    Digests already in the outbox are skipped. A run with new flagged lines gets a new digest.
    """
    digests = pin(build_digests(lines, rules))
    pending = digests.filter(~col("suppressed")).drop("suppressed")
    if exists(lines.sparkSession, outbox):
        sent = read_json_lines(lines.sparkSession, outbox, pending.schema)
        pending = pending.join(sent, ["log_file", "digest"], "left_anti").select(
            *pending.columns
        )
    write_json_lines(pending, outbox, mode="append")
    return digests
