"""Ingest till exports: headerless, single-quoted Latin-1 CSVs in various compression formats."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from loadwright.functions.delimited import CsvDialect
from loadwright.functions.temporal import timestamp_ntz_literal
from loadwright.functions.text import is_blank
from loadwright.operators.joins import broadcast_if_small
from loadwright.sinks.quarantine import append_report
from loadwright.sources.delimited import parse_records_by_position
from loadwright.sources.objects import list_objects, select_objects, decompress_lines
from loadwright.warehouse.layout import Layout, Partitioning
from loadwright.warehouse.tables import Table, TableMissingError
from loadwright.workspace import cached

logger = logging.getLogger(__name__)

TILL_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2", ".csv.zip")
TILL_DIALECT = CsvDialect(quote="'", encoding="latin-1")
TILL_COLUMNS = (
    "store_id bigint, check_no bigint, dish string, quantity bigint, amount double"
)

_RUN_LAYOUT = Layout(Partitioning("run_no"))


def read_till_exports(
    files: DataFrame,
    report: str | None = None,
    *,
    columns: str = TILL_COLUMNS,
    dialect: CsvDialect = TILL_DIALECT,
    compression: str | None = "infer",
) -> DataFrame:
    """Parse till exports into typed rows and report files that fail to decompress."""
    lines, unreadable = decompress_lines(files, dialect.encoding, compression)
    if report is not None:
        append_report(unreadable, report)
    return parse_records_by_position(lines, StructType.fromDDL(columns), dialect)


def get_ledger_table(table: Table) -> Table:
    """Return the persistent ledger of processed files for a raw table."""
    return table.sibling("_files")


def ingest_new_files(
    objects: DataFrame,
    table: Table,
    prefix: str,
    suffixes: Sequence[str] = TILL_SUFFIXES,
    run_no: int = 1,
) -> int | None:
    """Incrementally append the non-blank lines of all unprocessed files.

    Returns the run number (`run_no` or the next available one), or None if there are no new files.
    Each run writes a data partition, then commits by writing a ledger partition. Data from
    uncommitted runs is dropped, so no file is loaded twice or partially.
    """
    table.create_or_verify(
        "object_key string, line_no bigint, line string, run_no int", _RUN_LAYOUT
    )
    ledger = get_ledger_table(table)
    if table.partitions() and not ledger.exists():
        raise TableMissingError(
            f"{table.name} has rows, but its ledger {ledger.name} is gone"
        )
    committed_runs = ledger.create(
        "object_key string, status string, run_no int", _RUN_LAYOUT
    ).partitions()
    table.drop_partitions(table.partitions() - committed_runs)
    run_no = max([run_no, *(int(run) + 1 for run in committed_runs)])

    listing = list_objects(objects, prefix, suffixes).select(
        "object_key", "last_modified"
    )
    with cached(listing.join(ledger.read(), "object_key", "left_anti")) as new_files:
        file_count, min_modified = new_files.agg(
            count("*"), F.min("last_modified")
        ).first()
        if not file_count:
            return None
        # This predicate is pushed down to the scan, which avoids rereading old file contents.
        recent = objects.filter(
            col("last_modified") >= timestamp_ntz_literal(min_modified)
        )
        new_keys = broadcast_if_small(new_files.select("object_key"))
        files = select_objects(recent, prefix, suffixes).join(
            new_keys, "object_key", "left_semi"
        )
        _load_run(files, table, run_no)
    logger.info("run %d handled %d files for %s", run_no, file_count, table.name)
    return run_no


def get_ingest_status(table: Table) -> DataFrame:
    """Return the run number, status and table row count of each processed file."""
    counts = table.read().groupBy("object_key").count()
    processed = get_ledger_table(table).read().join(counts, "object_key", "left")
    table_rows = coalesce("count", lit(0)).alias("table_rows")
    return processed.select("object_key", "run_no", "status", table_rows)


def _load_run(files: DataFrame, table: Table, run_no: int) -> None:
    run_col = lit(run_no).alias("run_no")
    status = when(col("unpack_error").isNull(), "loaded").otherwise("unreadable")
    lines, unreadable = decompress_lines(files, TILL_DIALECT.encoding)
    table.overwrite(
        lines.filter(~is_blank(col("line"))).select("*", run_col), in_place=True
    )
    processed = files.select("object_key").join(unreadable, "object_key", "left")
    get_ledger_table(table).overwrite(
        processed.select("*", status.alias("status"), run_col), in_place=True
    )
