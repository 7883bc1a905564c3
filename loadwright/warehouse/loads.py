"""Bulk loads with a configurable bad-row threshold."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from loadwright.functions.delimited import STANDARD_CSV, CsvDialect
from loadwright.operators.conform import REJECT_REASON
from loadwright.sinks.quarantine import quarantine_rejected_rows
from loadwright.sources.files import FileFormat, Paths, read_checked
from loadwright.warehouse.tables import Table

logger = logging.getLogger(__name__)

LoadMode = Literal["append", "replace"]


@dataclass(frozen=True)
class LoadReport:
    """The number of rows loaded and rejected."""

    loaded: int
    rejected: int


class TooManyBadRowsError(RuntimeError):
    """Raised when a load exceeds its bad-row threshold. The table is left unchanged."""

    def __init__(self, table: str, rejected: int, max_bad_rows: int):
        super().__init__(
            f"{rejected} bad rows for {table}, but only {max_bad_rows} are allowed"
        )
        self.rejected = rejected


def load_checked(
    validated_df: DataFrame,
    schema: StructType,
    table: Table,
    *,
    mode: LoadMode = "append",
    max_bad_rows: int = 0,
    quarantine: str | None = None,
) -> LoadReport:
    """Load the valid rows into a table, creating it if it does not exist.

    `max_bad_rows` is checked before the table is modified. Bad rows go to `quarantine` either way,
    so a failed load can be investigated. The input is reread for the write rather than cached, so
    it must not change during the load; a bad row appearing in previously clean input fails the load.
    """
    if mode not in get_args(LoadMode):
        raise ValueError(f"the mode must be one of {get_args(LoadMode)}")
    total_count, rejected_count = validated_df.agg(
        count("*"), count(REJECT_REASON)
    ).first()
    valid_df = quarantine_rejected_rows(
        validated_df, quarantine, strict=not rejected_count
    )
    if rejected_count > max_bad_rows:
        raise TooManyBadRowsError(table.name, rejected_count, max_bad_rows)
    if mode == "replace":
        table.replace(valid_df, schema=schema)
    else:
        table.create(schema).append(valid_df)
    if rejected_count:
        logger.warning(
            "rejected %d of %d rows for %s", rejected_count, total_count, table.name
        )
    logger.info("loaded %d rows into %s", total_count - rejected_count, table.name)
    return LoadReport(total_count - rejected_count, rejected_count)


def load_files(
    paths: Paths,
    schema: StructType,
    table: Table,
    *,
    file_format: FileFormat = "csv",
    mode: LoadMode = "append",
    max_bad_rows: int = 0,
    quarantine: str | None = None,
    dialect: CsvDialect = STANDARD_CSV,
    multiline: bool = False,
    lenient: bool = False,
) -> LoadReport:
    """Load CSV, JSON Lines or Avro files using a schema. See `read_checked` and `load_checked`."""
    validated_df = read_checked(
        table.spark,
        paths,
        schema,
        file_format,
        dialect,
        multiline=multiline,
        lenient=lenient,
    )
    return load_checked(
        validated_df,
        schema,
        table,
        mode=mode,
        max_bad_rows=max_bad_rows,
        quarantine=quarantine,
    )
