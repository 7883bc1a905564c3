"""Standard load pipeline: conform an extract to a schema, stage it as CSV and load it."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadwright.operators.conform import (
    validate_typed_columns,
    conform_to_schema,
    valid_rows_or_fail,
)
from loadwright.runlog import job_run
from loadwright.sinks.files import write_csv
from loadwright.sources.files import read_csv
from loadwright.warehouse.layout import UNPARTITIONED, Layout
from loadwright.warehouse.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """The loaded row count and the warnings and errors logged during the run."""

    loaded: int
    problems: list[str]


def conform_and_load(
    extract: DataFrame,
    schema: StructType,
    table: Table,
    staging_path: str,
    *,
    layout: Layout = UNPARTITIONED,
    drop_unlisted: bool = False,
    log_folder: str | None = None,
) -> ExtractReport:
    """Overwrite a table with a conformed extract. `layout` applies only if the table is new.

    The source is read only once. The CSV files staged in the new folder `staging_path` are retained
    as a readable audit trail. Any invalid row fails the load and leaves the table's existing rows
    unchanged.
    """
    with job_run("conform_and_load", log_folder) as run_log:
        source_columns = {name.lower() for name in extract.columns}
        if missing := [
            name for name in schema.names if name.lower() not in source_columns
        ]:
            logger.warning("the extract lacks %s; loading nulls", ", ".join(missing))
        conformed = conform_to_schema(
            extract, schema, match=drop_unlisted, whole_seconds=True
        )
        write_csv(conformed, staging_path)
        logger.info("staged the extract in %s", staging_path)

        staged_schema = StructType(
            [schema[f.name] if f.name in schema.names else f for f in conformed.schema]
        )
        validated = validate_typed_columns(
            read_csv(table.spark, staging_path, staged_schema), staged_schema
        )
        table.create(staged_schema, layout).replace(
            valid_rows_or_fail(validated), schema=staged_schema
        )
        row_count = table.read().count()
        logger.info("loaded %d rows into %s", row_count, table.name)
    return ExtractReport(row_count, run_log.problems)
