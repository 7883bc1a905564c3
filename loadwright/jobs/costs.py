"""Compute mean costs per id from cost files, mapping columns by header or by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from loadwright.functions.delimited import CsvDialect
from loadwright.operators.conform import (
    REJECT_REASON,
    validate_text_columns,
    ensure_columns,
    nan_to_null,
)
from loadwright.operators.metrics import TAX_RATE, add_tax, compute_mean_costs
from loadwright.operators.usercode import typed_transform
from loadwright.schema import from_field_list
from loadwright.sinks.files import FileMode, write_text
from loadwright.sinks.quarantine import quarantine_rejected_rows
from loadwright.sources.delimited import split_fields
from loadwright.sources.folders import Patterns, read_file_lines, read_file_records
from loadwright.sources.lines import skip_headers
from loadwright.workspace import cached, pin

COST_FIELDS = ("id", "name", "cost")

_VALID_COST_SCHEMA = from_field_list(
    [
        {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
        {"name": "cost", "type": "FLOAT", "mode": "REQUIRED"},
    ]
)


def validate_costs(records: DataFrame) -> DataFrame:
    """Parse and validate `id` and `cost`, keeping their raw text for rejected rows only."""
    raw_columns = {f"{name}_text": col(name) for name in _VALID_COST_SCHEMA.names}
    validated = validate_text_columns(
        records.withColumns(raw_columns), _VALID_COST_SCHEMA
    )
    is_rejected = col(REJECT_REASON).isNotNull()
    return validated.withColumns(
        {name: when(is_rejected, col(name)) for name in raw_columns}
    )


def write_taxed_means(
    spark: SparkSession,
    root: str,
    patterns: Patterns,
    output: str,
    *,
    rate: float = TAX_RATE,
    quarantine: str | None = None,
    mode: FileMode = "error",
    multiline: bool = True,
) -> DataFrame:
    """Parse each file using its own header and write one `id: mean taxed cost` line per id.

    Returns `id`, `n` and `taxed_mean`. Invalid records go to `quarantine` with their object key.
    With `multiline=False`, fields cannot span lines, but large files can be split across tasks.
    """
    columns = _VALID_COST_SCHEMA.names
    records = read_file_records(
        spark, root, patterns, names=columns, multiline=multiline
    )
    with cached(validate_costs(records)) as validated:
        means = compute_mean_costs(
            quarantine_rejected_rows(validated, quarantine), ["id"], rate=rate
        )
        means = pin(means.select("id", "n", col("total_mean").alias("taxed_mean")))
    write_text(means, concat_ws(": ", "id", "taxed_mean"), output, mode)
    return means


def compute_positional_cost_means(
    spark: SparkSession,
    root: str,
    patterns: Patterns,
    *,
    rate: float = TAX_RATE,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Compute mean costs per id, skipping headers and splitting each line on every comma."""
    lines = skip_headers(read_file_lines(spark, root, patterns))
    fields = split_fields(lines, "line", COST_FIELDS, CsvDialect(quote=None))
    valid_rows = quarantine_rejected_rows(
        validate_text_columns(fields, _VALID_COST_SCHEMA), quarantine, strict=strict
    )
    return compute_mean_costs(valid_rows, ["id"], rate=rate)


@typed_transform(
    takes="id bigint, cost double",
    gives="id bigint, name string, cost double, total double",
)
def priced_items(items: DataFrame, rate: float = TAX_RATE) -> DataFrame:
    """Conform cost records to `id`, `name` and `cost`, and add the tax-inclusive `total`."""
    return (
        items.transform(ensure_columns, COST_FIELDS, match=True)
        .transform(nan_to_null)
        .transform(add_tax, "cost", rate=rate)
    )
