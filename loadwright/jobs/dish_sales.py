"""Aggregate daily sales by brand and dish from till exports in an object store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_extract, regexp_replace
from pyspark.sql.types import StructField, StructType

from loadwright.functions.temporal import parse_date
from loadwright.functions.text import is_blank
from loadwright.jobs.tills import TILL_COLUMNS, TILL_DIALECT, TILL_SUFFIXES
from loadwright.operators.conform import validate_text_columns
from loadwright.operators.joins import broadcast_if_small
from loadwright.sinks.quarantine import append_report, quarantine_rejected_rows
from loadwright.sources.delimited import split_fields
from loadwright.sources.objects import read_matching, select_objects, decompress_lines
from loadwright.sources.stores import get_store_brands
from loadwright.warehouse.tables import Table


def validate_till_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate non-blank till lines. Each must have exactly five fields, all valid."""
    schema = StructType.fromDDL(TILL_COLUMNS)
    required_schema = StructType(
        [StructField(field.name, field.dataType, False) for field in schema]
    )
    non_blank = lines.filter(~is_blank(col("line")))
    return validate_text_columns(
        split_fields(non_blank, "line", required_schema.names, TILL_DIALECT),
        required_schema,
    )


def dish_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate valid till lines by `business_date`, `brand` and `dish`, counting distinct checks.

    A check belongs to a single store, so lines are pre-aggregated per store before the brand join.
    """
    store_totals = sales.groupBy(
        _parse_folder_date().alias("business_date"), "store_id", "dish"
    ).agg(
        count_distinct("check_no").alias("checks"),
        F.sum(col("quantity").cast("decimal(28,0)")).alias("quantity_sum"),
        F.sum("amount").alias("amount_sum"),
    )
    with_brand = store_totals.join(
        broadcast_if_small(get_store_brands(stores)), "store_id", "left"
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in ("checks", "quantity_sum", "amount_sum")
    ]
    brand = col("store_brand").alias("brand")
    return with_brand.groupBy("business_date", brand, "dish").agg(*agg_exprs)


def load_dish_sales(
    root: str,
    pattern: str,
    stores: DataFrame,
    table: Table,
    reports_path: str,
    *,
    encoding: str = TILL_DIALECT.encoding,
) -> DataFrame:
    """Overwrite the report table from till exports and return the input file listing.

    `root` is a folder or packed table. A `pattern` without wildcards is treated as a prefix. The
    listing, files that fail to decompress and rejected lines are written to `listing`, `unreadable`
    and `unused` under `reports_path`.
    """
    pattern += "" if {"*", "?"} & set(pattern) else "**"
    files = select_objects(
        read_matching(table.spark, root, pattern), suffixes=TILL_SUFFIXES
    )
    listing = files.drop("file_bytes", "location")
    append_report(listing, f"{reports_path}/listing")
    lines, unreadable = decompress_lines(files, encoding)
    append_report(unreadable, f"{reports_path}/unreadable")
    report = dish_sales(
        quarantine_rejected_rows(validate_till_lines(lines), f"{reports_path}/unused"),
        stores,
    )
    table.replace(report, schema=report.schema)
    return listing


def _parse_folder_date() -> Column:
    """Parse the name of a file's parent folder as a yyyyMMdd date."""
    folder = regexp_extract("object_key", r"(?:\A|/)([0-9]{8})/[^/]*\z", 1)
    return parse_date(regexp_replace(folder, "(....)(..)(..)", "$1-$2-$3"))
