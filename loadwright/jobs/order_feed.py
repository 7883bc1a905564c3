"""Jobs that process order files from partner channels.

The files use mixed encodings, so non-ASCII bytes are dropped. Each line is one record. Every job
accepts either a path to the files or a DataFrame of lines from `read_lines`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, max_by, trim, when
from pyspark.sql.types import StructField, StructType, TimestampType

from loadwright.functions.delimited import CsvDialect
from loadwright.functions.numbers import finite_or_null
from loadwright.functions.text import empty_to_null
from loadwright.jobs import load_bundled_schema
from loadwright.operators.conform import REJECT_REASON, validate_text_columns, good_rows
from loadwright.operators.filters import threshold_band
from loadwright.operators.metrics import TAX_RATE, add_tax, classify_by_mean
from loadwright.sinks.files import FileMode, write_json_lines
from loadwright.sinks.quarantine import quarantine_rejected_rows
from loadwright.sources.delimited import split_fields
from loadwright.sources.lines import read_lines, skip_headers
from loadwright.warehouse.layout import TimePartitioning, Layout
from loadwright.warehouse.loads import LoadMode, LoadReport, load_checked
from loadwright.warehouse.tables import Table
from loadwright.workspace import cached

FEED_SCHEMA = load_bundled_schema("feed_orders")
FEED_DIALECT = CsvDialect(encoding="ascii", skip_spaces=True)

BAND_THRESHOLD = 20.0
# Amounts that differ by at most half a cent are considered equal.
PRICE_TOLERANCE = 0.005

Feed = str | DataFrame

_UNQUOTED_DIALECT = CsvDialect(quote=None, encoding="ascii")
_ORDER_DATE_LAYOUT = Layout(TimePartitioning("order_date", "day"))


def validate_orders(lines: DataFrame, schema: StructType = FEED_SCHEMA) -> DataFrame:
    """Parse and validate order lines, expecting one valid or empty field per schema column."""
    fields = split_fields(lines, "raw_line", schema.names, FEED_DIALECT)
    return _clear_valid_raw_lines(validate_text_columns(fields, schema))


def replace_orders(
    feed: Feed,
    table: Table,
    *,
    schema: StructType = FEED_SCHEMA,
    quarantine: str | None = None,
) -> None:
    """Overwrite a table with the valid orders, quarantining headers and other invalid lines."""
    validated = validate_orders(_read_feed_lines(table.spark, feed), schema)
    table.replace(quarantine_rejected_rows(validated, quarantine), schema=schema)


def bulk_load(
    feed: Feed,
    table: Table,
    *,
    schema: StructType = FEED_SCHEMA,
    mode: LoadMode = "append",
    max_bad_rows: int = 0,
    quarantine: str | None = None,
) -> LoadReport:
    """Append or overwrite orders, skipping headers, unless invalid rows exceed `max_bad_rows`."""
    validated = validate_orders(
        skip_headers(_read_feed_lines(table.spark, feed)), schema
    )
    return load_checked(
        validated,
        schema,
        table,
        mode=mode,
        max_bad_rows=max_bad_rows,
        quarantine=quarantine,
    )


def load_all_dates(
    feed: Feed, table: Table, load_no: int, quarantine: str | None = None
) -> None:
    """Fill a table that is partitioned by order date, marking the rows with `load_no`."""
    orders = _with_load_no(
        quarantine_rejected_rows(
            validate_orders(_read_feed_lines(table.spark, feed)), quarantine
        ),
        load_no,
    )
    table.create(orders.schema, _ORDER_DATE_LAYOUT).replace(orders)


def reload_date(
    feed: Feed,
    order_date: dt.date,
    table: Table,
    load_no: int,
    quarantine: str | None = None,
) -> None:
    """Overwrite only the `order_date` partition, emptying it if the date has no orders."""
    is_target_or_rejected = (col("order_date") == order_date) | col(
        REJECT_REASON
    ).isNotNull()
    with cached(
        validate_orders(_read_feed_lines(table.spark, feed)).filter(
            is_target_or_rejected
        )
    ) as validated:
        orders = _with_load_no(quarantine_rejected_rows(validated, quarantine), load_no)
        table.create_or_verify(orders.schema, _ORDER_DATE_LAYOUT)
        table.replace_partitions(orders, [order_date.isoformat()])


def mean_subtotal(spark: SparkSession, feed: Feed) -> DataFrame:
    """Return the valid count `n`, `rejected` count and `mean_subtotal`, or no rows if `n` is 0."""
    is_valid = col(REJECT_REASON).isNull()
    totals = _validate_required_fields(
        skip_headers(_read_feed_lines(spark, feed)), "subtotal"
    ).agg(
        count_if(is_valid).alias("n"),
        count(REJECT_REASON).alias("rejected"),
        avg(when(is_valid, col("subtotal"))).alias("mean_subtotal"),
    )
    return totals.filter(col("n") > 0)


def classify_orders(spark: SparkSession, feed: Feed) -> DataFrame:
    """Label valid subtotals High or Low against the mean. Other fields stay unvalidated strings."""
    valid_rows = good_rows(
        _validate_required_fields(
            skip_headers(_read_feed_lines(spark, feed)), "subtotal"
        )
    )
    return classify_by_mean(
        valid_rows.select("file_name", "line_no", *FEED_SCHEMA.names), "subtotal"
    )


def load_taxed_orders(
    feed: Feed,
    table: Table,
    output: str,
    *,
    rate: float = TAX_RATE,
    threshold: float = BAND_THRESHOLD,
    quarantine: str | None = None,
    strict: bool = False,
    mode: FileMode = "error",
) -> None:
    """Overwrite the taxed order table and export it to `band=over` and `band=below` in `output`.

    Both partitions are written in one pass and replaced together; an empty band gets no folder.
    Quoting is not supported: lines are split on every comma, and only the brand may be empty. The
    order date may include a time, interpreted as UTC.
    """
    required_schema = StructType(
        [
            StructField(
                f.name, TimestampType() if f.name == "order_date" else f.dataType, False
            )
            for f in FEED_SCHEMA
            if f.name != "brand"
        ]
    )
    lines = skip_headers(_read_feed_lines(table.spark, feed))
    fields = split_fields(lines, "raw_line", FEED_SCHEMA.names, _UNQUOTED_DIALECT)
    trimmed = fields.withColumns(
        {name: empty_to_null(trim(name)) for name in required_schema.names}
    )
    validated = _clear_valid_raw_lines(
        validate_text_columns(trimmed.fillna({"brand": ""}), required_schema)
    )
    orders = quarantine_rejected_rows(validated, quarantine, strict=strict).select(
        *FEED_SCHEMA.names
    )
    with_tax = add_tax(orders, "subtotal", "subtotal_after_tax", rate)
    with_band = with_tax.withColumn(
        "band", threshold_band(col("subtotal_after_tax"), threshold)
    )
    table.replace(with_band, schema=with_band.schema)
    write_json_lines(table.read(), output, mode, split_by="band")


def reconcile(feed: Feed, db_orders: DataFrame) -> DataFrame:
    """Reconcile subtotals between the feed and the order database for each order id.

    Uses a union and a single aggregation instead of a join, so there is only one shuffle and
    heavily duplicated orders are partially aggregated before it.
    """
    feed_orders = good_rows(
        _validate_required_fields(
            _read_feed_lines(db_orders.sparkSession, feed), "order_id", "subtotal"
        )
    )
    combined = feed_orders.select(
        "order_id", col("subtotal").alias("sent")
    ).unionByName(
        db_orders.select(
            "order_id", "updated_ts", finite_or_null(col("subtotal")).alias("stored")
        ),
        allowMissingColumns=True,
    )
    per_order = combined.groupBy("order_id").agg(
        count("sent").alias("feed_lines"),
        F.max("sent").alias("feed_subtotal"),
        max_by("stored", "updated_ts").alias("db_subtotal"),
        count("updated_ts").alias("db_rows"),
    )
    status = (
        when(col("db_rows") == 0, "feed_only")
        .when(col("feed_lines") == 0, "db_only")
        .when(col("db_subtotal").isNull(), "unpriced")
        .when(
            F.abs(col("feed_subtotal") - col("db_subtotal")) > PRICE_TOLERANCE,
            "differs",
        )
        .otherwise("matches")
    )
    return per_order.withColumn("status", status).drop("db_rows")


def _read_feed_lines(spark: SparkSession, feed: Feed) -> DataFrame:
    return read_lines(spark, feed) if isinstance(feed, str) else feed


def _validate_required_fields(lines: DataFrame, *names: str) -> DataFrame:
    """Check only the field count and that the named fields are present and valid."""
    required_schema = StructType(
        [StructField(name, FEED_SCHEMA[name].dataType, False) for name in names]
    )
    return validate_text_columns(
        split_fields(lines, "raw_line", FEED_SCHEMA.names, FEED_DIALECT),
        required_schema,
    )


def _clear_valid_raw_lines(validated: DataFrame) -> DataFrame:
    """Keep `raw_line` for rejected rows only, which halves the data held during a load."""
    is_rejected = col(REJECT_REASON).isNotNull()
    return validated.withColumn("raw_line", when(is_rejected, col("raw_line")))


def _with_load_no(orders: DataFrame, load_no: int) -> DataFrame:
    return orders.select(*FEED_SCHEMA.names, lit(load_no).alias("load_no"))
