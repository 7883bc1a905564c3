"""CLI entry points for the jobs, taking paths, table names and plain values as arguments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadwright.functions.delimited import CsvDialect
from loadwright.jobs import (
    alerts,
    audits,
    costs,
    dish_sales,
    exports,
    extracts,
    film_catalog,
    films,
    member_warehouse,
    movie_model,
    order_feed,
    people,
    sales,
    tills,
    transcoding,
    words,
)
from loadwright.operators.metrics import TAX_RATE
from loadwright.plans import all_queries, table_path
from loadwright.schema import read_field_list, write_field_list
from loadwright.sinks.files import FileMode
from loadwright.sources.files import FileFormat
from loadwright.sources.folders import read_file_lines, read_file_records
from loadwright.sources.jdbc import DatabaseProfile, read_query
from loadwright.sources.lines import read_job_logs, read_lines
from loadwright.sources.notifications import DELIVERY_COLUMNS
from loadwright.sources.objects import list_objects, read_objects
from loadwright.storage import exists
from loadwright.streaming import notifications, topics
from loadwright.streaming.alerts import LOG_COLUMNS, upsert_log_alerts
from loadwright.streaming.runner import StreamRun, read_folder_stream
from loadwright.streaming.sales import PUBLISHED_COLUMNS, build_order_records
from loadwright.streaming.tables import append_stream
from loadwright.warehouse import loads
from loadwright.warehouse.layout import TimePartitioning, Layout
from loadwright.warehouse.tables import Table


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a folder of tables, optionally saving the result as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name}; choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def list_files(
    spark: SparkSession,
    root: str,
    *,
    prefix: str = "",
    suffixes: list[str] | None = None,
    within_hours: float = 0,
) -> DataFrame:
    """List the non-empty files under a folder, optionally only recently modified ones."""
    objects_df = read_objects(spark, root, prefix)
    return list_objects(objects_df, prefix, suffixes or "", within_hours=within_hours)


def audit_landing(spark: SparkSession, root: str) -> DataFrame:
    """List the landing zone files that a reader fully or partially skips, with the reason."""
    return audits.audit_landed_files(read_objects(spark, root))


def word_count(
    spark: SparkSession, source: str, output: str, *, mode: FileMode = "error"
) -> None:
    """Count the words in text files."""
    words.write_word_counts(spark, source, output, mode)


def taxed_means(
    spark: SparkSession,
    root: str,
    output: str,
    patterns: list[str],
    *,
    rate: float = TAX_RATE,
    quarantine: str | None = None,
    mode: FileMode = "error",
    one_record_per_line: bool = False,
) -> DataFrame:
    """Write the mean cost including tax per ID, resolving columns by each file's header."""
    options = {"rate": rate, "quarantine": quarantine, "mode": mode}
    return costs.write_taxed_means(
        spark, root, patterns, output, multiline=not one_record_per_line, **options
    )


def cost_means(
    spark: SparkSession,
    root: str,
    patterns: list[str],
    *,
    rate: float = TAX_RATE,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Show the mean cost per ID before and after tax, resolving columns by position."""
    return costs.compute_positional_cost_means(
        spark, root, patterns, rate=rate, quarantine=quarantine, strict=strict
    )


def rank_films(
    spark: SparkSession,
    root: str,
    output: str,
    *,
    mode: FileMode = "error",
    one_record_per_line: bool = False,
) -> None:
    """Clean the film files under a folder and write the films in descending order of earnings."""
    films.write_film_ranking(
        spark, root, "**.csv", output, mode, multiline=not one_record_per_line
    )


def load_credits(spark: SparkSession, root: str, dataset: str) -> None:
    """Load new titles and lead actors from the film files under a folder into the movie model."""
    columns = film_catalog.CREDIT_COLUMNS
    records_df = read_file_records(spark, root, "**.csv", films.FILM_DIALECT, columns)
    film_catalog.load_credits(records_df, dataset)


def convert_people(
    spark: SparkSession, root: str, output: str, *, quarantine: str | None = None
) -> None:
    """Append person records from JSON Lines files to a folder of semicolon-delimited files."""
    people.append_people(read_file_lines(spark, root, "**.jsonl"), output, quarantine)


def mean_subtotal(spark: SparkSession, feed: str) -> DataFrame:
    """Show the mean subtotal across order files."""
    return order_feed.mean_subtotal(spark, feed)


def transcode(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    encodings: list[str] | None = None,
    report: str | None = None,
) -> None:
    """Transcode lines to UTF-8, decoding each file with the first encoding that is valid for it."""
    candidate_encodings = encodings or transcoding.DEFAULT_ENCODINGS
    transcoding.transcode_lines(
        read_lines(spark, feed), output, candidate_encodings, report
    )


def replace_orders(
    spark: SparkSession,
    feed: str,
    table: str,
    *,
    field_list: str | None = None,
    quarantine: str | None = None,
) -> None:
    """Overwrite a table with the valid records from order files."""
    schema = read_field_list(field_list) if field_list else order_feed.FEED_SCHEMA
    order_feed.replace_orders(
        feed, Table(spark, table), schema=schema, quarantine=quarantine
    )


def reload_orders(
    spark: SparkSession,
    feed: str,
    day: dt.date,
    table: str,
    *,
    load_no: int = 1,
    quarantine: str | None = None,
) -> None:
    """Overwrite a single date in the order table with records from order files."""
    order_feed.reload_date(feed, day, Table(spark, table), load_no, quarantine)


def tax_orders(
    spark: SparkSession,
    feed: str,
    table: str,
    output: str,
    *,
    rate: float = TAX_RATE,
    threshold: float = order_feed.BAND_THRESHOLD,
    quarantine: str | None = None,
    strict: bool = False,
    mode: FileMode = "error",
) -> None:
    """Load orders with tax applied, and write those above and below a threshold separately."""
    order_feed.load_taxed_orders(
        feed,
        Table(spark, table),
        output,
        rate=rate,
        threshold=threshold,
        quarantine=quarantine,
        strict=strict,
        mode=mode,
    )


def merge_orders(spark: SparkSession, extract: str, table: str) -> None:
    """Merge a Parquet extract into the current orders table."""
    sales.merge_extract(spark.read.parquet(extract), Table(spark, table))


def refresh_daily_sales(
    spark: SparkSession,
    orders: str,
    table: str,
    run_time: dt.datetime,
    run_no: int,
    *,
    offset: int = -1,
    rollback: int | None = None,
) -> None:
    """Reload a lookback window of the daily sales table, or all dates if no rollback is given."""
    versions_df = spark.read.parquet(orders)
    sales.refresh_daily_sales(
        versions_df, Table(spark, table), run_time, run_no, offset, rollback
    )


def ingest_tills(
    spark: SparkSession,
    root: str,
    table: str,
    *,
    prefix: str = "",
    suffixes: list[str] | None = None,
) -> None:
    """Incrementally append unprocessed point-of-sale exports to a raw table."""
    objects_df = read_objects(spark, root, prefix)
    file_suffixes = suffixes or tills.TILL_SUFFIXES
    tills.ingest_new_files(objects_df, Table(spark, table), prefix, file_suffixes)


def load_dish_sales(
    spark: SparkSession,
    root: str,
    stores: str,
    table: str,
    reports: str,
    *,
    pattern: str = "",
    encoding: str = tills.TILL_DIALECT.encoding,
) -> DataFrame:
    """Overwrite daily sales by brand and dish, and list the point-of-sale exports read."""
    brands_df = spark.read.parquet(stores)
    target = Table(spark, table)
    return dish_sales.load_dish_sales(
        root, pattern, brands_df, target, reports, encoding=encoding
    )


def flatten_documents(
    spark: SparkSession,
    documents: str,
    id_field: str,
    table: str,
    *,
    where: str = "true",
    exclude: list[str] | None = None,
) -> None:
    """Overwrite parent and child tables with flattened Parquet documents, minus excluded fields."""
    source_df = spark.read.parquet(documents)
    target = Table(spark, table)
    member_warehouse.load_flat_tables(
        source_df, id_field, target, where=expr(where), exclude=exclude or ()
    )


def load_extract(
    spark: SparkSession,
    profiles: str,
    profile: str,
    sql: str,
    field_list: str,
    staging: str,
    table: str,
    *,
    split_by: str | None = None,
    ranges: int = 8,
    by_month_of: str | None = None,
    cluster_by: str | None = None,
    drop_unlisted: bool = False,
) -> None:
    """Overwrite a table with the result of a JDBC query, conformed to a schema."""
    db_profile = DatabaseProfile.load(profiles, profile)
    extracts.conform_and_load(
        read_query(spark, db_profile, sql, split_by=split_by, ranges=ranges),
        read_field_list(field_list),
        Table(spark, table),
        staging,
        layout=Layout(
            TimePartitioning(by_month_of, "month") if by_month_of else None, cluster_by
        ),
        drop_unlisted=drop_unlisted,
    )


def load_files(
    spark: SparkSession,
    field_list: str,
    table: str,
    paths: list[str],
    *,
    file_format: FileFormat = "csv",
    mode: loads.LoadMode = "append",
    max_bad_rows: int = 0,
    multiline: bool = False,
    quarantine: str | None = None,
) -> None:
    """Load files into a table using a field list as the schema, unless too many rows are invalid."""
    loads.load_files(
        paths,
        read_field_list(field_list),
        Table(spark, table),
        file_format=file_format,
        mode=mode,
        max_bad_rows=max_bad_rows,
        multiline=multiline,
        quarantine=quarantine,
    )


def load_movie_model(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Rebuild the movie model in a dataset from the `<table>.parquet` files in a folder."""
    paths = {
        rules.name: table_path(data_dir, rules.name) for rules in movie_model.MODEL
    }
    inputs = {
        name: spark.read.parquet(path)
        for name, path in paths.items()
        if exists(spark, path)
    }
    return movie_model.load_model(spark, inputs, dataset)


def export_table(
    spark: SparkSession,
    table: str,
    folder: str,
    *,
    delimiter: str = ",",
    quote: str = '"',
    zip_to: str | None = None,
) -> None:
    """Export a table to a new folder as CSV files, and optionally zip each file."""
    source = Table(spark, table)
    dialect = CsvDialect(delimiter, quote)
    if zip_to is None:
        exports.export_table(source, folder, dialect)
    else:
        exports.export_zipped(source.read(), folder, zip_to, dialect)


def describe_table(
    spark: SparkSession, table: str, *, field_list: str | None = None
) -> DataFrame:
    """Show a table's columns, description and size, and optionally save its field list."""
    source = Table(spark, table)
    if field_list is not None:
        write_field_list(source.schema(), field_list)
    return source.describe()


def copy_table(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a table. The destination must not already exist."""
    Table(spark, source).copy_to(destination)


def snapshot_table(
    spark: SparkSession, table: str, *, as_of: dt.datetime | None = None
) -> None:
    """Snapshot a table under a timestamp-suffixed name, using the current UTC time by default."""
    Table(spark, table).snapshot(as_of or dt.datetime.now(dt.timezone.utc))


def send_digests(
    spark: SparkSession, logs: str, outbox: str, *, rules: str | None = None
) -> None:
    """Write an alert to an outbox folder for each run with warnings or errors."""
    alerts.send_digests(
        read_job_logs(spark, logs), alerts.read_rule_file(spark, rules), outbox
    )


def load_notifications(
    spark: SparkSession,
    subscription: str,
    table: str,
    checkpoint: str,
    *,
    mode: loads.LoadMode = "append",
    max_files: int | None = None,
    timeout: float | None = None,
) -> None:
    """Load pending storage notifications from a folder into the history table, then stop."""
    deliveries_df = read_folder_stream(
        spark, subscription, DELIVERY_COLUMNS, max_files=max_files
    )
    notifications.load_history(
        deliveries_df, table, StreamRun(checkpoint, timeout), mode
    )


def drain_subscription(
    spark: SparkSession,
    subscription: str,
    table: str,
    checkpoint: str,
    *,
    max_files: int | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Save all pending message deliveries from a folder in bounded micro-batches, then stop."""
    deliveries_df = read_folder_stream(
        spark, subscription, DELIVERY_COLUMNS, max_files=max_files
    )
    return notifications.drain_subscription(
        deliveries_df, table, StreamRun(checkpoint, timeout)
    )


def watch_objects(
    spark: SparkSession,
    subscription: str,
    table: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert the current version of each storage object from a folder of notifications."""
    deliveries_df = read_folder_stream(spark, subscription, DELIVERY_COLUMNS)
    return notifications.upsert_object_state(
        deliveries_df, table, StreamRun(checkpoint, every=every)
    )


def watch_logs(
    spark: SparkSession,
    logs: str,
    table: str,
    checkpoint: str,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert alerts into a table from a folder of packed log lines."""
    run = StreamRun(checkpoint, every=every)
    return upsert_log_alerts(read_folder_stream(spark, logs, LOG_COLUMNS), table, run)


def publish_orders(
    spark: SparkSession,
    orders: str,
    address: str,
    topic: str,
    checkpoint: str,
    *,
    partitions: int = 12,
    every: str | None = None,
) -> None:
    """Publish orders from a folder to a topic, keyed by store."""
    records_df = build_order_records(
        read_folder_stream(spark, orders, PUBLISHED_COLUMNS)
    )
    topics.publish(
        records_df, address, topic, StreamRun(checkpoint, every=every), partitions
    )


def consume_topics(
    spark: SparkSession,
    address: str,
    table: str,
    checkpoint: str,
    *,
    names: list[str] | None = None,
    pattern: str | None = None,
    batch_limit: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Subscribe to topics by name or pattern and append their records to a table."""
    records_df = topics.subscribe(
        spark, address, topics=names, pattern=pattern, batch_limit=batch_limit
    )
    run = StreamRun(checkpoint, every=every)
    return append_stream(topics.with_record_line(records_df), table, run).select("line")
