"""Queries over the files in the landing zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadwright.functions.temporal import timestamp_ntz_literal
from loadwright.jobs import audits, costs, discovery, dish_sales, films, people, tills
from loadwright.operators.conform import ensure_columns
from loadwright.plans import landing_files, read_table, table_path
from loadwright.sources.folders import read_file_lines, read_file_records
from loadwright.sources.objects import list_objects
from loadwright.warehouse.tables import Table
from loadwright.workspace import Workspace

_COST_FILES_GLOB = "costs/**.csv"


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plain and gzipped till exports modified in the last three days of March."""
    objects_df = landing_files(spark, data_dir)
    now = dt.datetime(2024, 4, 1)
    return list_objects(
        objects_df, "pos/", (".csv", ".csv.gz"), within_hours=72, now=now
    )


def csv_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cost files using per-file headers. Corrections match both globs and are read twice."""
    records_df = read_file_records(
        spark, _landing_path(data_dir), ["costs/*/*.csv", "costs/*/*_fix.csv"]
    )
    return ensure_columns(
        records_df, ["object_key", *costs.COST_FIELDS, "note"], match=True
    )


def taxed_mean_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tax-inclusive cost per ID, regardless of each file's column order."""
    workspace = Workspace(spark, "costs")
    return costs.write_taxed_means(
        spark,
        _landing_path(data_dir),
        _COST_FILES_GLOB,
        workspace.path("means"),
        quarantine=workspace.path("rejected"),
    )


def cost_total_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean cost per ID before and after tax, parsing fields by position."""
    quarantine_path = Workspace(spark, "costs").path("rejected")
    return costs.compute_positional_cost_means(
        spark, _landing_path(data_dir), _COST_FILES_GLOB, quarantine=quarantine_path
    )


def csv_infer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the film files from all values, without sampling."""
    files_df = landing_files(spark, data_dir, "films/", ".csv")
    output_path = Workspace(spark, "films").path("typed")
    return discovery.save_with_inferred_types(files_df, output_path, films.FILM_DIALECT)


def film_clean_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank films released since 1990 by earnings in millions."""
    output_path = Workspace(spark, "films").path("ranking")
    return films.write_film_ranking(
        spark, _landing_path(data_dir), "films/**.csv", output_path
    )


def people_jsonl_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the people JSONL files to semicolon-delimited CSV and read the result back."""
    workspace = Workspace(spark, "people")
    lines_df = read_file_lines(spark, _landing_path(data_dir), "people/**.jsonl")
    people.append_people(lines_df, workspace.path("people"), workspace.path("rejected"))
    return people.read_people(spark, workspace.path("people"))


def csv_dialect_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all till exports as typed rows, regardless of compression format."""
    files_df = landing_files(spark, data_dir, "pos/", *tills.TILL_SUFFIXES)
    return tills.read_till_exports(
        files_df, Workspace(spark, "tills").path("unreadable")
    )


def pos_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pre-March till exports, then all exports twice. Each file is processed only once."""
    table = Table(spark, Workspace(spark, "tills").table("till_lines"))
    objects_df = landing_files(spark, data_dir)
    before_march_df = objects_df.filter(
        col("last_modified") < timestamp_ntz_literal(dt.datetime(2024, 3, 1))
    )
    for run_no, files_df in enumerate([before_march_df, objects_df, objects_df], 1):
        tills.ingest_new_files(files_df, table, "pos/", run_no=run_no)
    return tills.get_ingest_status(table)


def pos_dish_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily check counts, quantities and revenue by brand and dish from the till exports."""
    workspace = Workspace(spark, "dishes")
    stores_df = read_table(spark, data_dir, "stores")
    table = Table(spark, workspace.table("dish_sales"))
    dish_sales.load_dish_sales(
        _landing_path(data_dir), "pos/", stores_df, table, workspace.path("reports")
    )
    return table.read()


def fiscal_calendar_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fiscal weeks in the saved calendar service responses."""
    files_df = landing_files(spark, data_dir, "calendar/", ".json")
    return discovery.scan_calendar_replies(
        files_df, Workspace(spark, "calendar").path("report")
    )


def schema_spec_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of all stored schema definitions with their corresponding Spark types."""
    files_df = landing_files(spark, data_dir, "schemas/", ".json")
    return discovery.scan_field_lists(
        files_df, Workspace(spark, "schemas").path("report")
    )


def landing_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that readers fully or partially skip, with the reason for each."""
    return audits.audit_landed_files(landing_files(spark, data_dir))


def _landing_path(data_dir: str) -> str:
    return table_path(data_dir, "landing_files")
