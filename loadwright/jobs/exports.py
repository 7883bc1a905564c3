"""Export tables as CSV files and zip archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.frames import column
from loadwright.functions.delimited import STANDARD_CSV, CsvDialect
from loadwright.sinks.archives import zip_files
from loadwright.sinks.files import FileMode, write_csv
from loadwright.sources.delimited import parse_records_by_header
from loadwright.sources.objects import read_objects
from loadwright.warehouse.tables import Table


def export_table(
    table: Table,
    folder: str,
    dialect: CsvDialect = STANDARD_CSV,
    mode: FileMode = "error",
    compression: str = "none",
) -> None:
    """Write a whole table as sharded CSV files with headers."""
    write_csv(table.read(), folder, dialect, mode, compression)


def export_zipped(
    df: DataFrame, staging_path: str, folder: str, dialect: CsvDialect = STANDARD_CSV
) -> int:
    """Write CSV files to a new `staging_path`, zip each into `folder` and return the file count."""
    write_csv(df, staging_path, dialect)
    return zip_files(df.sparkSession, staging_path, folder)


def read_zipped(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    dialect: CsvDialect = STANDARD_CSV,
) -> DataFrame:
    """Read a folder of zipped CSV files. A corrupt archive fails the job."""
    records = parse_records_by_header(
        read_objects(spark, folder), dialect, schema.names, "zip"
    )
    return records.select(
        *[column(field.name).cast(field.dataType) for field in schema]
    )
