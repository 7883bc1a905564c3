"""Read CSV, JSON Lines and Avro files with an explicit schema."""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loadwright.functions.delimited import STANDARD_CSV, CsvDialect, split_records
from loadwright.operators.conform import (
    REJECT_REASON,
    validate_text_columns,
    validate_typed_columns,
)
from loadwright.sources.blocks import record_blocks
from loadwright.sources.delimited import split_fields
from loadwright.sources.lines import skip_headers
from loadwright.sources.objects import (
    as_list,
    make_object_splitter,
    read_paths,
    decompress_lines,
)

# The class name works whether or not the short name `avro` is registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

FileFormat = Literal["csv", "json", "avro"]
Paths = str | Sequence[str]

_CORRUPT_RECORD_COLUMN = "malformed_text"


def csv_options(dialect: CsvDialect) -> dict[str, str]:
    """Convert a dialect to Spark CSV options, overriding default backslash escapes and trimming."""
    return {
        "header": "true",
        "sep": dialect.delimiter,
        "quote": dialect.quote or "",
        "escape": dialect.quote or "",
        "encoding": _java_charset(dialect.encoding),
        "ignoreLeadingWhiteSpace": str(dialect.skip_spaces).lower(),
        "ignoreTrailingWhiteSpace": "false",
    }


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType,
    dialect: CsvDialect = STANDARD_CSV,
) -> DataFrame:
    """Read CSV files written by `write_csv`. A malformed record fails the job."""
    options = {**csv_options(dialect), "multiLine": "true", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(as_list(paths))


def read_json_lines(spark: SparkSession, paths: Paths, schema: StructType) -> DataFrame:
    """Read one JSON object per line. A malformed line fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(as_list(paths))


def read_json_documents(
    spark: SparkSession, paths: Paths, schema: StructType
) -> DataFrame:
    """Read one JSON document per file, returning a row per top-level object or array element."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", multiLine=True)
        .json(as_list(paths))
    )


def read_checked(
    spark: SparkSession,
    paths: Paths,
    schema: StructType,
    file_format: FileFormat = "csv",
    dialect: CsvDialect = STANDARD_CSV,
    *,
    multiline: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Read files and validate each row against `schema`, adding `file_name` and `REJECT_REASON`.

    CSV fields are matched by position after one header line; Avro and JSON fields by name. A CSV
    record needs one field per column, either empty or in the strict format for its type. Blank
    lines count as records. `multiline` allows line breaks inside quoted fields and skips blank
    lines, at the cost of reading each file in a single task. `lenient` uses Spark's CSV parser,
    which also accepts exponents, NaN, partial dates and time zone offsets; it suits files written
    by `write_csv`.
    """
    if file_format not in get_args(FileFormat):
        raise ValueError(f"the format must be one of {get_args(FileFormat)}")
    file_name = col("_metadata.file_path").alias("file_name")
    if file_format == "avro":
        return validate_typed_columns(
            _read_avro(spark, paths, schema).select("*", file_name), schema
        )
    if file_format == "csv" and not lenient:
        records = _read_csv_records(read_paths(spark, paths), dialect, multiline)
        renamed_df = records.toDF("file_name", _CORRUPT_RECORD_COLUMN)
        return validate_text_columns(
            split_fields(renamed_df, _CORRUPT_RECORD_COLUMN, schema.names, dialect),
            schema,
        )

    options = {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN, "timeZone": "UTC"}
    if file_format == "csv":
        options |= csv_options(dialect) | {"multiLine": str(multiline).lower()}
    read_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    records = spark.read.load(as_list(paths), file_format, read_schema, **options)
    reason = when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), "malformed record").alias(
        REJECT_REASON
    )
    return validate_typed_columns(records.select("*", file_name, reason), schema)


def _read_csv_records(
    files: DataFrame, dialect: CsvDialect, multiline: bool
) -> DataFrame:
    """Return the object key and raw text of each record, excluding headers."""
    if not multiline:
        lines, _ = decompress_lines(files, dialect.encoding, strict=True)
        return skip_headers(lines).drop("line_no")

    def explode_records(text_df: DataFrame) -> DataFrame:
        records = text_df.select(
            "object_key", posexplode(split_records(col("text"), dialect))
        )
        return records.filter(col("pos") > 0).drop("pos")

    split_objects = make_object_splitter(files, dialect.encoding, "infer")
    return split_objects(
        partial(record_blocks, dialect=dialect, compression="infer"), explode_records
    )


def _read_avro(spark: SparkSession, paths: Paths, schema: StructType) -> DataFrame:
    """Read the declared fields from every file; by default Spark infers them from a single file."""
    inferred_schema = spark.read.load(as_list(paths), AVRO_FORMAT).schema
    inferred_types = {field.name.lower(): field.dataType for field in inferred_schema}
    type_promotions = {IntegerType(): LongType(), FloatType(): DoubleType()}
    read_schema = StructType()
    for field in schema:
        data_type = inferred_types.get(field.name.lower(), field.dataType)
        read_schema.add(field.name, type_promotions.get(data_type, data_type))
    return spark.read.load(as_list(paths), AVRO_FORMAT, read_schema)


def _java_charset(encoding: str) -> str:
    name = codecs.lookup(encoding).name
    return {"iso8859-1": "iso-8859-1", "ascii": "us-ascii"}.get(name, name)
