"""Transform person records from JSON Lines into semicolon-delimited files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_add, try_multiply
from pyspark.sql.types import StructType

from loadwright.functions.delimited import CsvDialect
from loadwright.sinks.files import write_csv
from loadwright.sinks.quarantine import quarantine_rejected_rows
from loadwright.sources.files import read_csv
from loadwright.sources.json_objects import parse_json_lines
from loadwright.workspace import cached

PERSON_COLUMNS = "id bigint, name string, age bigint, city string"

_OUTPUT_COLUMNS = "double_id bigint, name string, age_plus_5 bigint"
_OUTPUT_DIALECT = CsvDialect(delimiter=";")


def validate_people(lines: DataFrame) -> DataFrame:
    """Parse JSON lines and validate them against the person schema."""
    return parse_json_lines(lines, StructType.fromDDL(PERSON_COLUMNS))


def append_people(lines: DataFrame, output: str, quarantine: str | None = None) -> None:
    """Append each person's doubled id, name and age plus five. Values that overflow become null."""
    with cached(validate_people(lines)) as validated:
        transformed = quarantine_rejected_rows(validated, quarantine).select(
            try_multiply("id", lit(2)).alias("double_id"),
            "name",
            try_add("age", lit(5)).alias("age_plus_5"),
        )
        write_csv(transformed, output, _OUTPUT_DIALECT, mode="append")


def read_people(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records that `append_people` has written to a folder."""
    return read_csv(spark, folder, StructType.fromDDL(_OUTPUT_COLUMNS), _OUTPUT_DIALECT)
