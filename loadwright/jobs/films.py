"""Clean film records and rank them by earnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import DoubleType, IntegerType, StructType

from loadwright.functions.delimited import CsvDialect
from loadwright.functions.numbers import to_millions
from loadwright.operators.conform import ensure_columns, parse_as
from loadwright.operators.ordering import add_row_numbers
from loadwright.sinks.files import FileMode, write_csv
from loadwright.sources.folders import Patterns, read_file_records

FILM_DIALECT = CsvDialect(encoding="latin-1")
FILM_NUMERIC_SCHEMA = (
    StructType().add("year_release", IntegerType()).add("box_office", DoubleType())
)
MIN_RELEASE_YEAR = 1990

_DESCRIPTION_COLUMNS = ("country", "type_of_subject", "lead_actor_actress")


def clean_films(records: DataFrame, min_year: int = MIN_RELEASE_YEAR) -> DataFrame:
    """Return distinct films since `min_year` with a box office value, as `earnings` in millions.

    Deduplication uses all input columns, including those dropped afterwards, so a film with two
    subjects appears twice.
    """
    records = ensure_columns(
        records, ["title", "year_release", "box_office", *_DESCRIPTION_COLUMNS]
    )
    numeric_columns = {
        field.name: parse_as(col(field.name), field.dataType)
        for field in FILM_NUMERIC_SCHEMA
    }
    recent = records.withColumns(numeric_columns).filter(
        col("year_release") >= min_year
    )
    films = recent.dropna(subset="box_office").distinct()
    return films.select(
        "title",
        "year_release",
        to_millions(col("box_office")).alias("earnings"),
        *_DESCRIPTION_COLUMNS,
        col("lead_actor_actress").isNotNull().alias("lead_actor_actress_known"),
    )


def write_film_ranking(
    spark: SparkSession,
    root: str,
    patterns: Patterns,
    output: str,
    mode: FileMode = "error",
    *,
    multiline: bool = True,
) -> DataFrame:
    """Write cleaned films as CSV by descending earnings and return them with a zero-based `row_no`.

    Input files are concatenated in name order. With `multiline=False`, fields cannot span lines,
    but large files can be split across tasks.
    """
    records = read_file_records(
        spark, root, patterns, FILM_DIALECT, multiline=multiline
    )
    films = clean_films(records.drop("object_key"))
    ranked = add_row_numbers(films, [desc("earnings"), "title"], "row_no", start=0)
    write_csv(ranked.drop("row_no"), output, mode=mode)
    return ranked
