"""The movie shop's relational model: table definitions, loaders and the rating view."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, to_json
from pyspark.sql.types import StructType

from loadwright.frames import create_small_dataframe, union_all
from loadwright.operators.constraints import (
    LOADED,
    VERDICT,
    TableConstraints,
    classify_rows,
    list_checks,
    find_violations,
)
from loadwright.sqltext import quote_table
from loadwright.warehouse.tables import Table, save_table
from loadwright.workspace import cached

# Maximum length of name and text columns, and the valid range of the two-digit price.
MAX_TEXT_LENGTH = 45
PRICE_RANGE = (-99, 99)

_MOVIE_MEMBER_FOREIGN_KEYS = {"mid": "movies", "member_id": "members"}
_MOVIE_CAST_FOREIGN_KEYS = {"mid": "movies", "cast_id": "cast_members"}

# Listed in dependency order: parent tables come before the tables that reference them.
MODEL = (
    TableConstraints(
        "members",
        "member_id bigint, member_name string",
        primary_key=("member_id",),
        max_lengths={"member_name": MAX_TEXT_LENGTH},
    ),
    TableConstraints(
        "movies",
        "mid bigint, title string, price decimal(2,0)",
        primary_key=("mid",),
        max_lengths={"title": MAX_TEXT_LENGTH},
        ranges={"price": PRICE_RANGE},
    ),
    TableConstraints(
        "cast_members",
        "cast_id bigint, cast_name string",
        primary_key=("cast_id",),
        max_lengths={"cast_name": MAX_TEXT_LENGTH},
    ),
    TableConstraints(
        "reviews",
        "review_id bigint, review string, rating int, mid bigint, member_id bigint",
        primary_key=("review_id",),
        foreign_keys=_MOVIE_MEMBER_FOREIGN_KEYS,
        max_lengths={"review": MAX_TEXT_LENGTH},
    ),
    TableConstraints(
        "movie_guests",
        "mid bigint, member_id bigint, create_ts timestamp_ntz, quantity int",
        primary_key=("mid", "member_id"),
        foreign_keys=_MOVIE_MEMBER_FOREIGN_KEYS,
    ),
    TableConstraints(
        "movie_actors",
        "mid bigint, cast_id bigint",
        primary_key=("mid", "cast_id"),
        foreign_keys=_MOVIE_CAST_FOREIGN_KEYS,
    ),
    TableConstraints(
        "movie_directors",
        "mid bigint, cast_id bigint",
        primary_key=("mid", "cast_id"),
        foreign_keys=_MOVIE_CAST_FOREIGN_KEYS,
    ),
)

RATING_VIEW = "movie_ratings"
_REJECTED_SUFFIX = "_rejected"

# Pre-aggregate reviews and purchases per movie to avoid a many-to-many join. `revenue_as_defined`
# reproduces that join's fan-out: the actual revenue multiplied by the number of reviews.
_RATINGS_QUERY = """
    SELECT m.mid, m.title, r.avg_rating,
           CAST(p.units * m.price AS decimal(38,0)) AS revenue,
           CAST(p.units * m.price * r.review_rows AS decimal(38,0)) AS revenue_as_defined
    FROM {movies} AS m
    JOIN (SELECT mid, avg(rating) AS avg_rating, count(*) AS review_rows
          FROM {reviews} GROUP BY mid) AS r USING (mid)
    JOIN (SELECT mid, sum(quantity) AS units FROM {movie_guests} GROUP BY mid) AS p USING (mid)
    ORDER BY mid, title
"""
_RATING_INPUTS = ("movies", "reviews", "movie_guests")


def create_rating_view(spark: SparkSession, dataset: str) -> DataFrame:
    """Create or replace the `<dataset>.movie_ratings` view and return it as a DataFrame."""
    view = quote_table(f"{dataset}.{RATING_VIEW}")
    tables = {name: quote_table(f"{dataset}.{name}") for name in _RATING_INPUTS}
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_RATINGS_QUERY.format(**tables)}")
    return spark.table(view)


def validate_model(
    spark: SparkSession, inputs: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write JSON-encoded violating rows to a new Parquet folder and count violations per check."""
    input_constraints = [
        constraints for constraints in MODEL if constraints.name in inputs
    ]
    violations = union_all(
        find_violations(
            inputs[constraints.name].select(_column_names(constraints)), constraints
        ).select(
            lit(constraints.name).alias("table_name"),
            "column_name",
            "rule",
            to_json(struct(*_column_names(constraints))).alias("violating_row"),
        )
        for constraints in input_constraints
    )
    violations.write.parquet(folder)
    saved_violations = spark.read.schema(violations.schema).parquet(folder)
    all_checks = create_small_dataframe(
        spark,
        [
            (constraints.name, *check)
            for constraints in input_constraints
            for check in list_checks(constraints)
        ],
        "table_name string, column_name string, rule string",
    )
    per_check = union_all([saved_violations, all_checks], ragged=True).groupBy(
        *all_checks.columns
    )
    return per_check.agg(count("violating_row").alias("violations"))


def load_model(
    spark: SparkSession, inputs: Mapping[str, DataFrame], dataset: str
) -> DataFrame:
    """Recreate the model's tables in a dataset and load the rows that satisfy all constraints.

    Rejected rows go to `<table>_rejected` with their verdict. A table without an input stays empty.
    Returns the row count `n` per `table_name` and `verdict`.
    """
    _validate_table_names(inputs)
    for constraints in MODEL:
        table = Table(spark, f"{dataset}.{constraints.name}")
        table.drop()
        table.sibling(_REJECTED_SUFFIX).drop()
    return append_to_model(spark, inputs, dataset)


def append_to_model(
    spark: SparkSession, inputs: Mapping[str, DataFrame], dataset: str
) -> DataFrame:
    """Like `load_model`, but append to existing tables. Inputs must not reuse existing keys."""
    _validate_table_names(inputs)
    loaded_dfs: dict[str, DataFrame] = {}
    verdict_dfs = []
    for constraints in MODEL:
        table = Table(spark, f"{dataset}.{constraints.name}").create(
            constraints.columns
        )
        if constraints.name in inputs:
            df = inputs[constraints.name].select(_column_names(constraints))
            with cached(classify_rows(df, constraints, loaded_dfs)) as classified:
                rejected_rows = classified.filter(col(VERDICT) != LOADED)
                rejected_table = save_table(
                    rejected_rows, table.sibling(_REJECTED_SUFFIX).name
                )
                table.append(classified.filter(col(VERDICT) == LOADED))
            table_name = lit(constraints.name).alias("table_name")
            verdict_dfs.append(
                table.read().select(table_name, lit(LOADED).alias(VERDICT))
            )
            verdict_dfs.append(rejected_table.read().select(table_name, VERDICT))
        loaded_dfs[constraints.name] = table.read()
    create_rating_view(spark, dataset)
    return (
        union_all(verdict_dfs).groupBy("table_name", VERDICT).agg(count("*").alias("n"))
    )


def read_loaded_and_rejected_rows(
    spark: SparkSession, dataset: str, table_name: str
) -> DataFrame:
    """Return the union of a model table's loaded and rejected rows."""
    (constraints,) = (
        constraints for constraints in MODEL if constraints.name == table_name
    )
    table = Table(spark, f"{dataset}.{table_name}").create(constraints.columns)
    sources = [table, *filter(Table.exists, [table.sibling(_REJECTED_SUFFIX)])]
    return union_all(
        source.read().select(_column_names(constraints)) for source in sources
    )


def _validate_table_names(inputs: Mapping[str, DataFrame]) -> None:
    if unknown := set(inputs) - {constraints.name for constraints in MODEL}:
        raise ValueError(f"the model has no tables named {sorted(unknown)}")


def _column_names(constraints: TableConstraints) -> list[str]:
    return StructType.fromDDL(constraints.columns).names
