"""Queries over the movie shop's catalog, reviews and purchases."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from loadwright.frames import union_all
from loadwright.jobs.film_catalog import CREDIT_COLUMNS, load_credits
from loadwright.jobs.films import FILM_DIALECT
from loadwright.jobs.movie_model import (
    MODEL,
    validate_model,
    create_rating_view,
    load_model,
)
from loadwright.models.ratings import HIGHEST_RATING, LOWEST_RATING, fit_rating_model
from loadwright.operators.constraints import find_missing_parent_keys, find_violations
from loadwright.operators.grouping import cogroup
from loadwright.operators.joins import join_lookup
from loadwright.operators.ordering import add_row_numbers
from loadwright.operators.usercode import expand_rows
from loadwright.plans import register_table, read_table, table_path
from loadwright.sources.folders import read_file_records
from loadwright.workspace import Workspace, pin

_INPUT_TABLES = ("members", "movies", "reviews", "movie_guests")
_INPUT_CONSTRAINTS = [rules for rules in MODEL if rules.name in _INPUT_TABLES]

# Reviews whose ID is divisible by this value are held out of training for prediction.
_HOLDOUT_MODULUS = 5


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each unique, not-null, length and range constraint in the data model."""
    violations_dir = Workspace(spark, "movies").path("violations")
    return validate_model(spark, _read_input_tables(spark, data_dir), violations_dir)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary keys of the rows counted by `constraint_check` so they can be fixed."""
    tables = _read_input_tables(spark, data_dir)
    violations = (
        find_violations(tables[rules.name], rules).select(
            lit(rules.name).alias("table_name"),
            "column_name",
            "rule",
            *rules.primary_key,
        )
        for rules in _INPUT_CONSTRAINTS
    )
    return union_all(violations, ragged=True)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie and member IDs in reviews and purchases that have no parent row."""
    tables = _read_input_tables(spark, data_dir)
    return union_all(
        find_missing_parent_keys(tables, rules)
        for rules in _INPUT_CONSTRAINTS
        if rules.foreign_keys
    )


def movie_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables in dependency order and count loaded rows and rejected rows by reason."""
    return load_model(
        spark, _read_input_tables(spark, data_dir), Workspace(spark, "movies").dataset()
    )


def film_cast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load titles and lead actors from the film files and return the movie-actor pairs."""
    root = table_path(data_dir, "landing_files")
    dataset = Workspace(spark, "films").dataset()
    records = read_file_records(
        spark, root, "films/**.csv", FILM_DIALECT, CREDIT_COLUMNS
    )
    load_credits(records, dataset)
    movie_actors = spark.table(f"{dataset}.movie_actors")
    with_titles = join_lookup(movie_actors, spark.table(f"{dataset}.movies"), ["mid"])
    with_cast_names = join_lookup(
        with_titles,
        spark.table(f"{dataset}.cast_members"),
        ["cast_id"],
        keys_from=movie_actors,
    )
    return with_cast_names.select("mid", "title", "cast_id", "cast_name")


def movie_rating_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and revenue of each movie with both reviews and purchases."""
    dataset = Workspace(spark, "movies").dataset()
    for name in ("movies", "reviews", "movie_guests"):
        register_table(spark, data_dir, name, dataset)
    return create_rating_view(spark, dataset)


def movie_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup review ratings and purchase quantities by movie."""
    reviews, purchases = (
        read_table(spark, data_dir, name) for name in ("reviews", "movie_guests")
    )
    return cogroup(
        {"ratings": (reviews, "rating"), "quantities": (purchases, "quantity")}, ["mid"]
    )


def sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential surrogate keys to purchases in creation order, starting at 1."""
    order_by = [
        asc_nulls_last("create_ts"),
        desc_nulls_last("quantity"),
        asc_nulls_last("mid"),
        asc_nulls_last("member_id"),
    ]
    return add_row_numbers(
        read_table(spark, data_dir, "movie_guests"), order_by, "purchase_id"
    )


def user_function_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each purchase into one row per unit using a Python generator."""

    def generate_unit_numbers(quantity: int | None, first: int) -> Iterator[tuple[int]]:
        for offset in range(quantity or 0):
            yield (first + offset,)

    purchases = read_table(spark, data_dir, "movie_guests")
    units = expand_rows(
        purchases, generate_unit_numbers, ["quantity"], "unit_no int", first=0
    )
    return units.drop("quantity")


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on about 80% of reviews with valid ratings and predict ratings for all others."""
    reviews = read_table(spark, data_dir, "reviews").dropna(subset=["mid", "member_id"])
    reviews = pin(reviews.select("review_id", "mid", "member_id", "rating").distinct())
    has_valid_rating = (
        col("rating").between(LOWEST_RATING, HIGHEST_RATING).eqNullSafe(True)
    )
    is_training = has_valid_rating & (col("review_id") % _HOLDOUT_MODULUS != 0)
    return fit_rating_model(reviews.filter(is_training)).predict(
        reviews.filter(~is_training)
    )


def _read_input_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in _INPUT_TABLES}
