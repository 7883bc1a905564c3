"""Normalize flat film records into the movie model's movies, cast members and actor links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loadwright.jobs.movie_model import append_to_model, read_loaded_and_rejected_rows
from loadwright.operators.joins import join_lookup
from loadwright.operators.ordering import assign_surrogate_keys
from loadwright.workspace import pin

CREDIT_COLUMNS = ("title", "lead_actor_actress")


def load_credits(records: DataFrame, dataset: str) -> None:
    """Insert new titles, lead actors and movie-actor links into a dataset's movie model.

    The load is idempotent: existing titles and names keep their surrogate keys, and new keys
    continue from the current maximum. Films without a lead actor get no link, and records without
    a title are skipped.
    """
    spark = records.sparkSession
    renamed = records.select(*CREDIT_COLUMNS).toDF("title", "cast_name")
    roles = pin(renamed.dropna(subset="title").distinct())

    def resolve_ids(
        links: DataFrame, table: str, name_col: str, id_col: str
    ) -> tuple[DataFrame, DataFrame]:
        existing_ids = read_loaded_and_rejected_rows(spark, dataset, table).select(
            id_col, name_col
        )
        new_ids = assign_surrogate_keys(roles, [name_col], id_col, existing_ids)
        ids = (
            existing_ids.groupBy(name_col)
            .agg(F.min(id_col).alias(id_col))
            .unionByName(new_ids)
        )
        return join_lookup(links, ids, [name_col], "inner", keys_from=roles), new_ids

    links, new_movies = resolve_ids(roles, "movies", "title", "mid")
    links, new_cast = resolve_ids(links, "cast_members", "cast_name", "cast_id")
    existing_links = read_loaded_and_rejected_rows(spark, dataset, "movie_actors")
    inserts = {
        "movies": new_movies.withColumn("price", lit(None).cast("decimal(2,0)")),
        "cast_members": new_cast,
        # Materialize the links first: appending the movies changes the tables they derive from.
        "movie_actors": pin(
            links.join(existing_links, existing_links.columns, "left_anti")
        ),
    }
    append_to_model(spark, inserts, dataset)
