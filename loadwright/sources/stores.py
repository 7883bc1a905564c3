"""The store dimension and the brand and time zone lookups derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadwright.functions.temporal import valid_timezone_or_null
from loadwright.functions.text import empty_to_null
from loadwright.sqltext import quote_table


def read_store_dimension(spark: SparkSession, dataset: str, table: str) -> DataFrame:
    """Read a catalog table of stores, aliasing columns for lookups without changing the data."""
    return spark.table(quote_table(f"{dataset}.{table}")).select(
        col("source_location_id").alias("locationId"),
        col("brand_short_name").alias("brand"),
        col("source_location_id").alias("store_number"),
        col("time_zone").alias("tz_short"),
        col("time_zone2").alias("tz"),
    )


def get_store_brands(stores: DataFrame) -> DataFrame:
    """Return one `store_brand` per `store_id`, taking the minimum if a store has several rows."""
    per_store = stores.groupBy(col("source_location_id").alias("store_id"))
    return per_store.agg(F.min("brand_short_name").alias("store_brand"))


def get_store_time_zones(stores: DataFrame) -> DataFrame:
    """Return the minimum non-empty `zone` per `store_id`, copied to `iana_zone` if it is valid."""
    per_store = stores.groupBy(col("source_location_id").alias("store_id"))
    zones = per_store.agg(F.min(empty_to_null(col("time_zone2"))).alias("zone"))
    return zones.withColumn("iana_zone", valid_timezone_or_null(col("zone")))
