"""Analyses of saved object-store notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    sort_array,
    when,
)

from loadwright.frames import with_columns_no_pushdown
from loadwright.functions.jsontext import parse_entries
from loadwright.operators.joins import join_lookup
from loadwright.operators.lineage import trace_to_roots
from loadwright.sources.notifications import UPLOAD_EVENT, parse_storage_events
from loadwright.workspace import cached

_OBJECT_KEY_COLUMNS = ["bucket_id", "object_id"]


def profile_fields(deliveries: DataFrame) -> DataFrame:
    """Count the messages that contain each field in the payload, the attributes or both.

    Messages are deduplicated, and those whose payload is not a JSON object are skipped. Key sets
    have low cardinality, so they are aggregated before being exploded.
    """
    payload_keys = map_keys(parse_entries(col("payload")))
    attribute_keys = sort_array(coalesce(map_keys("attrs"), array()))
    key_set_counts = (
        with_columns_no_pushdown(deliveries, {"payload_keys": payload_keys})
        .filter(col("payload_keys").isNotNull())
        .select("message_id", "payload_keys", attribute_keys.alias("attribute_keys"))
        .distinct()
        .groupBy("payload_keys", "attribute_keys")
        .count()
    )
    field_name = col("field_name")
    in_payload = array_contains("payload_keys", field_name)
    in_attrs = array_contains("attribute_keys", field_name)
    conditions = {
        "messages": lit(True),
        "in_payload": in_payload,
        "in_attrs": in_attrs,
        "overridden": in_payload & in_attrs,
    }
    counts = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(label)
        for label, condition in conditions.items()
    ]
    field_names = explode(array_union("payload_keys", "attribute_keys"))
    return (
        key_set_counts.withColumn("field_name", field_names)
        .groupBy("field_name")
        .agg(*counts)
    )


def build_version_lineage(deliveries: DataFrame) -> DataFrame:
    """Trace each uploaded version back through its overwrites to the earliest known version.

    An edge is valid only if the overwritten version is known and older, so a lost message starts a
    new chain. Returns each version with its `root_generation` and `depth`.
    """
    version_keys = [*_OBJECT_KEY_COLUMNS, "generation"]
    overwritten = col("overwrote_generation")
    uploads = (
        parse_storage_events(deliveries)
        .filter(col("event_type") == UPLOAD_EVENT)
        .select(
            *version_keys,
            when(overwritten < col("generation"), overwritten).alias("older"),
        )
        .dropna(subset=version_keys)
    )
    with cached(uploads.distinct()) as distinct_uploads:
        versions = (
            distinct_uploads.select(*version_keys)
            .distinct()
            .toDF(*_OBJECT_KEY_COLUMNS, "predecessor")
        )
        versions = versions.withColumn("older", col("predecessor"))
        edges = (
            join_lookup(distinct_uploads, versions, [*_OBJECT_KEY_COLUMNS, "older"])
            .groupBy(*version_keys)
            .agg(F.max("predecessor").alias("predecessor"))
        )
        lineage = trace_to_roots(
            edges, _OBJECT_KEY_COLUMNS, "generation", "predecessor"
        )
    return lineage.withColumnRenamed("root", "root_generation")
