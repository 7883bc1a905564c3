"""Queries and updates on the movie shop's nested member documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, exists, lit

from loadwright.frames import union_all
from loadwright.functions.temporal import timestamp_ntz_literal
from loadwright.jobs.member_warehouse import PII_FIELDS, load_flat_tables
from loadwright.jobs.people import validate_people
from loadwright.operators.conform import good_rows
from loadwright.operators.documents import DESCENDING, find, find_one
from loadwright.plans import landing_files, read_table
from loadwright.sinks.files import write_json_lines
from loadwright.sinks.quarantine import append_report
from loadwright.sources.files import read_json_lines
from loadwright.sources.objects import read_object_lines
from loadwright.warehouse.documents import DocumentCollection
from loadwright.warehouse.tables import Table
from loadwright.workspace import Workspace


def doc_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold-tier newsletter subscribers, sorted by loyalty points descending."""
    return find(
        read_table(spark, data_dir, "members"),
        "member_id",
        where=(col("loyalty.tier") == "gold")
        & array_contains("interests", "newsletter"),
        project=["member_id", "member_name", "profile.city", "profile.contact.email"],
        sort={"loyalty.points": DESCENDING},
    )


def doc_find_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first member aged 40 or over with a phone last seen in 2024 or later."""
    cutoff_ts = timestamp_ntz_literal(dt.datetime(2024, 1, 1))
    has_active_phone = exists(
        "devices",
        lambda device: (device["kind"] == "phone") & (device["last_seen"] >= cutoff_ts),
    )
    return find_one(
        read_table(spark, data_dir, "members"),
        "member_id",
        where=(col("profile.age") >= 40) & has_active_phone,
        project=["member_id", "member_name", "profile.age", "loyalty.tier"],
    )


def doc_update_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote silver members with 2,000+ points to gold and reset their marketing preferences."""
    members = _create_member_collection(spark, data_dir)
    members.update_many(
        where=(col("loyalty.tier") == "silver") & (col("loyalty.points") >= 2000),
        set_fields={"loyalty.tier": "gold", "profile.contact.opt_in": False},
        unset_fields=["interests"],
    )
    return members.read().drop("devices")


def doc_update_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the first basic-tier member's points to 10 and unset their email address."""
    members = _create_member_collection(spark, data_dir)
    members.update_one(
        where=col("loyalty.tier") == "basic",
        set_fields={"loyalty.points": 10},
        unset_fields=["profile.contact.email"],
    )
    return members.read().drop("devices")


def doc_insert_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid people with new IDs from the landing files and quarantine rejected inserts."""
    members = _create_member_collection(spark, data_dir)
    lines = read_object_lines(landing_files(spark, data_dir, "people/", ".jsonl"))
    valid_people = good_rows(validate_people(lines))
    new_members = valid_people.withColumnsRenamed(
        {"id": "member_id", "name": "member_name"}
    )
    report = members.insert_many(
        new_members.select("member_id", "member_name", "age", "city")
    )
    append_report(report.rejected, Workspace(spark, "enrolment").path("rejected"))
    return members.read().select(
        "member_id", "member_name", "age", "city", "loyalty.tier"
    )


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the members as JSON Lines and read them back unchanged."""
    members = read_table(spark, data_dir, "members")
    export_dir = Workspace(spark, "members").path("export")
    write_json_lines(members, export_dir, mode="replace")
    return read_json_lines(spark, export_dir, members.schema)


def member_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten members into parent and child tables, excluding PII, and return the joined rows."""
    members = read_table(spark, data_dir, "members")
    parent_table = Table(spark, Workspace(spark, "warehouse").table("members"))
    child_tables = load_flat_tables(
        members, "member_id", parent_table, exclude=PII_FIELDS
    )
    elements = union_all(
        child.read()
        .select(lit(name), "*")
        .toDF("list_name", "member_id", "list_pos", "element")
        for name, child in child_tables.items()
    )
    return parent_table.read().join(elements, "member_id", "left")


def _create_member_collection(spark: SparkSession, data_dir: str) -> DocumentCollection:
    name = Workspace(spark, "members").table("members")
    return DocumentCollection.create(
        read_table(spark, data_dir, "members"), name, "member_id"
    )
