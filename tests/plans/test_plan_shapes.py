"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from loadwright.plans import landing, logs, members, order_feed, orders, sales, tables
from tests.support import get_physical_plan

MAX_SHUFFLES = {
    orders.epoch_conversion: 0,
    logs.log_suppress: 0,
    landing.csv_glob_scan: 0,
    logs.job_run_summary: 1,
    order_feed.feed_reconciliation: 1,
    sales.pooled_estimate_summary: 1,
    sales.approx_distinct_customers: 2,
}


@pytest.mark.parametrize("query", MAX_SHUFFLES, ids=lambda query: query.__name__)
def test_plan_has_no_extra_shuffles_or_python_udfs(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= MAX_SHUFFLES[query]
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_log_records_are_assembled_from_one_scan(spark, data_dir):
    records_df = logs.log_record_assembly(spark, data_dir)
    records_df.collect()
    executed_plan = get_physical_plan(records_df).partition("== Initial Plan ==")[0]
    assert executed_plan.count("Scan parquet") == 1 and "Join" not in executed_plan


@pytest.mark.parametrize(
    "load",
    [
        order_feed.order_table_replace,
        order_feed.order_tax_load,
        tables.extract_conform_load,
    ],
)
def test_overwrite_load_does_not_cache_input(spark, data_dir, monkeypatch, load):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("it was cached")
    )
    load(spark, data_dir)


def test_file_manifest_pushes_down_filters_and_skips_file_contents(spark, data_dir):
    plan = get_physical_plan(landing.file_manifest(spark, data_dir))
    assert (
        "StringStartsWith(object_key,pos/)" in plan
        and "GreaterThan(last_modified" in plan
    )
    assert "file_bytes" not in plan


def test_document_query_prunes_unused_nested_fields(spark, data_dir):
    plan = get_physical_plan(members.doc_find_one(spark, data_dir))
    assert (
        "profile:struct<age:int>" in plan
        and "GreaterThanOrEqual(profile.age,40)" in plan
    )


def test_latest_version_deduplication_avoids_sort_and_prunes_wide_columns(
    spark, data_dir
):
    plan = get_physical_plan(sales.customer_value_classify(spark, data_dir))
    assert "partial_max_by" in plan and "Sort" not in plan and "order_note" not in plan
