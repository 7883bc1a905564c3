"""Tests for the order feed jobs. All order lines, including corrupt ones, are synthetic."""

from datetime import date, datetime

import pytest

from loadwright.frames import create_small_dataframe
from loadwright.jobs import order_feed
from loadwright.warehouse.layout import TimePartitioning, Layout
from tests.support import assert_same_rows, get_input_files, collect_rows, write_files

LINES = [
    b"\xef\xbb\xbfbrand,customer_id,order_id,order_date,channel_id,subtotal",
    b"Caf\xe9 , 1, 10, 2024-01-13, 2,\xc2\xa030.00",
    b'"Big ""Q"", Inc",,11,2024-01-14,2,"10',
    b",1,12,2024-01-13 10:00:00,2,5 ",
    b"Plain,1,13,,2,",
    b"Long,1,14,2024-01-13,2,1.0,",
    b"",
]


@pytest.fixture
def feed(tmp_path):
    return write_files(tmp_path / "feed", {"orders.csv": b"\r\n".join(LINES) + b"\r\n"})


def test_every_input_line_is_loaded_or_quarantined(spark, feed, table, tmp_path):
    order_feed.replace_orders(feed, table, quarantine=str(tmp_path / "rejected"))
    assert_same_rows(
        table.read(),
        [
            ("Caf ", 1, 10, date(2024, 1, 13), 2, 30.0),
            ('Big "Q", Inc', None, 11, date(2024, 1, 14), 2, 10.0),
            ("Plain", 1, 13, None, 2, None),
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).filter(
        "file_name LIKE '%orders.csv'"
    )
    assert dict(collect_rows(rejected_df.select("line_no", "reject_reason"))) == {
        1: "invalid customer_id",
        4: "invalid order_date",
        6: "expected 6 fields, found 7",
        7: "expected 6 fields, found 1",
    }


def test_reload_date_creates_table_and_writes_only_target_partition(feed, table):
    order_feed.reload_date(feed, date(2024, 1, 14), table, load_no=1)
    initial_files = get_input_files(table.read())
    order_feed.reload_date(feed, date(2024, 1, 13), table, load_no=2)
    assert_same_rows(table.read().select("order_id", "load_no"), [(11, 1), (10, 2)])
    assert initial_files < get_input_files(table.read())


def test_reload_date_rejects_table_partitioned_by_month(feed, table):
    table.create(
        order_feed.FEED_SCHEMA, Layout(TimePartitioning("order_date", "month"))
    )
    order_feed.replace_orders(feed, table)
    with pytest.raises(ValueError, match="is partitioned by"):
        order_feed.reload_date(feed, date(2024, 1, 1), table, load_no=2)
    assert table.read().count() == 3


def test_mean_requires_only_valid_subtotals_and_is_empty_without_any(
    spark, feed, tmp_path
):
    assert collect_rows(order_feed.mean_subtotal(spark, feed)) == [(2, 4, 20.0)]
    header_only_feed = write_files(tmp_path / "empty", {"orders.csv": LINES[1]})
    assert collect_rows(order_feed.mean_subtotal(spark, header_only_feed)) == []


def test_each_taxed_order_is_written_to_one_band_partition(
    spark, feed, table, tmp_path
):
    output_dir = str(tmp_path / "bands")
    order_feed.load_taxed_orders(feed, table, output_dir, rate=2.0, threshold=10.0)
    assert_same_rows(
        table.read().select("brand", "order_date", "subtotal_after_tax", "band"),
        [
            ("Caf ", datetime(2024, 1, 13), 60.0, "over"),
            ("", datetime(2024, 1, 13, 10), 10.0, "below"),
        ],
    )
    for band, order_id in (("over", 10), ("below", 12)):
        assert collect_rows(
            spark.read.json(f"{output_dir}/band={band}").select("order_id")
        ) == [(order_id,)]
    order_feed.load_taxed_orders(
        feed, table, output_dir, threshold=99.0, mode="replace"
    )
    output_df = spark.read.json(output_dir).select("order_id", "band")
    assert_same_rows(output_df, [(10, "below"), (12, "below")])
    with pytest.raises(Exception, match="bad row"):
        order_feed.load_taxed_orders(feed, table, str(tmp_path / "again"), strict=True)
    assert table.read().count() == 2


def test_reconcile_assigns_first_matching_status(spark):
    feed_rows = [(1, 5.0), (1, 5.0), (1, 4.0), (2, 5.0), (3, 5.0), (4, 5.0)]
    lines_df = create_small_dataframe(
        spark, [(b"x,,%d,,,%.2f" % order,) for order in feed_rows], "raw_line binary"
    )
    db_rows = [
        (1, 1, 9.0),
        (1, 2, 5.004),
        (2, 1, 5.01),
        (3, 1, 5.0),
        (3, 2, None),
        (5, 1, None),
    ]
    orders_df = create_small_dataframe(
        spark, db_rows, "order_id bigint, updated_ts int, subtotal double"
    )
    assert_same_rows(
        order_feed.reconcile(lines_df, orders_df).select(
            "order_id", "feed_lines", "status"
        ),
        [
            (1, 3, "matches"),
            (2, 1, "differs"),
            (3, 1, "unpriced"),
            (4, 1, "feed_only"),
            (5, 0, "db_only"),
        ],
    )
