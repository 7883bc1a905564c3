"""Query tests using small synthetic inputs and hand-calculated expected results."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadwright.plans import landing, members, movies, order_feed, orders, sales
from loadwright.plans.storage_events import notification_lost_values
from tests.support import assert_same_rows, collect_rows, make_zip

ORDER_COLUMNS = "order_id updated_ts store_id customer_id order_ts subtotal"
STORE_COLUMNS = "source_location_id brand_short_name time_zone time_zone2"
STORES = [
    (1, "B", "ET", "America/Toronto"),
    (1, "A", "CET", "Europe/Paris"),
    (2, " C", None, "Mars/Base"),
    (3, None, "", ""),
]
FEED = [
    b"brand,customer_id,order_id,order_date,channel_id,subtotal",
    b'"Caf\xe9, A", 7,1,2024-01-13,2,10',
    b"B,,2,2024-01-13,2,40.0",
    b"C,x,3,2024-01-13,2,25",
    b"D,7,4,2024-02-30,2,",
    b"",
    b"E,y,5,2024-01-13,2,1e3",
]


def jan(day, hour=12):
    return datetime(2024, 1, day, hour)


@pytest.fixture
def tables(data_dir, tmp_path):
    """Provide a helper that writes a table from a column subset and returns the data directory."""

    def write_table(table_name, columns, rows):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = pq.ParquetDataset(f"{data_dir}/{table_name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{table_name}.parquet"
        )
        return str(tmp_path)

    return write_table


def create_landing_files(tables, files):
    rows = [(key, len(data), data) for key, data in files.items()]
    return tables("landing_files", "object_key size_bytes file_bytes", rows)


@pytest.fixture
def feed(tables):
    lines = [("f", line_no, line) for line_no, line in enumerate(FEED, 1)]
    return tables("order_feed", "file_name line_no raw_line", lines)


def test_fiscal_sales_report(spark, tables):
    tables("stores", STORE_COLUMNS, STORES)
    weeks = [
        (5, "2024-01-01T00:00", "2024-01-07T23:59", 2024, 1),
        (9, "2024-01-06", "2024-01-14", 2024, 2),
        (1, "2024-01-01", None, 2024, 99),
    ]
    tables(
        "fiscal_weeks", "list_pos week_start week_end fiscal_year fiscal_week", weeks
    )
    versions = [
        # Still Jan 7 in Toronto. Two fiscal weeks overlap, so the first listed takes precedence.
        (1, jan(8), 1, None, jan(8, 3), 10.0),
        (2, jan(8), 1, None, jan(8, 6), 20.0),
        # A correction moves this order into the second week.
        (3, jan(3), 1, None, jan(3), 99.0),
        (3, jan(9), 1, None, jan(9), 40.0),
        (3, jan(9), 1, None, jan(9), 40.0),
        # An unknown time zone falls back to UTC.
        (4, jan(8), 2, None, jan(8, 3), 100.0),
        (5, jan(8), None, None, jan(20), -5.0),
        (6, jan(1), 1, None, jan(1), 7.0),
        (6, jan(2), 1, None, jan(1), math.nan),
        (7, jan(1), 1, None, None, 7.0),
    ]
    assert_same_rows(
        sales.fiscal_sales_report(
            spark, tables("store_orders", ORDER_COLUMNS, versions)
        ),
        [
            (1, 2024, 1, 1, 10.0, 11.3, 10.0),
            (1, 2024, 2, 2, 60.0, 67.8, 30.0),
            (2, 2024, 2, 1, 100.0, 113.0, 100.0),
            (None, None, None, 1, -5.0, -5.65, -5.0),
        ],
    )


def test_store_local_time_and_store_dimension(spark, tables):
    tables("stores", STORE_COLUMNS, STORES)
    rows = [
        (1, 1, jan(8, 3), "2024-01-08"),
        (2, 1, None, "2024-03-10 02:30:00 EST"),
        (3, 2, jan(8), "2024-01-08"),
        (4, 3, jan(8), "2024-02-30"),
    ]
    input_dir = tables("store_orders", "order_id store_id order_ts business_date", rows)
    assert_same_rows(
        orders.store_local_time(spark, input_dir).drop("updated_ts"),
        [
            (1, "America/Toronto", jan(7, 22), jan(8, 5)),
            (2, "America/Toronto", None, datetime(2024, 3, 10, 7, 30)),
            (3, "Mars/Base", None, None),
            (4, "UTC", jan(8), None),
        ],
    )
    expected = [
        (store_id, brand, store_id, tz_abbr, tz)
        for store_id, brand, tz_abbr, tz in STORES
    ]
    assert_same_rows(orders.store_dimension_scan(spark, input_dir), expected)


def test_daily_sales_and_customer_values(spark, tables):
    versions = [
        (1, jan(1), 1, 7, jan(9), 900.0),
        (1, jan(2), 1, 7, jan(1), 100.0),
        (2, jan(1), 1, 7, jan(1), -20.0),
        (3, jan(1), 1, 8, jan(3), math.inf),
        (4, jan(1), None, 9, jan(3), 10.0),
        (5, jan(1), 2, None, jan(5), 500.0),
    ]
    input_dir = tables("store_orders", ORDER_COLUMNS, versions)
    assert_same_rows(
        sales.store_daily_sales(spark, input_dir),
        [
            (1, date(2024, 1, 1), "2024-01-01", 2, 80.0),
            (1, date(2024, 1, 2), "2024-01-02", 0, 0.0),
            (1, date(2024, 1, 3), "2024-01-03", 1, 0.0),
            (2, date(2024, 1, 5), "2024-01-05", 1, 500.0),
        ],
    )
    customer_values_df = sales.customer_value_classify(spark, input_dir)
    assert_same_rows(customer_values_df, [(7, 2, 90.4, "High"), (9, 1, 11.3, "Low")])


def test_composite_transform(spark, tables):
    tables("store_orders", "order_id subtotal", [(1, 100.0), (1, math.nan)])
    input_dir = tables("movies", "mid title price", [(1, "T", 20), (2, None, None)])
    assert_same_rows(
        orders.composite_transform(spark, input_dir),
        [
            ("orders", 1, None, 100.0, 113.0),
            ("orders", 1, None, None, None),
            ("movies", 1, "T", 20.0, 21.0),
            ("movies", 2, None, None, None),
        ],
    )


def test_subtotal_equal_to_mean_is_classified_low(spark, feed):
    assert_same_rows(
        order_feed.order_ltv_classify(spark, feed).drop(
            "file_name", "order_date", "channel_id"
        ),
        [
            (2, "Caf, A", "7", "1", 10.0, "Low"),
            (3, "B", None, "2", 40.0, "High"),
            (4, "C", "x", "3", 25.0, "Low"),
        ],
    )


def test_bulk_loads_and_reject_reasons(spark, feed):
    assert collect_rows(order_feed.bulk_load_csv(spark, feed)) == [
        (1, True, 4, 2, 2, 50.0),
        (2, True, 4, 2, 4, 100.0),
        (3, False, 4, 0, 4, 100.0),
        (4, True, 4, 2, 2, 50.0),
    ]
    assert_same_rows(
        order_feed.order_feed_rejects(spark, feed),
        [
            ("f", "invalid customer_id", 2, 4),
            ("f", "invalid order_date", 1, 5),
            ("f", "expected 6 fields, found 1", 1, 6),
        ],
    )


def test_notification_lost_values(spark, tables):
    messages = [
        (b'{"size": "big", "owner": "x", "updated": "soon", "generation": null}', None),
        (b'{"size": "big", "owner": "y"}', {"size": "7"}),
        (b'{"owner": "cut', {"eventTime": "never"}),
    ]
    assert_same_rows(
        notification_lost_values(
            spark, tables("bucket_messages", "payload attrs", messages)
        ),
        [
            ("size", "not a bigint", 1),
            ("owner", "no such column", 2),
            ("updated", "not a timestamp", 1),
        ],
    )


def test_film_cast_load(spark, tables):
    films = b"title,lead_actor_actress\nB,Y\nB,Y\nA,Y\nB,X\nAA,\n,Z\n"
    assert_same_rows(
        movies.film_cast_load(
            spark, create_landing_files(tables, {"films/a.csv": films})
        ),
        [(1, "A", 2, "Y"), (3, "B", 1, "X"), (3, "B", 2, "Y")],
    )


def test_pos_dish_sales_report(spark, tables):
    tables("stores", STORE_COLUMNS, [*STORES, (4, "A", None, None)])
    max_bigint = 2**63 - 1
    files = {
        "pos/1/20240105/a.csv": b"1,5,soup,1,2.5\n1,5,soup,1,2.5\n\n1,6,,1,1\n1,6,soup,1,1,x\n",
        "pos/4/20240105/b.csv.zip": make_zip(
            {"b": b"4,5,soup,%d,1\r\n9,1,' soup',1,1\r\n" % max_bigint}
        ),
        "pos/1/20240105/cut.csv.zip": make_zip({"c": b"1,9,soup,1,1\n"})[:-3],
        "pos/20240105/20240230/c.csv": b"1,5,'l''\xe9t\xe9',2,3\n",
        "pos/1/20240105/a.csv.tmp": b"1,7,soup,1,1\n",
    }
    assert_same_rows(
        landing.pos_dish_sales_report(spark, create_landing_files(tables, files)),
        [
            (date(2024, 1, 5), "A", "soup", 2, max_bigint + 2, 6.0),
            (date(2024, 1, 5), None, " soup", 1, 1, 1.0),
            (None, "A", "l'été", 1, 2, 3.0),
        ],
    )


def test_member_warehouse_load(spark, tables):
    profile = {
        "age": 30,
        "city": "",
        "contact": {"email": "a@example.test", "opt_in": True},
    }
    rows = [
        (
            1,
            "Kim",
            profile,
            ["x", None, "x"],
            [None, {"kind": " TV", "last_seen": jan(1)}],
        ),
        (2, "Lee", None, [], None),
    ]
    input_dir = tables(
        "members", "member_id member_name profile interests devices", rows
    )
    elements = [("interests", 0, "x"), ("interests", 1, None), ("interests", 2, "x")]
    elements += [("devices", 0, None), ("devices", 1, " TV")]
    expected = [(1, 30, "", True, None, None, *element) for element in elements]
    assert_same_rows(
        members.member_warehouse_load(spark, input_dir), [*expected, (2, *[None] * 8)]
    )
