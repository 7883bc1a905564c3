import math
import sys
from datetime import datetime

from loadwright.frames import create_small_dataframe
from loadwright.streaming.alerts import upsert_log_alerts
from loadwright.streaming.sales import upsert_store_sales
from loadwright.warehouse.tables import Table
from tests.support import assert_same_rows, failing_on_call, collect_rows

ORDER_COLUMNS = (
    "order_id bigint, updated_ts timestamp_ntz, store_id bigint, subtotal double"
)


def version(order_id, day, store_id, subtotal):
    return order_id, datetime(2024, 1, day), store_id, subtotal


def test_order_update_retracts_previous_version_from_totals(
    spark, inbox, table, run, monkeypatch
):
    monkeypatch.setattr("loadwright.streaming.tables.BATCHES_PER_FOLD", 2)
    brands = [(1, "B"), (1, "A"), (1, None)]
    stores = create_small_dataframe(
        spark, brands, "source_location_id bigint, brand_short_name string"
    )
    stream = inbox.arrive(
        ORDER_COLUMNS,
        [
            version(1, 2, 1, 1e300),
            version(2, 2, 1, 0.1),
            version(3, 2, 2, 5.0),
            version(4, 2, 1, 9.0),
        ],
        [
            version(1, 3, 1, 0.3),
            version(2, 1, 1, 99.0),
            version(3, 3, 3, 5.0),
            version(2, 2, 1, 0.1),
        ],
        [version(4, 3, 1, math.nan), version(5, 1, None, 1.0), version(1, 3, 1, 0.3)],
    )
    with failing_on_call(Table, "refresh", 4):
        upsert_store_sales(stream, stores, table.name, run)
    totals = upsert_store_sales(stream, stores, table.name, run)
    assert_same_rows(totals, [(1, "A", 2, 0.2, 0.226), (3, None, 1, 5.0, 5.65)])


def test_amounts_keep_full_precision_at_any_magnitude(spark, inbox, table, run):
    amounts = [
        4e-11,
        1.23456789e-7,
        -0.1,
        0.0,
        1024.0,
        1 / 3,
        1e18 / 7,
        5e-324,
        sys.float_info.max,
    ]
    stream = inbox.arrive(
        ORDER_COLUMNS, [version(n, 1, n, x) for n, x in enumerate(amounts)]
    )
    stores = create_small_dataframe(
        spark, [], "source_location_id bigint, brand_short_name string"
    )
    totals = upsert_store_sales(stream, stores, table.name, run)
    assert collect_rows(totals.orderBy("store_id").select("cost_mean")) == list(
        zip(amounts)
    )


def test_late_warning_triggers_alert(inbox, table, run):
    # The log lines are synthetic.
    def make_log_row(job, minute, level):
        return job, f"2022-03-13 02:{minute:02}:00 [{level}] : <a.b> : no ERROR here"

    schema = "job_name string, log_line string"
    window_start = datetime(2022, 3, 13, 2, 10)
    early = [make_log_row("a", 19, "WARNING")] * 2 + [
        make_log_row("a", 20, "WARNING"),
        make_log_row("a", 10, "INFO"),
    ]
    assert upsert_log_alerts(inbox.arrive(schema, early), table.name, run).count() == 0
    late = [
        make_log_row("a", 11, "WARNING"),
        make_log_row("b", 10, "CRITICAL"),
        ("c", "ERROR"),
    ]
    alerts = upsert_log_alerts(inbox.arrive(schema, late), table.name, run)
    assert_same_rows(
        alerts,
        [
            ("a", window_start, 3, 0, window_start.replace(minute=11)),
            ("b", window_start, 0, 1, window_start),
        ],
    )
    low_threshold_alerts = upsert_log_alerts(
        inbox.arrive(schema), table.name, run, min_warnings=1
    )
    assert low_threshold_alerts.count() == 3
