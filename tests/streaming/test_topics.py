import json
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from loadwright.frames import create_small_dataframe
from loadwright.streaming import topics
from loadwright.streaming.runner import StreamRun
from loadwright.streaming.sales import build_order_records
from loadwright.streaming.tables import append_stream
from tests.support import assert_same_rows, failing_on_call, collect_rows

ORDER_COLUMNS = "order_id bigint, brand string, store_id bigint, order_note string"


def record(offset, key, value, topic="till.events"):
    return topic, 0, offset, datetime(2024, 1, 31 - offset), key, value


def test_publish_resumes_from_checkpoint_and_partitions_by_key(
    spark, inbox, space, table, run
):
    broker = space.path("broker")
    for orders in ([(1, "Café", 7, "🍜\n")], [(2, None, 7, None), (3, "", None, "")]):
        topics.publish(
            build_order_records(inbox.arrive(ORDER_COLUMNS, orders)),
            broker,
            "orders",
            run,
        )
    subscription = topics.subscribe(spark, broker, topics=["orders"])
    consumed_df = append_stream(
        subscription, table.name, StreamRun(space.path("consumer"))
    )
    records = collect_rows(
        consumed_df.select("key_bytes", "value_bytes", "partition_no")
    )
    assert_same_rows(
        [(key, json.loads(value.decode("ascii"))) for key, value, _ in records],
        [
            (b"7", {"order_id": 1, "brand": "Café"}),
            (b"7", {"order_id": 2, "brand": None}),
            (None, {"order_id": 3, "brand": ""}),
            (None, "🍜\n"),
            (None, ""),
        ],
    )
    assert len({partition for key, _, partition in records if key == b"7"}) == 1


def test_publishers_share_directory_and_retry_without_duplicates(
    spark, inbox, space, table, run
):
    broker = space.path("broker")
    records = build_order_records(inbox.arrive(ORDER_COLUMNS, [(1, None, None, None)]))
    with failing_on_call(topics, "rename", 1):
        topics.publish(records, broker, "till.a", StreamRun(space.path("till.a")), 1)
    for topic in ("till.a", "till.b", "till.a"):
        topics.publish(records, broker, topic, StreamRun(space.path(topic)), 1)
    lines = append_stream(
        topics.with_record_line(topics.subscribe(spark, broker)), table.name, run
    )
    suffix = ':0:None: key=None value={"order_id":1,"brand":null}'
    assert_same_rows(lines.select("line"), [("till.a" + suffix,), ("till.b" + suffix,)])


def test_new_consumer_replays_matching_topics(spark, inbox, space):
    unmatched = [
        record(1, None, None, topic) for topic in ("tillage", "Till.x", "x.till.y")
    ]
    inbox.arrive(topics.RECORD_COLUMNS, [record(4, None, b"\xff"), *unmatched])
    for consumer in ("first", "second"):
        lines = topics.with_record_line(
            topics.subscribe(spark, inbox.path, pattern=r"till\..*")
        )
        saved_df = append_stream(
            lines, space.table(consumer), StreamRun(space.path(consumer))
        )
        assert collect_rows(saved_df.select("line")) == [
            ("till.events:0:4: key=None value=ÿ",)
        ]


def test_decoding_handles_malformed_and_edge_case_values(spark):
    # The malformed values are synthetic.
    cases = {
        None: ("tombstone", None, None),
        b' {"index": "07", "key": " \\u00e9"}': ("object", 7, " é"),
        b'{"index": 7, "key": 1}': ("object", 7, None),
        b'{"index": 7.0, "key": {"a": "b"}}': ("object", None, None),
        **{
            b'{"index": 1, "key": %s}'
            % (b"[" * depth + b"]" * depth): ("object", 1, None)
            for depth in (990, 999, 200_000)
        },
        b'{"a": %s, "key": "5"}' % (b"[" * 9999 + b"]" * 9999): ("object", None, "5"),
        b'{"a": %s, "key": 5}' % (b"[" * 9999 + b"]" * 9999): ("object", None, None),
        b"[" * 200_000 + b"]" * 200_000: ("other", None, None),
        b'""': ("string", None, ""),
        b'"{\\"index\\": 1}"': ("string", None, '{"index": 1}'),
        **dict.fromkeys([b"null", b"[1]", b"1e5", b"true"], ("other", None, None)),
        **dict.fromkeys(
            [b"", b'"a" x', b'"\xff"', b"{", b"NaN"], ("invalid", None, None)
        ),
    }
    records = create_small_dataframe(
        spark, [record(1, None, value) for value in cases], topics.RECORD_COLUMNS
    )
    assert {
        row[3]: row[4:] for row in collect_rows(topics.decode_till_records(records))
    } == cases


def test_late_record_does_not_overwrite_newer_value_or_tombstone(inbox, table, run):
    newer = [
        record(5, b"", b"new"),
        record(6, b"gone", None),
        record(7, None, b"unkeyed"),
    ]
    topics.upsert_latest_values(
        inbox.arrive(topics.RECORD_COLUMNS, newer), table.name, run
    )
    older = [record(1, b"", b"old"), record(2, b"gone", b"old")]
    latest_df = topics.upsert_latest_values(
        inbox.arrive(topics.RECORD_COLUMNS, older), table.name, run
    )
    assert collect_rows(latest_df.select("key_bytes", "offset_no", "value_bytes")) == [
        (b"", 5, b"new")
    ]


def test_records_without_offsets_cannot_be_compacted(inbox, table, run):
    stream = inbox.arrive(
        topics.RECORD_COLUMNS, [("orders", 0, None, None, b"key", b"value")]
    )
    with pytest.raises(StreamingQueryException, match="without offsets"):
        topics.upsert_latest_values(stream, table.name, run)


def test_kafka_column_mapping_round_trips(spark):
    sent_at = datetime(2022, 3, 13, 2, 30)
    kafka_df = create_small_dataframe(
        spark,
        [(b"k", b"v", "orders", 3, 9, sent_at.replace(tzinfo=timezone.utc))],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    records = topics.from_kafka_columns(kafka_df)
    assert (
        records.dtypes
        == create_small_dataframe(spark, [], topics.RECORD_COLUMNS).dtypes
    )
    assert collect_rows(records) == [("orders", 3, 9, sent_at, b"k", b"v")]
    round_trip_df = topics.to_kafka_columns(records)
    assert round_trip_df.collect() == kafka_df.select(*round_trip_df.columns).collect()
