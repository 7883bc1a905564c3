"""Tests for storage notifications. All messages, including the malformed ones, are synthetic."""

import time
from datetime import datetime, timedelta

import pytest

from loadwright import commands
from loadwright.frames import create_small_dataframe
from loadwright.jobs.storage_history import profile_fields, build_version_lineage
from loadwright.streaming import notifications
from loadwright.streaming.runner import StreamRun
from loadwright.streaming.tables import BatchTable
from loadwright.warehouse.tables import Table
from tests.support import assert_same_rows, failing_on_call

COLUMNS = (
    "message_id bigint, publish_time timestamp_ntz, payload binary, "
    "attrs map<string,string>, ordering_key string"
)
START = datetime(2022, 3, 13, 2)
HOUR = 3600


def message(
    message_id, event_type="FINALIZE", generation=1, at=0, payload=b"{}", **attrs
):
    publish_time = START + timedelta(seconds=at)
    default_attrs = {
        "bucketId": "b",
        "objectId": "o",
        "eventType": f"OBJECT_{event_type}",
        "objectGeneration": generation,
        "eventTime": f"{publish_time.isoformat()}Z",
    }
    return (
        message_id,
        publish_time,
        payload,
        {k: str(v) for k, v in {**default_attrs, **attrs}.items()},
        None,
    )


def test_attributes_override_payload_and_invalid_messages_are_rejected(
    inbox, table, run
):
    payload = (
        b'{"name": " a ", "etag": "old", "size": 7, "generation": "x", "Kind": "upper"}'
    )
    valid = message(1, payload=payload, etag="new")
    invalid = [message(2, payload=b'{"name": "a"'), message(3, payload=None)]
    stream = inbox.arrive(
        COLUMNS, [valid, *invalid], [valid, (4, START, b"{}", None, None)]
    )
    history = notifications.load_history(stream, table.name, run)
    merged_row = (" a ", "new", 7, None, None, START)
    selected_df = history.select(
        "name", "etag", "size", "generation", "kind", "eventTime"
    )
    assert_same_rows(selected_df, [merged_row, merged_row, (None,) * 6])
    assert_same_rows(
        table.sibling("_rejected").read().select("message_id"), [(2,), (3,)]
    )


def test_replace_mode_keeps_all_batches_of_restarted_run_and_drops_older_ones(
    inbox, table, run
):
    notifications.load_history(inbox.arrive(COLUMNS, [message(1)]), table.name, run)
    stream = inbox.arrive(
        COLUMNS, [message(2, generation=2)], [message(3, generation=3)]
    )
    with failing_on_call(Table, "overwrite", 3):
        notifications.load_history(stream, table.name, run, mode="replace")
    history = notifications.load_history(stream, table.name, run, mode="replace")
    assert_same_rows(history.select("objectGeneration"), [(2,), (3,)])


def test_replace_mode_recovers_from_timeout_and_truncates_on_idle_run(
    inbox, table, run
):
    def load(*batches, run=run, mode="replace"):
        history = notifications.load_history(
            inbox.arrive(COLUMNS, *batches), table.name, run, mode
        )
        rejected_df = table.sibling("_rejected").read()
        return (
            sorted(row.objectGeneration for row in history.collect()),
            rejected_df.count(),
        )

    assert load([message(1), message(0, payload=b"")], mode="append") == ([1], 1)
    original_save = BatchTable.save

    def stall_at_third_batch(self, df, batch_id):
        if batch_id == 2:
            time.sleep(5)
            raise TimeoutError
        original_save(self, df, batch_id)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "save", stall_at_third_batch)
        batches = [message(2, generation=2)], [message(3, generation=3)]
        assert load(*batches, run=StreamRun(run.checkpoint, timeout=4))[0][0] == 1
    assert load() == ([2, 3], 0)
    assert load() == ([], 0)


@pytest.mark.parametrize(
    "command", ["drain_subscription", "watch_objects", "watch_logs"]
)
def test_empty_source_directory_produces_no_rows(spark, tmp_path, table, run, command):
    assert getattr(commands, command)(
        spark, str(tmp_path), table.name, run.checkpoint
    ).isEmpty()


def test_drain_subscription_records_every_delivery(inbox, table, run):
    empty_message = (2, START, None, None, "key")
    stream = inbox.arrive(COLUMNS, [message(1), empty_message], [message(1)])
    saved_df = notifications.drain_subscription(stream, table.name, run)
    assert_same_rows(
        saved_df, [(1, START, b"{}", None, 5, 2), (2, START, None, "key", 0, 1)]
    )


def test_object_state_does_not_depend_on_arrival_order(inbox, table, run):
    early = [message(1, generation=2, at=9), message(2, "DELETE", objectId="gone")]
    notifications.upsert_object_state(inbox.arrive(COLUMNS, early), table.name, run)
    late = [
        message(3, "ARCHIVE"),
        message(4, objectId="gone"),
        message(5, generation="x", at=99),
    ]
    state = notifications.upsert_object_state(
        inbox.arrive(COLUMNS, late), table.name, run
    )
    assert_same_rows(
        state,
        [
            ("b", "o", 2, True, START + timedelta(seconds=9)),
            ("b", "gone", 1, False, START),
        ],
    )


def test_hourly_counts_include_late_messages_and_ignore_redeliveries(inbox, table, run):
    next_year = message(2, at=9000 * HOUR)
    stream = inbox.arrive(COLUMNS, [message(1), message(1), next_year])
    notifications.upsert_hourly_counts(stream, table.name, run)
    late = [
        message(1),
        message(3, at=HOUR - 1, overwroteGeneration=""),
        message(4, eventTime="x"),
    ]
    counts = notifications.upsert_hourly_counts(
        inbox.arrive(COLUMNS, late), table.name, run
    )
    assert_same_rows(
        counts.drop("bucket_id", "event_type"), [(START, 2, 1), (next_year[1], 1, 0)]
    )


def test_overwrite_pairs_join_once_within_one_hour_in_any_arrival_order(
    inbox, table, run
):
    upload = message(1, generation=2, at=100, overwroteGeneration="01")
    gaps = {10: -HOUR - 1, 11: -HOUR, 12: 0, 13: HOUR, 14: HOUR + 1}
    deletes = [
        message(message_id, "DELETE", at=100 + gap) for message_id, gap in gaps.items()
    ]
    unrelated = [
        message(20, "DELETE", generation=2),
        message(21, "DELETE", objectId="other"),
    ]
    stream = inbox.arrive(
        COLUMNS, deletes[:2] + unrelated, [upload], [upload, *deletes]
    )
    with failing_on_call(Table, "refresh", 2):
        notifications.append_overwrite_pairs(stream, table.name, run)
    pairs = notifications.append_overwrite_pairs(stream, table.name, run)
    assert_same_rows(
        pairs, [(1, n, "b", "o", 1, gaps[n] * 10**6) for n in (11, 12, 13)]
    )


def test_missing_message_splits_version_lineage(spark):
    edges = [(1, 0), (2, 1), (3, 1), (3, 2), (3, 6), (5, 4), (6, 5), (6, 6)]
    uploads = [
        message(n, generation=new, overwroteGeneration=old)
        for n, (new, old) in enumerate(edges)
    ]
    lineage = build_version_lineage(
        create_small_dataframe(spark, [*uploads, message(9, "DELETE", 4)], COLUMNS)
    )
    expected = [(1, 1, 0), (2, 1, 1), (3, 1, 2), (5, 5, 0), (6, 5, 1)]
    assert_same_rows(lineage.select("generation", "root_generation", "depth"), expected)


def test_field_profile_counts_each_valid_message_once(spark):
    duplicate = (
        1,
        START,
        b'{"a": null, "a": 1, "b": {"c": 1}}',
        {"a": "x", "A": "y"},
        None,
    )
    rows = [
        duplicate,
        duplicate,
        (2, START, b'{"b": 1}', None, None),
        (3, START, b"[]", {"z": "1"}, None),
    ]
    profile = profile_fields(create_small_dataframe(spark, rows, COLUMNS))
    assert_same_rows(profile, [("a", 1, 1, 1, 1), ("A", 1, 0, 1, 0), ("b", 2, 2, 0, 0)])
