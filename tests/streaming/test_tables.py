import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from loadwright.frames import create_small_dataframe
from loadwright.streaming import tables
from loadwright.streaming.runner import StreamRun
from loadwright.warehouse.tables import Table
from tests.support import assert_same_rows, failing_on_call


@pytest.mark.parametrize(
    "step", ["overwrite", "refresh"], ids=["before saving", "after saving"]
)
def test_batches_are_appended_exactly_once_across_restart(inbox, table, run, step):
    stream = inbox.arrive("n int", [(1,), (1,)], [(2,)], [(3,)])
    with failing_on_call(Table, step, 2):
        tables.append_stream(stream, table.name, run)
    assert_same_rows(tables.append_stream(stream, table.name, run), zip([1, 1, 2, 3]))


def test_new_checkpoint_cannot_overwrite_existing_batches(inbox, space, table, run):
    stream = inbox.arrive("n int", [(1,)])
    tables.append_stream(stream, table.name, run)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        tables.append_stream(stream, table.name, StreamRun(space.path("fresh")))


def test_processing_time_stream_stops_at_timeout_and_restores_settings(
    spark, inbox, space
):
    writer = inbox.arrive("n int", [(1,)]).writeStream.format("noop")
    assert not StreamRun(space.path("watch"), timeout=1, every="1 second").execute(
        spark, writer
    )
    assert not spark.streams.active
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_interrupted_compaction_preserves_current_rows(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES_PER_FOLD", 2)
    schema = "k int, v int"
    keyed_table = tables.KeyedTable(
        spark, table.name, StructType.fromDDL(schema), ["k"], visible="v > 0"
    )
    batches = [[(1, 1), (2, 1), (3, 1)], [], [(1, 2)], [(2, 0)], [(4, 1)]]
    for batch_id, rows in enumerate(batches):
        if batch_id == 4:
            with failing_on_call(Table, "drop_partitions", 1):
                keyed_table.save(create_small_dataframe(spark, rows, schema), batch_id)
        keyed_table.save(create_small_dataframe(spark, rows, schema), batch_id)
    assert_same_rows(keyed_table.read(), [(1, 2), (3, 1), (4, 1)])
    assert keyed_table.changes.batch_ids() == [3, 4]
    assert keyed_table.changes.read().count() == 4
