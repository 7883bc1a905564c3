import pytest

from loadwright.frames import create_small_dataframe
from loadwright.session import temporary_settings
from loadwright.streaming.runner import StreamRun, read_folder_stream


class Inbox:
    """A streaming source directory with one Parquet file per micro-batch."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, path

    def arrive(self, schema, *batches):
        for rows in batches:
            create_small_dataframe(self.spark, rows, schema).coalesce(1).write.mode(
                "append"
            ).parquet(self.path)
        return read_folder_stream(self.spark, self.path, schema, max_files=1)


@pytest.fixture
def inbox(spark, space):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield Inbox(spark, space.path("inbox"))


@pytest.fixture
def run(space):
    return StreamRun(space.path("checkpoint"))
