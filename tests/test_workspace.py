from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, get, size, split

from loadwright.frames import (
    with_columns_no_pushdown,
    create_small_dataframe,
    union_all,
)
from loadwright.runlog import job_run
from loadwright.session import temporary_settings
from loadwright.workspace import Workspace, cached, get_shared_folder
from tests.support import assert_same_rows, get_physical_plan


def make_fake_session(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert get_shared_folder(session) == "hdfs:///scratch"
    assert session.sparkContext.getCheckpointDir() == "hdfs:///scratch/"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def test_shared_folder_reuses_one_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_fake_session("local[2]", {})
    assert (
        get_shared_folder(session)
        == get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )


def test_workspaces_have_unique_paths_and_table_names(spark):
    first = Workspace(spark, "job")
    second = Workspace(spark, "job")
    assert first.path("out") != second.path("out")
    assert first.table("orders") != second.table("orders")


def test_only_outermost_cached_block_unpersists(spark):
    df = spark.range(3)
    with cached(df):
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached


def test_temporary_settings_are_reverted_on_exit(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with temporary_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_filter_does_not_duplicate_expensive_expression(spark):
    df = with_columns_no_pushdown(
        spark.range(9), {"parts": split(col("id").cast("string"), "1")}
    )
    filtered_df = df.filter((size("parts") == 1) & (get("parts", 0) != "3"))
    assert get_physical_plan(filtered_df).count("split(") == 1
    assert filtered_df.count() == 7


def test_union_fills_missing_columns_with_nulls(spark):
    dfs = [
        create_small_dataframe(spark, [(1, "a")], "x int, y string"),
        create_small_dataframe(spark, [(1,)], "x int"),
    ]
    assert_same_rows(union_all(dfs, ragged=True), [(1, "a"), (1, None)])


def test_failed_run_logs_error_without_completion_message(tmp_path):
    with pytest.raises(ZeroDivisionError), job_run("nightly", str(tmp_path)) as log:
        print(1 / 0)
    text = (tmp_path / log.file_name).read_text()
    assert "Start of the job" in text and "End of the job" not in text
    assert len(log.problems) == 1 and "ZeroDivisionError" in log.problems[0]
