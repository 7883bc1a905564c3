import os
from datetime import datetime, timezone

import pytest
from pyspark.sql.types import StructType

from loadwright.session import temporary_settings
from loadwright.sources.files import read_json_documents
from loadwright.sources.lines import read_job_logs, read_lines, skip_headers
from loadwright.sources.objects import (
    list_objects,
    repeat_per_matching_pattern,
    read_matching,
    read_objects,
    select_objects,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, write_files


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [b"" if n % 7 == 0 else b"caf\xe9 %d" % n for n in range(1, 3001)]
    root = write_files(
        tmp_path, {"big.csv": b"\r\n".join(lines), "small.csv": b"head\na\rb\n"}
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        numbered_df = read_lines(spark, root)
    # With the setting restored, the file splits would differ, as they would after a cluster resize.
    actual = collect_rows(numbered_df)
    expected = [("big.csv", *line) for line in enumerate(lines, 1)]
    expected += [("small.csv", 1, b"head"), ("small.csv", 2, b"a\rb")]
    assert_same_rows(
        [(os.path.basename(path), *rest) for path, *rest in actual], expected
    )
    assert skip_headers(numbered_df).count() == len(expected) - 2
    assert collect_rows(
        numbered_df.filter(numbered_df.raw_line == lines[-1]).select("line_no")
    ) == [(3000,)]


def test_extracts_job_name_from_log_file_name(spark, tmp_path):
    root = write_files(
        tmp_path, {"till_load_20240105-120000.log": b"one\n", "adhoc.log": b"two\n"}
    )
    logs = read_job_logs(spark, root).select("job_name", "log_line")
    assert_same_rows(logs, [("till_load", "one"), ("adhoc", "two")])


def test_reads_top_level_json_objects_and_arrays(spark, tmp_path):
    root = write_files(
        tmp_path, {"one.json": b'{\n"n": 1\n}', "many.json": b'[{"n": 2},\n{}]'}
    )
    documents = read_json_documents(spark, root, StructType.fromDDL("n int"))
    assert_same_rows(documents, [(1,), (2,), (None,)])


def test_object_keys_are_paths_relative_to_root(spark, tmp_path):
    files = {"pos/a b+c%20é.csv": b"1", "pos/deep/er/x.csv": b"22", "other.csv": b"333"}
    objects = read_objects(spark, write_files(tmp_path / "the root", files))
    assert_same_rows(objects.select("object_key", "file_bytes"), files.items())
    assert select_objects(objects, "pos/", ".csv").count() == 2


def test_list_objects_filters_by_age_without_reading_contents(spark, tmp_path):
    root = write_files(
        tmp_path, {"old.csv": b"1", "edge.csv": b"1", "new.csv": b"1", "new.tmp": b"1"}
    )
    now = datetime(2024, 4, 1, tzinfo=timezone.utc)
    for name, age in {"old.csv": 7200, "edge.csv": 3600, "new.csv": 3599}.items():
        os.utime(tmp_path / name, (now.timestamp() - age,) * 2)
    objects = read_objects(spark, root)
    recent_df = list_objects(objects, suffixes=(".csv", ".gz"), within_hours=1, now=now)
    assert collect_rows(recent_df) == [
        ("new.csv", 1, datetime(2024, 3, 31, 23, 0, 1), None, None)
    ]
    assert recent_df.columns[3:] == ["etag", "storage_class"]
    assert "Python" not in get_physical_plan(recent_df)
    assert list_objects(objects, suffixes=".csv", within_hours=-1, now=now).count() == 3
    assert list_objects(objects, prefix="nothing/").count() == 0


@pytest.mark.parametrize(
    ("patterns", "keys"),
    [
        ("a/*.csv", ["a/x_fix.csv", "a/[1].csv"]),
        ("a/**.csv", ["a/x_fix.csv", "a/[1].csv", "a/b/y.csv"]),
        ("a/[?].csv", ["a/[1].csv"]),
        (["a/x*", "*/*_fix.csv"], ["a/x_fix.csv", "a/x_fix.csv"]),
    ],
)
def test_returns_each_object_once_per_matching_glob(spark, tmp_path, patterns, keys):
    files = dict.fromkeys(["a/x_fix.csv", "a/[1].csv", "a/b/y.csv", "a/zxcsv"], b"")
    matched_df = read_matching(spark, write_files(tmp_path, files), patterns).select(
        "object_key"
    )
    assert_same_rows(repeat_per_matching_pattern(matched_df, patterns), zip(keys))
