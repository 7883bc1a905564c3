import csv
import json
import math
import zipfile
from datetime import datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error

from loadwright.frames import create_small_dataframe
from loadwright.functions.delimited import CsvDialect
from loadwright.jobs.exports import export_zipped, read_zipped
from loadwright.sinks.files import write_ascii_text, write_csv, write_json_lines
from loadwright.sources.files import read_csv, read_json_lines
from tests.support import assert_same_rows, list_part_files

EDGE_CASE_TEXTS = [
    "",
    " ",
    '"',
    '""',
    "a\r\nb",
    "\r",
    "\n",
    "\\",
    '\\"',
    "#",
    "null",
    " é🍜 ",
    "a\x00b",
    None,
]
TEXTS = st.lists(st.text("a,;\"'\\ \t\r\n#é", max_size=6), min_size=150, max_size=150)


@pytest.mark.parametrize(
    "dialect", [CsvDialect(), CsvDialect(";", "'")], ids=["commas", "semicolons"]
)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
def test_csv_round_trips_any_text_in_spark_and_python(
    spark, tmp_path_factory, dialect, texts
):
    output_dir = tmp_path_factory.mktemp("csv") / "export"
    df = create_small_dataframe(
        spark, [(t, n, t) for n, t in enumerate(texts)], "a string, n int, z string"
    )
    write_csv(df.coalesce(2), str(output_dir), dialect)
    expected = [(text or None, n, text or None) for n, text in enumerate(texts)]
    assert_same_rows(read_csv(spark, str(output_dir), df.schema, dialect), expected)

    parsed = []
    for path in list_part_files(output_dir):
        with open(path, newline="", encoding="utf-8") as file:
            header, *records = csv.reader(
                file, delimiter=dialect.delimiter, quotechar=dialect.quote
            )
        assert header == ["a", "n", "z"]
        parsed += [(first or None, int(n), last or None) for first, n, last in records]
    assert_same_rows(parsed, expected)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trips_timestamps_and_doubles(spark, tmp_path, compression):
    timestamp = datetime(2022, 3, 13, 2, 30, 0, 1)
    values = [(timestamp, 1e-300), (None, -math.inf), (None, None)]
    df = create_small_dataframe(
        spark, [*values, (timestamp, math.nan)], "at timestamp_ntz, x double"
    )
    write_csv(df, str(tmp_path / "out"), compression=compression)
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema), [*values, (timestamp, None)]
    )


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    df = create_small_dataframe(
        spark, [("a",), (None,), (" ",), (None,)], "only string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), df.collect())


def test_existing_output_is_overwritten_only_in_replace_mode(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    schema = spark.range(1).schema
    write_json_lines(spark.range(5), output_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        write_json_lines(spark.range(1), output_dir)
    with pytest.raises(Exception, match="lost"):
        write_json_lines(
            spark.range(1).filter(raise_error("lost").isNull()), output_dir, "replace"
        )
    assert read_json_lines(spark, output_dir, schema).count() == 5

    write_json_lines(spark.range(1), output_dir, mode="replace")
    assert_same_rows(read_json_lines(spark, output_dir, schema), [(0,)])
    (backup_dir,) = tmp_path.glob("_out.replaced-*")
    assert (
        sum(len(path.read_text().splitlines()) for path in list_part_files(backup_dir))
        == 5
    )


def test_json_distinguishes_null_from_empty(spark, tmp_path):
    timestamp = datetime(2022, 3, 13, 2, 30, 0, 1)
    values = [
        (None, None, None),
        ({"at": None}, [], ""),
        ({"at": timestamp}, ["é", None, "é"], " "),
    ]
    df = create_small_dataframe(
        spark, values, "s struct<at: timestamp_ntz>, l array<string>, t string"
    )
    write_json_lines(df.coalesce(1), str(tmp_path / "out"))
    assert_same_rows(read_json_lines(spark, str(tmp_path / "out"), df.schema), values)
    first_line = (
        list_part_files(tmp_path)[0].read_text(encoding="utf-8").splitlines()[0]
    )
    assert json.loads(first_line) == {"s": None, "l": None, "t": None}


def test_ascii_export_writes_one_ascii_line_per_row(spark, tmp_path):
    df = create_small_dataframe(spark, [("é🍜\r\nx",), ("",)], "text string").coalesce(
        1
    )
    write_ascii_text(df, col("text"), str(tmp_path / "out"), prefix="» ")
    assert list_part_files(tmp_path)[0].read_bytes() == b"? ??  x\n? \n"


def test_zipped_export_writes_one_archive_per_csv_file(spark, tmp_path):
    df = create_small_dataframe(
        spark, enumerate(EDGE_CASE_TEXTS), "n int, text string"
    ).repartition(3)
    staging_dir = tmp_path / "staged files"
    output_dir = tmp_path / "100% zipped"
    assert export_zipped(df, str(staging_dir), str(output_dir)) == 3
    assert len(list(output_dir.iterdir())) == 3
    for csv_path in list_part_files(staging_dir):
        with zipfile.ZipFile(output_dir / f"{csv_path.name}.zip") as archive:
            (member,) = archive.infolist()
            assert (member.filename, member.compress_type) == (
                csv_path.name,
                zipfile.ZIP_DEFLATED,
            )
            assert archive.read(member) == csv_path.read_bytes()
    expected = [(n, text or None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    assert_same_rows(read_zipped(spark, str(output_dir), df.schema), expected)
