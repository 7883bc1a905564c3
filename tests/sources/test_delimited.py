import bz2
import gzip

import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from loadwright.functions.delimited import CsvDialect
from loadwright.schema import SchemaError
from loadwright.sources import delimited
from loadwright.sources.objects import decompress_lines
from tests.support import assert_same_rows, make_objects_df, collect_rows, make_zip

TILL_TEXT = "1,'l''été, glacé',2.5,extra\r\n\r\nx,9\" tart\r\n3,'open,1\r\n".encode(
    "latin-1"
)
TILL_ROWS = [(1, "l'été, glacé", 2.5), (None, '9" tart', None), (3, "open,1", None)]

# These archives are intentionally invalid.
CORRUPT_ARCHIVES = {
    "cut.gz": gzip.compress(TILL_TEXT)[:-5],
    "cut.bz2": bz2.compress(TILL_TEXT)[:-5],
    "cut.zip": make_zip({"a": TILL_TEXT})[:-5],
    "two.zip": make_zip({"a": TILL_TEXT, "b": TILL_TEXT}),
}


def test_parses_each_file_with_its_own_header(spark):
    files = {
        "a": b'\xef\xbb\xbfid,name\r\n1," two\r\nlines"\r\n\r\n2\r\n',
        "b": b'\n"a.b",id\nx,3,extra\n,\n',
        "header only": b"id,name,note\n",
        "empty": b"",
    }
    records = delimited.parse_records_by_header(make_objects_df(spark, files))
    assert records.columns == ["object_key", "a.b", "id", "name", "note"]
    assert_same_rows(
        records.drop("note"),
        [
            ("a", None, "1", " two\r\nlines"),
            ("a", None, "2", None),
            ("b", "x", "3", None),
            ("b", None, None, None),
        ],
    )


def test_disambiguates_colliding_column_names(spark):
    files = {"a": b"ID,object_key\n1,x\n", "b": b"places,other,id\n2,3,4\n"}
    records = delimited.parse_records_by_header(make_objects_df(spark, files))
    selected_df = records.select("object_key", "ID_", "object_key_", "places", "id")
    assert_same_rows(
        selected_df, [("a", "1", "x", None, None), ("b", None, None, "2", "4")]
    )


def test_types_are_inferred_from_all_files(spark):
    files = {
        "a": b"n,x,s,none\n1,2,3,\n",
        "b": b"x,n,s\n2.5,-4,1e3\n99999999999999999999,,\n",
    }
    records = delimited.parse_records_by_header(make_objects_df(spark, files))
    columns = ["n", "x", "s", "none"]
    profile = delimited.profile_columns(records, columns)
    assert_same_rows(
        profile,
        [
            ("n", "INTEGER", 2, 1, -3.0),
            ("x", "FLOAT", 3, 0, 1e20),
            ("s", "STRING", 2, 1, None),
            ("none", "STRING", 0, 3, None),
        ],
    )
    typed_df = delimited.with_inferred_types(records, profile).select(columns)
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert (-4, 2.5, "1e3", None) in collect_rows(typed_df)


def test_reads_all_compression_formats_and_rejects_corrupt_archives(spark):
    valid_files = {
        "a.csv": TILL_TEXT,
        "a.gz": gzip.compress(TILL_TEXT),
        "a.bz2": bz2.compress(TILL_TEXT),
        "a.zip": make_zip({"a.csv": TILL_TEXT}),
    }
    objects = make_objects_df(
        spark, {**valid_files, **CORRUPT_ARCHIVES, "empty.zip": b""}
    )
    schema = StructType.fromDDL("check bigint, dish string, amount double")
    lines, unreadable_df = decompress_lines(objects, "latin-1")
    records = delimited.parse_records_by_position(lines, schema, CsvDialect(quote="'"))
    assert_same_rows(records, [(key, *row) for key in valid_files for row in TILL_ROWS])
    assert_same_rows(unreadable_df.select("object_key"), zip(CORRUPT_ARCHIVES))
    with pytest.raises(OSError, match="cannot unpack"):
        decompress_lines(objects, strict=True)
    with pytest.raises(PythonException, match="cannot unpack"):
        delimited.parse_records_by_header(
            objects, names=["a"], compression="infer"
        ).count()


def test_accepts_explicit_compression_codec(spark):
    lines, _ = decompress_lines(
        make_objects_df(spark, {"no suffix": gzip.compress(b"x")}), "utf-8", "gzip"
    )
    assert collect_rows(lines) == [("no suffix", 1, "x")]


def test_enforces_max_columns(spark):
    objects = make_objects_df(spark, {"a": b"x,y,z\n"})
    assert len(delimited.parse_records_by_header(objects, max_columns=3).columns) == 4
    with pytest.raises(SchemaError, match="more than 2"):
        delimited.parse_records_by_header(objects, max_columns=2)
