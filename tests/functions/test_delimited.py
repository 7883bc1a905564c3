import csv
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, get, transform

from loadwright.functions.delimited import (
    CsvDialect,
    record_fields,
    split_lines,
    split_records,
)
from tests.support import evaluate


@pytest.mark.parametrize(
    "dialect",
    [
        CsvDialect(),
        CsvDialect(skip_spaces=True),
        CsvDialect("|", "'"),
        CsvDialect("\t", None),
    ],
    ids=["standard", "skipping spaces", "pipes", "unquoted"],
)
@given(
    st.lists(
        st.text('a,,""\'| \t\\é', min_size=1, max_size=10), min_size=200, max_size=200
    )
)
def test_record_fields_matches_python_csv_reader(spark, dialect, lines):
    options = {
        "delimiter": dialect.delimiter,
        "quotechar": dialect.quote,
        "quoting": csv.QUOTE_MINIMAL if dialect.quote else csv.QUOTE_NONE,
        "skipinitialspace": dialect.skip_spaces,
    }
    actual = evaluate(spark, record_fields(col("x"), dialect), "string", lines)
    assert actual == [next(csv.reader([line], **options)) for line in lines]


@given(
    st.lists(
        st.lists(st.sampled_from(["a", ",", '"', "\n", "\r\n"])),
        min_size=100,
        max_size=100,
    )
)
def test_split_records_matches_python_csv_reader(spark, token_lists):
    files = ["".join(tokens) for tokens in token_lists]
    dialect = CsvDialect()
    records = transform(
        split_records(col("x")), lambda record: record_fields(record, dialect)
    )
    expected = [
        [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for text in files
    ]
    assert evaluate(spark, records, "string", files) == expected


def test_split_records_skips_bom_and_blank_lines(spark):
    actual = evaluate(
        spark, split_records(col("x")), "string", ["\ufeffa,b\n \t\r\n\n 1,2\n  "]
    )
    assert actual == [["a,b", " 1,2"]]


def test_large_quoted_field_does_not_overflow_stack(spark):
    value = 'x"\n,' * 100_000
    text = '1,"' + value.replace('"', '""') + '"\n'
    parsed = record_fields(get(split_records(col("x")), 0), CsvDialect())
    assert evaluate(spark, parsed, "string", [text]) == [["1", value]]


def test_split_lines_splits_only_on_lf_or_crlf(spark):
    texts = ["", "a", "a\n", "a\r\n\r\nb", "\n", "a\rb\x85c\n\n"]
    actual = evaluate(spark, split_lines(col("x")), "string", texts)
    assert actual == [[], ["a"], ["a"], ["a", "", "b"], [""], ["a\rb\x85c", ""]]


@pytest.mark.parametrize(
    "settings", [{"delimiter": "||"}, {"quote": ","}, {"quote": ""}]
)
def test_rejects_ambiguous_dialect(settings):
    with pytest.raises(ValueError):
        CsvDialect(**settings)
