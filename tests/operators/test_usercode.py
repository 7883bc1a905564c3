import math

import pytest
from pyspark.sql.functions import col, raise_error

from loadwright.frames import create_small_dataframe
from loadwright.operators.usercode import (
    OUTPUT_BATCH_ROWS,
    expand_rows,
    map_rows,
    typed_transform,
)
from loadwright.schema import SchemaError
from tests.support import collect_rows


def test_map_rows_passes_exact_native_python_values(spark):
    df = create_small_dataframe(
        spark, [(2**62 + 1, math.nan), (None, None)], "n bigint, x double"
    )

    def format_values(int_value, float_value, mark):
        return f"{int_value}{mark}{float_value}"

    mapped_df = map_rows(
        df.coalesce(1), format_values, ["n", "x"], "text", "string", mark="/"
    )
    assert collect_rows(mapped_df.select("text")) == [
        (f"{2**62 + 1}/nan",),
        ("None/None",),
    ]


def test_expand_rows_handles_empty_and_multi_batch_output(spark):
    num_rows = 2 * OUTPUT_BATCH_ROWS + 1
    df = create_small_dataframe(
        spark, [("none", 0), ("many", num_rows), (None, 1)], "k string, n int"
    )

    def generate_rows(limit, label):
        return ((index, label) for index in range(limit))

    expanded_df = expand_rows(
        df.coalesce(1), generate_rows, ["n"], "place int, label string", label="x"
    )
    assert collect_rows(expanded_df) == [
        *(("many", num_rows, n, "x") for n in range(num_rows)),
        (None, 1, 0, "x"),
    ]


def test_typed_transform_validates_schemas_without_reading_rows(spark):
    @typed_transform(takes="id bigint", gives="half double")
    def halve(df, data_type):
        return df.withColumn("half", (col("id") / 2).cast(data_type))

    unreadable_df = spark.range(1).filter(raise_error("a row was read").isNull())
    assert unreadable_df.transform(halve, "double").columns == ["id", "half"]
    with pytest.raises(
        SchemaError, match="output of halve needs half as double, but it is int"
    ):
        unreadable_df.transform(halve, "int")
    with pytest.raises(
        SchemaError, match="input of halve needs id as bigint, but it is missing"
    ):
        unreadable_df.toDF("other").transform(halve, "double")
