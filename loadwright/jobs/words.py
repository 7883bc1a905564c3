"""Word counts of a text corpus, saved as lines of `word: count`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, substring_index

from loadwright.frames import repartition_if_small
from loadwright.operators.metrics import count_words
from loadwright.sinks.files import FileMode, write_text
from loadwright.sources.lines import read_text

_SEPARATOR = ": "


def write_word_counts(
    spark: SparkSession, input_path: str, output_path: str, mode: FileMode = "error"
) -> None:
    """Count words in the text files at `input_path` and write sharded text to `output_path`."""
    counts = count_words(repartition_if_small(read_text(spark, input_path)), "text")
    write_text(counts, concat_ws(_SEPARATOR, "word", "count"), output_path, mode)


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved word counts as `word`, `count` and the raw `line`."""
    line = col("value")
    return spark.read.text(path).select(
        substring_index(line, _SEPARATOR, 1).alias("word"),
        substring_index(line, _SEPARATOR, -1).cast("bigint").alias("count"),
        line.alias("line"),
    )
