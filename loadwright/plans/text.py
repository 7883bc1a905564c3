"""Queries over the text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.frames import repartition_if_small
from loadwright.jobs.words import read_word_counts, write_word_counts
from loadwright.operators.sketches import find_frequent_words
from loadwright.plans import table_path
from loadwright.sources.lines import read_text
from loadwright.workspace import Workspace


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in the corpus, save the counts as text lines and read them back."""
    output_dir = Workspace(spark, "words").path("counts")
    write_word_counts(spark, table_path(data_dir, "documents"), output_dir)
    return read_word_counts(spark, output_dir)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find words with at least 0.1% frequency, without counting rare words."""
    corpus = repartition_if_small(read_text(spark, table_path(data_dir, "documents")))
    return find_frequent_words(corpus, "text", share=0.001, error=0.0001)
