"""Pipeline that turns raw documents into a tokenized training mix.

Applies quality filtering, language filtering and near-duplicate removal, then samples to the target
weights and tokenizes. Each stage's output is materialized in the shared folder for the next stage.

All stages process full texts without truncation and return empty output for empty input. Score and
similarity thresholds are inclusive. Extra columns may have any name; only the last stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from loadwright.frames import repartition_if_small
from loadwright.llm import bpe
from loadwright.llm.chunks import resolve_tokenizer_path
from loadwright.llm.frames import with_struct_fields
from loadwright.llm.language import LanguageFilters
from loadwright.llm.minhash import MinHash
from loadwright.llm.mixing import sample_mixed_documents
from loadwright.llm.near_duplicates import drop_near_duplicates
from loadwright.llm.quality import drop_low_quality
from loadwright.llm.queries import (
    MIX_SIZE,
    RANK_FILE,
    document_site_columns,
    source_weights,
)
from loadwright.plans import read_table
from loadwright.workspace import stored

# Minimum fraction of a text's n-grams that must match a language to identify it.
MIN_LANGUAGE_SCORE = 0.5


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality and those with null or empty text.

    The classifier is trained on the `labels` table. Duplicates and extra columns are preserved.
    """
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels"), **document_site_columns()
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language filters on the `lang` column and drop documents that match no language.

    Null texts and texts without letters are dropped. Rows with a null `lang` are excluded from
    training but still filtered. If there is no usable training data, all rows are kept.
    Duplicates and extra columns are preserved.
    """
    filters = LanguageFilters.fit(docs)
    if not filters.languages:
        return docs
    return filters.keep_identified(
        repartition_if_small(docs), min_score=MIN_LANGUAGE_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of near-duplicates.

    The similarity threshold is 80% over five-word shingles. Duplicate rows are kept once. Null and
    empty texts never match other documents. Extra columns are preserved.
    """
    return drop_near_duplicates(docs, MinHash(0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, so that each appears 0, 1 or 2 times.

    A null source is treated as a separate source. Null and empty texts are never sampled.
    Extra columns are preserved.
    """
    return sample_mixed_documents(docs, source_weights, **MIX_SIZE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether it round-trips. Null text has no tokens."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANK_FILE))
    text = coalesce("text", lit(""))
    encoded_df = with_struct_fields(
        repartition_if_small(docs), bpe.round_trip(text, vocabulary)
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text.cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
