"""Predefined queries that apply each corpus operator to a full table.

Each takes a session and the directory containing `documents`, `labels`, `pages` and `embeddings`.
Vocabulary files are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from loadwright.frames import repartition_if_small
from loadwright.llm import bpe
from loadwright.llm.chunks import TOKEN_ID, resolve_tokenizer_path
from loadwright.llm.embedding_duplicates import find_embedding_duplicate_groups
from loadwright.llm.extraction import extract_main_text
from loadwright.llm.frames import with_struct_fields
from loadwright.llm.language import LanguageFilters
from loadwright.llm.minhash import MinHash
from loadwright.llm.mixing import mix_sources
from loadwright.llm.near_duplicates import find_near_duplicate_groups
from loadwright.llm.neighbours import find_nearest_neighbours
from loadwright.llm.quality import score_quality
from loadwright.llm.token_files import read_documents, write_token_files
from loadwright.llm.urls import ALLOW, BLOCK, classify_urls, create_rules_df
from loadwright.llm.words import word_count
from loadwright.plans import read_table
from loadwright.workspace import Workspace, stored

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# Target 1.5 times the corpus size, with each document included at most twice.
MIX_SIZE = {"total_share": 1.5, "max_repeats": 2}


def source_weights(sources: list[str | None]) -> list[int]:
    """Assign weights to the sorted sources by cycling through 5, 2, 1."""
    return list(itertools.islice(itertools.cycle((5, 2, 1)), len(sources)))


def document_site_columns() -> dict[str, Column]:
    """Use `source` as the host and `lang` as the path, since documents have no URL."""
    return {"host": col("source"), "path": col("lang")}


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components at cosine similarity >= 0.95."""
    return find_embedding_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), 0.95
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good from its text, source and language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels, **document_site_columns())


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity >= 0.85 over five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(0.85)
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    output_dir = Workspace(spark, "token_files").root
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER_FILE), end_id=END_OF_DOCUMENT
    )
    return read_documents(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        _packed_token_count().alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    sizes = stored(
        docs.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mixed = mix_sources(sizes, source_weights, size=col("size"), **MIX_SIZE)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANK_FILE))
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return with_struct_fields(
        docs, bpe.round_trip(col("text"), vocabulary, packed=True)
    ).select(
        "doc_id",
        _packed_token_count().alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), 5
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, create_rules_df(spark, URL_RULES))
    return classified.select("page_id", "host", "path", "rule", "verdict")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a 75% split and predict the language of every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    filters = LanguageFilters.fit(docs.filter(~col("held_out")))
    return filters.identify(repartition_if_small(docs)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _packed_token_count() -> Column:
    return (length("token_ids") / TOKEN_ID.itemsize).cast("bigint")
