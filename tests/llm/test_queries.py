"""Validate the built-in corpus queries against SQL, reference libraries, brute force or held-out labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import avg, col, xxhash64
from tokenizers import Tokenizer

from loadwright.llm import bpe, queries, queries_sql
from loadwright.llm.chunks import SPLIT_PATTERN, resolve_tokenizer_path
from loadwright.llm.quality import score_quality
from loadwright.plans import read_table
from tests.llm.support import (
    pairwise_cosine_similarity,
    read_column_by_id,
    brute_force_duplicate_groups,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


def pack_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def test_url_filter(spark, data_dir, database):
    assert_matches_sql(
        queries.url_filter(spark, data_dir), database, queries_sql.URL_VERDICTS
    )


def test_html_extraction_returns_article_element_text(spark, data_dir):
    expected = []
    for page_id, page in read_column_by_id(data_dir, "pages", "html").items():
        blocks = re.split(
            "<[^>]*>", "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, data_dir).drop("url"), expected)


def test_minhash_dedup(spark, data_dir, texts):
    assert_same_rows(
        queries.minhash_dedup(spark, data_dir),
        brute_force_duplicate_groups(texts, "0.85"),
    )


def test_token_files(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILE))
    expected = []
    offset = 0
    for doc_id in sorted(texts):
        token_ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert_same_rows(queries.token_files(spark, data_dir), expected)


def test_byte_bpe(spark, data_dir, texts):
    ranks = bpe.Vocabulary.read(resolve_tokenizer_path(queries.RANK_FILE)).ranks
    reference_encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids, text_bytes = (
            reference_encoding.encode_ordinary(text or ""),
            (text or "").encode(),
        )
        digests = (
            hashlib.sha256(payload).hexdigest()
            for payload in (pack_token_ids(token_ids), text_bytes)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.byte_bpe(spark, data_dir), expected)


def test_source_mix(spark, data_dir, texts):
    mix_pdf = queries.source_mix(spark, data_dir).toPandas()
    assert dict(zip(mix_pdf["doc_id"], mix_pdf["size"])) == {
        i: len(split_words(t)) for i, t in texts.items()
    }
    assert (mix_pdf["taken"] <= 2 * mix_pdf["size"]).all()
    aggregations = {
        "size": "sum",
        "source_size": "max",
        "target": "max",
        "taken": "sum",
    }
    source_stats = mix_pdf.groupby("source", dropna=False).agg(aggregations)
    assert (source_stats["size"] == source_stats["source_size"]).all()
    assert source_stats["target"].sum() == pytest.approx(
        1.5 * source_stats["size"].sum()
    )
    assert list(source_stats["taken"]) == pytest.approx(
        list(source_stats["target"]), rel=0.005
    )
    target_per_weight = source_stats["target"] / np.resize([5, 2, 1], len(source_stats))
    is_capped = source_stats["target"] == 2 * source_stats["size"]
    assert np.allclose(target_per_weight[~is_capped], target_per_weight.max())


def test_quality_classifier_generalizes_to_held_out_labels(spark, large_data_dir):
    docs_df, labels_df = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") % 2 == 0
    scored_df = score_quality(
        docs_df, labels_df.where(~is_held_out), **queries.document_site_columns()
    )
    held_out_df = scored_df.select("doc_id", "kept").join(
        labels_df.where(is_held_out), "doc_id"
    )
    keep_rates = dict(
        collect_rows(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.03


def test_quality_classifier_scores_every_document(spark, data_dir, texts):
    actual = collect_rows(
        queries.quality_classifier(spark, data_dir).select("doc_id", "quality")
    )
    assert sorted(doc_id for doc_id, _ in actual) == sorted(texts)
    assert all(0 <= quality <= 1 for _, quality in actual)


def test_language_id(spark, data_dir, texts):
    langs = read_column_by_id(data_dir, "documents", "lang")
    predictions_df = queries.language_id(spark, data_dir)
    is_correct = []
    for doc_id, is_held_out, predicted, score in collect_rows(predictions_df):
        assert (
            is_held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= score <= 1
        )
        assert (predicted == "und") == (not any(map(str.isalpha, texts[doc_id] or "")))
        if is_held_out and langs[doc_id] and predicted != "und":
            is_correct.append(predicted == langs[doc_id])
    assert np.mean(is_correct) > 0.98


def test_embedding_queries(spark, data_dir):
    vectors = read_column_by_id(data_dir, "embeddings", "embedding")
    vec_ids = np.array([i for i, vector in vectors.items() if vector])
    similarities = pairwise_cosine_similarity(np.array([vectors[i] for i in vec_ids]))
    link_counts = dict(zip(vec_ids, (similarities >= 0.95).sum(axis=1)))
    actual = queries.embedding_dedup(spark, data_dir).select("vec_id", "n_links")
    assert_same_rows(actual, [(i, link_counts.get(i, 0)) for i in vectors])

    neighbour_ids = vec_ids[np.argsort(-similarities, axis=1)[:, :5]]
    expected = {
        (q, i) for q, row in zip(vec_ids, neighbour_ids) if q % 50 == 0 for i in row
    }
    actual = collect_rows(
        queries.embedding_search(spark, data_dir).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )
