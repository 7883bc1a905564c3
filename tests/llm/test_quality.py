"""Tests for quality scoring. The low-quality texts are synthetic and deliberately corrupted."""

import random

import pytest
from pyspark.sql.functions import col, lit

from loadwright.frames import create_small_dataframe
from loadwright.llm.quality import drop_low_quality, score_quality, extract_site_columns
from tests.llm.support import generate_prose
from tests.support import assert_same_rows

LABEL_COLUMNS = "doc_id bigint, quality int"


def junk(rng):
    words = generate_prose(rng, 60).split()
    return rng.choice(
        [" ".join(words[:3] * 20), "!! ".join(words).upper(), "$$$ ".join(words)]
    )


@pytest.fixture(scope="module")
def scores(spark):
    """Score sites with fixed counts of good and bad pages, plus the same unlabelled probe page on each."""
    rng = random.Random(0)
    page_counts_by_site = {
        "good.test/a/": (100, 0),
        "spam.test/a/": (0, 100),
        "tiny.test/a/": (0, 1),
        "both.test/news/": (60, 0),
        "both.test/forum/": (0, 60),
    }
    pages = [
        (site, generate_prose(rng, 60) if is_good else junk(rng), is_good)
        for site, (num_good, num_bad) in page_counts_by_site.items()
        for is_good in [1] * num_good + [0] * num_bad
    ]
    probe_text = generate_prose(rng, 60)
    pages += [(site, probe_text, None) for site in page_counts_by_site]
    rows = [(i, f"https://{site}{i}", text) for i, (site, text, _) in enumerate(pages)]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, url string, text string"
    )
    labels_df = create_small_dataframe(
        spark, [(i, page[2]) for i, page in enumerate(pages)], LABEL_COLUMNS
    )
    scored_rows = score_quality(
        docs_df, labels_df, max_labelled=100, **extract_site_columns(col("url"))
    ).collect()
    return [(pages[row.doc_id][0], pages[row.doc_id][2], row) for row in scored_rows]


def test_training_on_label_sample_classifies_all_labelled_pages(scores):
    assert all(row.kept == is_good for _, is_good, row in scores if is_good is not None)


def test_score_uses_host_and_path_priors_with_shrinkage_for_sparse_sites(scores):
    probes = {site: row for site, is_good, row in scores if is_good is None}
    assert len({row.text_quality for row in probes.values()}) == 1
    good, spam, tiny = (probes[f"{name}.test/a/"] for name in ("good", "spam", "tiny"))
    news = probes["both.test/news/"]
    forum = probes["both.test/forum/"]
    assert good.quality > tiny.quality > spam.quality
    assert spam.host_prior < 0.1 < 0.25 < tiny.host_prior < 0.5
    assert news.host_prior == pytest.approx(forum.host_prior)
    assert forum.path_prior < 0.1 < 0.9 < news.path_prior


def test_drops_only_blank_texts_without_labels(spark):
    valid_rows = [
        (1, "word " * 600_000, None),
        (2, "a", "h"),
        (2, "a", "h"),
        (None, "b", "h"),
    ]
    rows = [*valid_rows, (3, None, "h"), (4, "", None), (5, " \n", "other")]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, quality string"
    )
    labels_df = create_small_dataframe(spark, [(1, None), (99, 1)], LABEL_COLUMNS)
    site_columns = {"host": col("quality"), "path": lit(None)}
    scored_df = score_quality(docs_df, labels_df, **site_columns).select(
        "doc_id", "quality", "kept"
    )
    expected = [(row[0], 0.5, True) for row in valid_rows] + [
        (i, 0.0, False) for i in (3, 4, 5)
    ]
    assert_same_rows(scored_df, expected)
    assert_same_rows(drop_low_quality(docs_df, labels_df, **site_columns), valid_rows)
