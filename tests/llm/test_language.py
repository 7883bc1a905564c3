import random

import pytest

from loadwright.frames import create_small_dataframe
from loadwright.llm.language import LanguageFilters
from tests.llm.support import documents, generate_prose
from tests.support import assert_same_rows, collect_rows

COLUMNS = "doc_id bigint, text string, lang string"


def make_synthetic_language(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice("bdklmnrstжλ") + rng.choice("aeiouéя") for _ in range(12)
    )


# Use more than eight languages so that the bitmasks span two slices.
LANGUAGES = {f"l{index:02d}": make_synthetic_language(index) for index in range(11)}


def corpus(spark, seed, num_words):
    rng = random.Random(seed)
    langs = list(LANGUAGES) * 20
    rows = [
        (i, generate_prose(rng, num_words, LANGUAGES[lang]), lang)
        for i, lang in enumerate(langs)
    ]
    return create_small_dataframe(spark, rows, COLUMNS)


@pytest.fixture(scope="module")
def filters(spark):
    return LanguageFilters.fit(corpus(spark, 0, 200), docs_per_language=15)


def test_identifies_language_of_unseen_texts(spark, filters):
    predictions = collect_rows(
        filters.identify(corpus(spark, 1, 12)).select("lang", "lang_pred", "score")
    )
    assert all(
        lang == predicted and 0.7 < score <= 1 for lang, predicted, score in predictions
    )


def test_false_positives_in_undersized_filters_do_not_inflate_scores(spark):
    small_filters = LanguageFilters.fit(corpus(spark, 0, 200), max_bytes=16_384)
    assert (
        small_filters.slices.nbytes <= 16_384
        and small_filters.false_positive_rates().min() > 0.1
    )
    rng = random.Random(2)
    unknown_lang_text = "".join(rng.choices("cfghjpqvwxyz", k=20_000))
    scores = collect_rows(
        small_filters.identify(documents(spark, [unknown_lang_text])).select("score")
    )
    assert scores[0][0] < 0.04


def test_handles_edge_case_texts_and_conflicting_columns(spark, filters):
    rng = random.Random(3)
    mixed_text = (
        generate_prose(rng, 5000, LANGUAGES["l00"])
        + generate_prose(rng, 1000, LANGUAGES["l10"]) * 400
    )
    rows = [
        (text, "old")
        for text in (None, "", " 12 + 3 = 15 … ½", mixed_text, mixed_text, "q")
    ]
    docs_df = create_small_dataframe(spark, rows, "text string, score string").coalesce(
        1
    )
    predictions = collect_rows(filters.identify(docs_df).select("lang_pred", "score"))
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in predictions[3:5]] == ["l10", "l10"]
    assert predictions[5][0] in LANGUAGES and predictions[5][1] == 0
    assert_same_rows(filters.keep_identified(docs_df, min_score=0.5), rows[3:5])


def test_breaks_ties_alphabetically_and_ignores_invalid_training_rows(spark):
    rows = [
        (1, "same", "b"),
        (2, "same", "a"),
        (3, None, "c"),
        (4, "123", "d"),
        (None, "x", None),
    ]
    tied_filters = LanguageFilters.fit(create_small_dataframe(spark, rows, COLUMNS))
    assert tied_filters.languages == ("a", "b")
    assert tied_filters.identify(documents(spark, ["SAME"])).first().lang_pred == "a"


def test_empty_training_set_predicts_undetermined(spark):
    empty_filters = LanguageFilters.fit(create_small_dataframe(spark, [], COLUMNS))
    assert collect_rows(empty_filters.identify(documents(spark, ["text"]))) == [
        (0, "text", "und", 0.0)
    ]
