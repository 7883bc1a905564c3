import random

import numpy as np
import pyarrow as pa
import pytest

from loadwright.frames import create_small_dataframe
from loadwright.llm.minhash import MinHash
from loadwright.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from loadwright.llm.words import build_shingle_sets, hash_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    build_shingles,
    brute_force_duplicate_groups,
)
from tests.support import assert_same_rows


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_shingle_counts_match_distinct_word_ngrams():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b c d e",
        "a a a a a a a",
        "É é x x x x É É",
    ]
    _, offsets = build_shingle_sets(*hash_words(pa.array(texts)[1:]), 5)
    assert np.diff(offsets).tolist() == [
        len(build_shingles(text)) for text in texts[1:]
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_from_packed_signatures_are_unbiased(bits):
    minhash = MinHash(bits=bits, shingle_words=1)
    starts = [start + shift for shift in (0, 50) for start in range(0, 60_000, 500)]
    hashed_words = hash_words(
        pa.array([numbered_words(start, start + 150) for start in starts])
    )
    left, right = np.split(
        minhash.pack(minhash.minima(*build_shingle_sets(*hashed_words, 1))), 2
    )
    estimates = minhash.estimate(left, right)
    assert left[0].nbytes == 256 * bits // 8
    assert np.diag(estimates).mean() == pytest.approx(0.5, abs=0.02)
    assert estimates[~np.eye(len(left), dtype=bool)].mean() == pytest.approx(
        0, abs=0.01
    )


def test_groups_match_brute_force_when_skewed_buckets_span_many_tiles(
    spark, as_if_large
):
    rng = random.Random(0)
    base_text = generate_prose(rng, 150)
    shared_prefix = generate_prose(rng, 60)
    chain = [generate_prose(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_prose(rng, 40)] * 150,
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(200)),
        *(
            f"{shared_prefix} {generate_prose(rng, rng.randint(1, 30))}"
            for _ in range(100)
        ),
        *chain,
        "Few  WORDS",
        "few words\n",
        "few words more",
        # Sharing 85 of 100 shingles is exactly at the Jaccard threshold; 84 is just below it.
        *(numbered_words(0, 104), numbered_words(0, 89)),
        *(numbered_words(500, 604), numbered_words(500, 588)),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), MinHash(0.85), tile_weight=15_000
    )
    assert_same_rows(
        groups_df, brute_force_duplicate_groups(dict(enumerate(texts)), "0.85")
    )


def test_keeps_one_row_per_group_without_truncating_long_texts(spark):
    long_text = numbered_words(0, 300_000)
    expected = [
        (1, long_text, "x"),
        (3, numbered_words(0, 200_000) + " " + numbered_words(400_000, 500_000), "x"),
        (4, "twice the same row", "x"),
        (5, None, "x"),
        (6, None, "x"),
        (7, "one id", "x"),
        (None, "twice the same row", "x"),
    ]
    duplicates = [(2, long_text + " tail", "x"), expected[2], (7, "two texts", "x")]
    docs_df = create_small_dataframe(
        spark, expected + duplicates, "doc_id int, text string, kept string"
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected)


def test_heavily_duplicated_row_is_grouped_with_its_near_duplicate(spark):
    rows = [(1, numbered_words(0, 100)), *[(2, numbered_words(0, 99))] * 5000]
    groups_df = find_near_duplicate_groups(
        create_small_dataframe(spark, rows, "doc_id int, text string")
    )
    assert_same_rows(groups_df, [(1, 96, 1, True), *[(2, 95, 1, False)] * 5000])


def test_rejects_invalid_minhash_settings():
    for settings in ({"threshold": 0}, {"hashes": 100}, {"bits": 0}):
        with pytest.raises(ValueError):
            MinHash(**settings)
