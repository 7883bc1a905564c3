"""Synthetic texts and vectors, and brute-force reference implementations for operator tests."""

from __future__ import annotations

import itertools
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadwright.frames import create_small_dataframe

# Synthetic edge cases for tokenization and text encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "It's they'LL we've 'tis x's'd",
    "a  b   c\n\nd \n e\r\nf\t\tg ",
    "no\u00a0 break\u2003 em\u3000\n\u3000 wide\u0085 next\u1680 \u180e x\x1c \x1f y",
    "naïve façade Größe ñandú à é ß 3.14, 1e-9 №5 ½",
    "日本語のテキスト、そして。 한국어 текст ελληνικά עברית 🙂🙃 e\u0301",
    "<|endoftext|> # ## \x00 \ufffd",
    "a" * 3000,
    "ab" * 999 + " " * 500 + "!" * 700,
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(
    rng: random.Random, num_words: int, syllables: str = "ta ne ri so mu ka le di"
) -> str:
    """Generate sentences of random words built from `syllables`."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = (
        " ".join(batch).capitalize() + "." for batch in itertools.batched(words, 11)
    )
    return " ".join(sentences)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def embeddings(spark: SparkSession, vectors: Iterable) -> DataFrame:
    """Create an embeddings DataFrame with sequential `vec_id` values starting at 0."""
    rows = [
        (i, None if vector is None else list(vector))
        for i, vector in enumerate(vectors)
    ]
    return create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def read_column_by_id(data_dir: str, table_name: str, column_name: str) -> dict:
    """Read a column into a dict keyed by the IDs in the table's first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def build_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the minimum ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            smaller, larger = sorted((components[left], components[right]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(
    texts: Mapping[int, str | None], threshold: str
) -> list[tuple]:
    """Group near-duplicates by Jaccard similarity, comparing all pairs that share a shingle.

    Return (ID, shingle count, component ID, keep flag) for each document.
    """
    shingle_sets = {i: build_shingles(text) for i, text in texts.items()}
    inverted_index = defaultdict(set)
    for i, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].add(i)
    min_similarity = Fraction(threshold)
    edges = [
        (i, j)
        for i, doc_shingles in shingle_sets.items()
        for j in set().union(*(inverted_index[shingle] for shingle in doc_shingles))
        if i < j
        and len(doc_shingles & shingle_sets[j])
        >= min_similarity * len(doc_shingles | shingle_sets[j])
    ]
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in find_connected_components(shingle_sets, edges).items()
    ]


def pairwise_cosine_similarity(vectors: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix, with -inf on the diagonal to exclude self-matches."""
    norms = np.linalg.norm(vectors, axis=1)
    similarities = vectors @ vectors.T / np.outer(norms, norms)
    np.fill_diagonal(similarities, -np.inf)
    return similarities
