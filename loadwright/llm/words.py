"""Word counting, hashing and shingling. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from loadwright.llm.arrays import (
    unique_per_row,
    from_binary,
    lengths_to_offsets,
    ranges,
    row_sums,
    splitmix64_mix,
)

WORD = r"[^\x20\x09-\x0D]+"

_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("bigint")


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, with per-text offsets."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = parts.flatten().cast(pa.binary())
    is_word = np.diff(from_binary(words)[1]) > 0
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    counts = row_sums(is_word, parts.offsets.to_numpy())
    return hashes[encoded.indices.to_numpy()[is_word]], lengths_to_offsets(counts)


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, with offsets.

    A text shorter than `width` words yields a single shingle, and a text with no words yields none.
    """
    lengths = np.diff(offsets)
    # Zero-pad each text so that short texts still fill one shingle.
    padded_offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[ranges(padded_offsets[:-1], lengths)] = word_hashes
    shingles = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(width):
        shingles *= _SHINGLE_BASE
        shingles += padded[position : position + len(shingles)]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingle_hashes = splitmix64_mix(shingles[ranges(padded_offsets[:-1], counts)])
    return unique_per_row(shingle_hashes, lengths_to_offsets(counts))
