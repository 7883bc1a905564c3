"""A tokenization cache that encodes each distinct word once.

The standard pre-tokenization pattern of byte-level tokenizers never matches across a boundary from
a visible character to whitespace, or from a letter to a non-letter. Text can therefore be split at
these boundaries without changing its token ids, and most of the resulting chunks are cache hits.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadwright.llm.arrays import from_binary, lengths_to_offsets, take_rows, to_binary

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Operators exchange token ids as little-endian 32-bit integers.
TOKEN_ID = np.dtype("<i4")

# Maps strings to their concatenated token ids and the token count of each string.
StringEncoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return f"{(directory or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    raw = texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


class ChunkCache:
    """A memory-bounded cache around an encoder that pre-tokenizes with `SPLIT_PATTERN`."""

    def __init__(self, encode: StringEncoder, max_bytes: int = 48 << 20):
        self._encode, self._max_bytes = encode, max_bytes
        self._chunks = pa.array([], pa.binary())
        self._ids = np.zeros(0, TOKEN_ID)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets. Null texts are treated as empty."""
        data, text_offsets = from_binary(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = to_binary(data, chunk_offsets).dictionary_encode()
        slots = self._slots(chunks.dictionary)[chunks.indices.to_numpy()]
        ids, offsets = take_rows(self._ids, self._offsets, slots)
        self._shrink()
        return ids, offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _slots(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache slot. Cache misses are encoded in sorted order and added."""
        positions = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        slots = np.full(len(distinct_chunks), -1)
        slots[positions[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        misses = misses[pc.sort_indices(distinct_chunks.take(misses)).to_numpy()]
        slots[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = distinct_chunks.take(misses)
        ids, lengths = self._encode(to_strings(new_chunks))
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._offsets = np.concatenate(
            [self._offsets[:-1], len(self._ids) + lengths_to_offsets(lengths)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return slots

    def _shrink(self) -> None:
        """Evict the newer half while over capacity. Frequent chunks appear early, so they stay."""
        while (
            self._chunks.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self._max_bytes
        ):
            new_size = len(self._chunks) // 2
            self._chunks, self._offsets = (
                self._chunks[:new_size],
                self._offsets[: new_size + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk boundary offsets. Only ASCII is classified; ambiguous boundaries are skipped."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data > ord(" ")
    for byte in _MULTIBYTE_SPACE_BYTES:
        is_visible[1:] &= data[:-1] != byte
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_non_letter = (data < 0x80) & ~is_letter
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_non_letter[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
