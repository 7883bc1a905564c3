"""Byte-level BPE using dynamic programming over prefixes.

Every prefix of a BPE encoding is itself a valid encoding, and a token sequence is valid if and only
if every adjacent pair is compatible, meaning its bytes encode to the same two tokens. So among the
tokens that are suffixes of a byte prefix, exactly one is compatible with the last token of the
preceding bytes. Storing that token for every prefix produces the same ids as rank-ordered merging,
in linear time, and supports appends and edits without re-encoding the whole text.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from loadwright.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    to_binary,
    to_lists,
    to_struct,
)
from loadwright.llm.chunks import SPLIT_PATTERN, TOKEN_ID, ChunkCache
from loadwright.llm.frames import Kernel, apply_kernel
from loadwright.storage import read_small_text

_MAX_CACHED_PAIRS = 300_000


class Vocabulary:
    """A BPE vocabulary: token ranks and the merge rule that produces each token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) > 1:
                pair = self._halves[rank] = self._last_merge(token)
                self._merged[pair] = rank

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in read_small_text(path).splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Merges next to the token boundary are undone in reverse order. At each step, no merge across
        the boundary may take priority over the one undone. Rank ties go to the leftmost merge.
        """
        pair_to_rank = self._merged
        rank_to_pair = self._halves
        rank_limit = math.inf
        while pair_to_rank.get((left, right), rank_limit) >= rank_limit:
            if right in rank_to_pair and (right >= left or left not in rank_to_pair):
                rank_limit = right + 1
                right = rank_to_pair[right][0]
            elif left in rank_to_pair:
                rank_limit, left = left, rank_to_pair[left][1]
            else:
                return True
        return False

    def endings(self) -> dict[bytes, tuple[tuple[int, int], ...]]:
        """Map each token prefix to its suffixes that are tokens, as (id, size), longest first."""
        prefixes = {
            token[:size] for token in self.ranks for size in range(1, len(token) + 1)
        }
        suffix_tokens = {b"": ()}
        for prefix in sorted(prefixes, key=len):
            suffix = prefix[1:]
            while suffix not in suffix_tokens:
                suffix = suffix[1:]
            exact_match = (
                ((self.ranks[prefix], len(prefix)),) if prefix in self.ranks else ()
            )
            suffix_tokens[prefix] = exact_match + suffix_tokens[suffix]
        return suffix_tokens

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """Return the pair of token ids that merges into `token`, given the merges known so far."""
        for split in range(1, len(token)):
            left = self.ranks.get(token[:split])
            right = self.ranks.get(token[split:])
            is_left_known = split == 1 or left in self._halves
            is_right_known = split == len(token) - 1 or right in self._halves
            if is_left_known and is_right_known and self.stay_apart(left, right):
                return left, right
        raise ValueError(f"no merge of earlier tokens makes {token!r}")


class PrefixEncoder:
    """An incremental BPE encoder that stores the last token of each prefix of its text."""

    def __init__(self, vocabulary: Vocabulary):
        self._stay_apart = vocabulary.stay_apart
        self._endings = vocabulary.endings()
        self._longest = max(map(len, vocabulary.ranks))
        self._fits: dict[int, bool] = {}
        self._text = b""
        # DP table with one entry per prefix: its last token id, that token's size, and the size of
        # its longest suffix that is also a token prefix.
        self._table = [(-1, 0, 0)]

    def ids(self) -> list[int]:
        """Return the token ids of the current text."""
        table, end, ids = self._table, len(self._text), []
        while end:
            token, size, _ = table[end]
            ids.append(token)
            end -= size
        ids.reverse()
        return ids

    def append(self, suffix: bytes) -> None:
        """Append to the text, at a cost that depends only on the new bytes."""
        self._text += suffix
        self._fill(len(self._text))

    def reset(self, text: bytes) -> None:
        """Set a new text, reusing the table entries for the common prefix."""
        common_length = 0
        for old, new in zip(self._text, text):
            if old != new:
                break
            common_length += 1
        del self._table[common_length + 1 :]
        self._text = text
        self._fill(len(text))

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace `text[start:end]` and return the number of recomputed prefixes.

        An entry depends only on earlier entries within the maximum token length. Once that many
        consecutive entries are unchanged by the edit, all remaining entries are reused.
        """
        old_entries = self._table[end + 1 :]
        del self._table[start + 1 :]
        self._text = self._text[:start] + replacement + self._text[end:]
        self._fill(start + len(replacement))
        recomputed = unchanged = 0
        while recomputed < len(old_entries) and unchanged < self._longest:
            self._fill(len(self._table))
            unchanged = (
                unchanged + 1 if self._table[-1] == old_entries[recomputed] else 0
            )
            recomputed += 1
        self._table += old_entries[recomputed:]
        return len(replacement) + recomputed

    def _fill(self, length: int) -> None:
        """Compute the missing table entries for prefixes of up to `length` bytes."""
        text = self._text
        table = self._table
        suffix_tokens = self._endings
        pair_cache = self._fits
        start = len(table) - 1 - table[-1][2]
        for end in range(len(table), length + 1):
            while (candidates := suffix_tokens.get(text[start:end])) is None:
                start += 1
            for token, size in candidates:
                if size == end:
                    break
                prev_token = table[end - size][0]
                pair_key = prev_token << 32 | token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        prev_token, token
                    )
                if is_valid:
                    break
            table.append((token, size, end - start))


def encode(text: Column, vocabulary: Vocabulary, *, packed: bool = False) -> Column:
    """Encode text as token ids, pre-tokenizing with `SPLIT_PATTERN`.

    Returns an `array<int>` or, if `packed`, a binary of little-endian 32-bit integers. There are
    no special tokens. Null and empty texts produce no ids. Text is never truncated, and encoding
    time is linear in its length.
    """
    return apply_kernel(
        partial(_make_encode_kernel, vocabulary, packed), text, _ids_type(packed)
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, accepting either output format of `encode`.

    A null or empty list decodes to empty bytes. A null or unknown id decodes to U+FFFD.
    """
    return apply_kernel(partial(_make_decode_kernel, vocabulary), ids, "binary")


def round_trip(text: Column, vocabulary: Vocabulary, *, packed: bool = False) -> Column:
    """Encode and decode text, returning a struct of `token_ids` and the `decoded` bytes.

    This uses one Python process per task, whereas separate `encode` and `decode` calls use two.
    """

    def make_kernel() -> Kernel:
        to_ids = _make_encode_kernel(vocabulary, packed)
        to_bytes = _make_decode_kernel(vocabulary)
        return lambda texts: to_struct(
            token_ids=(ids := to_ids(texts)), decoded=to_bytes(ids)
        )

    return apply_kernel(
        make_kernel, text, f"token_ids {_ids_type(packed)}, decoded binary"
    )


def _ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _make_encode_kernel(vocabulary: Vocabulary, packed: bool) -> Kernel:
    """Build the encode kernel. Uncached chunks arrive sorted, so most pieces reuse a prefix."""
    encoder = PrefixEncoder(vocabulary)
    pretokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_chunks(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = [], [0]
        for chunk in chunks:
            for piece in pretokenize(chunk):
                encoder.reset(piece.encode())
                ids += encoder.ids()
            offsets.append(len(ids))
        return np.array(ids, TOKEN_ID), np.diff(offsets)

    cache = ChunkCache(encode_chunks)
    return lambda texts: (to_binary if packed else to_lists)(*cache.encode(texts))


def _make_decode_kernel(vocabulary: Vocabulary) -> Kernel:
    tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (
        max(vocabulary.ranks.values()) + 2
    )
    for token, rank in vocabulary.ranks.items():
        tokens[rank] = token
    token_bytes = pa.array(tokens, pa.binary())
    unknown_id = len(tokens) - 1

    def decode_batch(batch: pa.Array) -> pa.Array:
        if pa.types.is_nested(batch.type):
            flat_ids = batch.flatten().fill_null(-1).to_numpy()
            offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        else:
            flat_ids, offsets = from_binary(batch, TOKEN_ID)
        indices = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        data, token_offsets = from_binary(token_bytes.take(indices))
        return to_binary(data, token_offsets[offsets])

    return decode_batch
