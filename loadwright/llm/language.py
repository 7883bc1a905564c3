"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are stored by slot, with one bit per language, so ANDing an n-gram's slots gives a bitmask of
all matching languages. The predicted language is the one that matches the most n-grams in a text,
after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_from_arrays, struct

from loadwright.frames import column, repartition_if_small
from loadwright.llm.arrays import (
    bounded_slices,
    from_binary,
    lengths_to_offsets,
    row_sums,
    to_struct,
)
from loadwright.llm.chunks import to_strings
from loadwright.llm.frames import (
    Kernel,
    apply_kernel,
    hash_to_unit_interval,
    configure_arrow_batch_size,
    with_struct_fields,
)
from loadwright.workspace import stored

UNDETERMINED = "und"

# N-gram lengths, in UTF-8 bytes.
_NGRAM_ORDERS = (3, 4, 5)

# An n-gram is characteristic of a language if its frequency is at least one per million, which
# bounds the filter size, and at least a quarter of its highest frequency in any language.
_LEAST_RATE, _LEAST_RELATIVE_RATE = 1e-6, 0.25

# Odd multipliers for the two Bloom filter hash functions.
_HASH_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SLOTS_PER_NGRAM = 12

_NGRAM_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted per-language Bloom filters. `slices[i]` holds languages `8 * i` to `8 * i + 7`."""

    languages: tuple[str, ...]
    slices: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        docs_per_language: int = 5000,
        max_languages: int = 1024,
        max_bytes: int = 64 << 20,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "lang",
    ) -> LanguageFilters:
        """Fit on about `docs_per_language` labelled documents per language, or all if fewer exist.

        Documents are sampled by id hash. Rows with a null label or no letters contribute no
        n-grams. Filter size is capped at `max_bytes`, at the cost of more false positives.
        """
        labelled_df = docs.select(
            hash_to_unit_interval(column(id_column), 0).alias("draw"),
            column(label_column).alias("lang"),
            column(text_column).alias("text"),
        ).filter(col("lang").isNotNull())
        doc_counts = dict(
            labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(doc_counts) > max_languages:
            raise ValueError(f"more than {max_languages} languages")
        fractions = {
            lang: docs_per_language / count for lang, count in doc_counts.items()
        }
        sample_df = repartition_if_small(
            labelled_df.filter(col("draw") < _lookup_by_language(fractions)).drop(
                "draw"
            )
        )
        configure_arrow_batch_size(docs.sparkSession)
        counts_df = sample_df.mapInArrow(
            _count_ngrams, "lang string, ngram bigint, uses bigint"
        )
        counts_df = stored(
            counts_df.groupBy("ngram", "lang").agg(F.sum("uses").alias("uses"))
        )
        totals = (
            counts_df.groupBy("lang")
            .agg(F.sum("uses"), F.count("*"))
            .orderBy("lang")
            .collect()
        )

        rate = col("uses") / _lookup_by_language(
            {lang: total for lang, total, _ in totals}
        )
        min_rate = _LEAST_RELATIVE_RATE * F.max(rate).over(Window.partitionBy("ngram"))
        profiles_df = counts_df.filter(rate >= _LEAST_RATE).withColumn(
            "least", min_rate
        )
        profiles_df = profiles_df.filter(rate >= col("least"))
        languages = tuple(lang for lang, _, _ in totals)
        n_slices = max(math.ceil(len(languages) / 8), 1)
        capacity = min(
            max((n_distinct for _, _, n_distinct in totals), default=1), 1 / _LEAST_RATE
        )
        hash_bits = int(
            math.log2(
                min(2 * _SLOTS_PER_NGRAM * capacity, max(max_bytes // n_slices, 2))
            )
        )
        return cls(
            languages,
            _build_filter_slices(profiles_df, languages, (n_slices, 1 << hash_bits)),
        )

    def false_positive_rates(self) -> np.ndarray:
        """Return the estimated false positive rate of each language's Bloom filter."""
        mask_counts = np.stack(
            [np.bincount(bit_slice, minlength=256) for bit_slice in self.slices]
        )
        fill_ratios = (
            _popcounts(mask_counts).ravel()[: len(self.languages)]
            / self.slices.shape[1]
        )
        return fill_ratios ** len(_HASH_FACTORS)

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `lang_pred` and `score`, the fraction of the text's n-grams matching that language.

        Texts that are null or have no letters get `und` with a score of 0, as do all texts if no
        languages were fitted. Texts are never truncated. Ties are broken by language sort order.
        Rows are processed independently, and existing columns with either name are replaced.
        """
        result_type = "lang_pred string, score double"
        return with_struct_fields(
            docs, apply_kernel(self._kernel, column(text_column), result_type)
        )

    def keep_identified(
        self, docs: DataFrame, *, min_score: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least `min_score` in a known language, keeping them as is."""
        packed_df = docs.select(
            struct("*").alias("row"), column(text_column).alias("text")
        )
        is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        return self.identify(packed_df).filter(is_identified).select("row.*")

    def _kernel(self) -> Kernel:
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates()

        def predict(texts: pa.Array) -> pa.Array:
            texts = _sanitize_texts(texts)
            scores = np.zeros((len(texts), len(labels)))
            scores[:, :-1] = (self._claimed_shares(texts) - fp_rates) / (
                1 - fp_rates + 1e-12
            )
            scores[:, -1] = np.where(_has_letter(texts), -np.inf, np.inf)
            best_idx = scores.argmax(axis=1)
            best_score = np.where(
                best_idx < len(self.languages), scores.max(axis=1).clip(0, 1), 0
            )
            return to_struct(lang_pred=labels.take(best_idx), score=best_score)

        return predict

    def _claimed_shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams that match each language's filter."""
        hits = np.zeros((len(texts), len(self.slices), 8))
        totals = np.zeros(len(texts))
        for ngrams, text_idx in _ngrams(texts):
            first_slots, *other_slots = _slots(ngrams, self.slices.shape[1])
            rows = slice(text_idx[0], text_idx[-1] + 1)
            bin_offsets = (text_idx - text_idx[0]) << 8
            for i, bit_slice in enumerate(self.slices):
                masks = bit_slice[first_slots]
                for slots in other_slots:
                    masks &= bit_slice[slots]
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=bin_offsets[-1] + 256
                ).reshape(-1, 256)
                hits[rows, i] += _popcounts(mask_counts)
            totals[rows] += mask_counts.sum(axis=1)
        hit_rates = hits.reshape(len(texts), -1) / np.maximum(totals, 1)[:, None]
        return hit_rates[:, : len(self.languages)]


def _lookup_by_language(mapping: dict[str, float]) -> Column:
    keys = array(*map(lit, mapping)).cast("array<string>")
    values = array(*map(lit, mapping.values())).cast("array<double>")
    return map_from_arrays(keys, values)[col("lang")]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = _sanitize_texts(batch["text"].filter(pc.equal(batch["lang"], lang)))
            texts = texts.filter(_has_letter(texts))
            for row_slice in bounded_slices(texts):
                for ngrams, _ in _ngrams(texts[row_slice]):
                    unique_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    langs = pa.repeat(lang, len(counts))
                    yield pa.record_batch(
                        {"lang": langs, "ngram": unique_ngrams, "uses": counts}
                    )


def _build_filter_slices(
    profiles_df: DataFrame, languages: tuple[str, ...], shape: tuple[int, int]
) -> np.ndarray:
    """Build the filters page by page on the executors and collect only the finished pages."""
    page_size = min(shape[1], 1 << 16)

    def locate_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_idx = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for slots in _slots(batch["ngram"].to_numpy().view(np.uint64), shape[1]):
                page, offset = np.divmod(lang_idx // 8 * shape[1] + slots, page_size)
                yield pa.record_batch(
                    {"page": page, "place": offset, "bit": 1 << lang_idx % 8}
                )

    def build_page(table: pa.Table) -> pa.Table:
        masks = np.zeros(page_size, np.uint8)
        np.bitwise_or.at(
            masks, table["place"].to_numpy(), table["bit"].to_numpy().astype(np.uint8)
        )
        return pa.table({"page": table["page"][:1], "masks": [masks.tobytes()]})

    bits_df = profiles_df.select("lang", "ngram").mapInArrow(
        locate_bits, "page long, place long, bit long"
    )
    pages = np.zeros(shape, np.uint8).reshape(-1, page_size)
    for page, masks in (
        bits_df.groupBy("page")
        .applyInArrow(build_page, "page long, masks binary")
        .collect()
    ):
        pages[page] = np.frombuffer(masks, np.uint8)
    return pages.reshape(shape)


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of integer-encoded n-grams with the indices of their source texts.

    Texts are lowercased and padded with spaces, and runs of ASCII non-letters collapse to a space.
    """
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[
        [byte for byte in range(128) if chr(byte) not in string.ascii_lowercase]
    ] = ord(" ")
    data, offsets = from_binary(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    data = byte_map[data]
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = (data[1:] != ord(" ")) | (data[:-1] != ord(" "))
    keep_mask[offsets[:-1]] = True
    offsets = lengths_to_offsets(row_sums(keep_mask, offsets))
    data = np.append(data[keep_mask], np.zeros(7, np.uint8))
    for start in range(0, offsets[-1], _NGRAM_BATCH_SIZE):
        stop = min(start + _NGRAM_BATCH_SIZE, offsets[-1])
        windows = np.ndarray(stop - start, "<u8", data, start, strides=(1,)).copy()
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets.clip(start, stop)))
        remaining_bytes = offsets[1:][text_idx] - np.arange(start, stop)
        for order in _NGRAM_ORDERS:
            if (is_complete := remaining_bytes >= order).any():
                yield windows[is_complete] & ((1 << 8 * order) - 1), text_idx[
                    is_complete
                ]


def _slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    shift = 65 - n_slots.bit_length()
    return [
        (ngrams * np.uint64(factor) >> shift).view(np.int64) for factor in _HASH_FACTORS
    ]


def _popcounts(mask_counts: np.ndarray) -> np.ndarray:
    """Convert a histogram of a slice's 256 mask values into set-bit counts for its 8 bits."""
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    return mask_counts.astype(float) @ bits.astype(float)


def _sanitize_texts(texts: pa.Array) -> pa.Array:
    """Replace nulls and invalid UTF-8 bytes."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(to_strings(texts), pa.string())
    return texts.cast(pa.string()).fill_null("")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
