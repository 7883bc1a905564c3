"""Read and write token ids as Arrow stream files that a training loop can memory-map.

A directory contains one file per shard and a Parquet `manifest` that lists them. Documents are
concatenated in id order and packed into fixed-length sequences; only the last sequence of a shard
is padded. Each row of a file is one sequence:

- `input_ids` and `attention_mask`: fixed-size lists; the mask is false on padding;
- `doc_ids` and `doc_ends`: the documents that end in the sequence and their exclusive end offsets.

Each task attempt writes its own file, and only successful attempts are committed to the manifest,
so a lost executor at worst leaves an orphan file that is never read.
"""

from __future__ import annotations

import itertools
import json
import math
import os
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from loadwright.frames import column
from loadwright.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from loadwright.llm.chunks import TOKEN_ID, ChunkCache, to_strings
from loadwright.llm.frames import configure_arrow_batch_size
from loadwright.storage import open_filesystem, qualify_uri, read_small_text

SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = "shard bigint, file string, n_sequences bigint, n_tokens bigint, batch_offsets array<bigint>"
_STRINGS_PER_CALL = 512


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    docs_per_shard: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, write them in ascending id order and return the manifest.

    `tokenizer_path` is a JSON file in the `tokenizers` format. `end_id` is appended to each
    document. No other special tokens are added, and special token strings in the input are encoded
    as plain text. Token ids are stored as uint16 if they all fit, otherwise as uint32.

    A null or empty text yields only `end_id`; long texts span sequences without truncation.
    Null ids sort first. Rows with duplicate ids are all written, ordered by a hash of their text.
    Other columns are ignored. Empty input writes no shards. Fails if a manifest already exists.
    """
    spark = docs.sparkSession
    directory, tokenizer_json = qualify_uri(spark, directory), read_small_text(
        tokenizer_path
    )
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.uint16 if max_token_id < 1 << 16 else np.uint32

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encode = _make_text_encoder(tokenizer_json)
        filename = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}.arrows"
        filesystem, path = open_filesystem(f"{directory}/{filename}")
        filesystem.create_dir(posixpath.dirname(path))
        with filesystem.open_output_stream(path) as sink:
            packer = _SequencePacker(sink, sequence_length, id_type)
            for batch in itertools.chain([first_batch], batches):
                for row_slice in bounded_slices(batch["text"]):
                    token_ids, offsets = encode(batch["text"][row_slice])
                    terminated_ids = np.insert(token_ids, offsets[1:], end_id)
                    packer.add(
                        batch["doc_id"][row_slice], terminated_ids, np.diff(offsets) + 1
                    )
            summary = packer.close()
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "file": filename, **summary}]
        )

    df = docs.select(
        column(id_column).cast("bigint").alias("doc_id"),
        column(text_column).alias("text"),
    )
    n_shards = max(
        math.ceil(df.count() / docs_per_shard), spark.sparkContext.defaultParallelism
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = df.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    configure_arrow_batch_size(spark)
    sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{directory}/manifest"
    )
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest and add `first_token`, the total token count of all preceding shards."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    return manifest.withColumn("first_token", running_total - col("n_tokens"))


def read_documents(
    spark: SparkSession, directory: str, *, packed: bool = False
) -> DataFrame:
    """Read token files as `doc_id`, `start` and `token_ids`, including the end-of-document token.

    `start` is the document's global token offset. `token_ids` is an `array<int>` or, if
    `packed`, a binary column of little-endian 32-bit integers.
    """
    directory = qualify_uri(spark, directory)
    to_arrow, ids_type = (to_binary, "binary") if packed else (to_lists, "array<int>")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            start = entry["first_token"]
            with TokenFile(
                f"{directory}/{entry['file']}", entry["batch_offsets"]
            ) as file:
                for doc_ids, token_ids, offsets in file.documents():
                    columns = [
                        doc_ids,
                        start + offsets[:-1],
                        to_arrow(token_ids, offsets),
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "token_ids"])
                    start += len(token_ids)

    manifest = read_manifest(spark, directory)
    schema = f"doc_id bigint, start bigint, token_ids {ids_type}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_shards, schema
    )


class TokenFile:
    """Random-access reader for a shard's sequences. Local files are memory-mapped (zero-copy)."""

    def __init__(self, location: str, batch_offsets: Sequence[int]):
        filesystem, path = open_filesystem(location)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._file = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self._batch_offsets = batch_offsets

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error) -> None:
        self._file.close()

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at a zero-based index."""
        if index < 0:
            raise IndexError(index)
        batch_index, row = divmod(index, SEQUENCES_PER_BATCH)
        batch = self._batch_at(self._batch_offsets[batch_index])
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (document ids, token ids, token offsets)."""
        pending: list[np.ndarray] = []
        for batch in map(self._batch_at, self._batch_offsets):
            input_ids = batch["input_ids"]
            ends = batch["doc_ends"]
            row_starts = (
                ends.value_parent_indices().to_numpy() * input_ids.type.list_size
            )
            ends = sum(map(len, pending)) + row_starts + ends.flatten().to_numpy()
            pending.append(input_ids.flatten().to_numpy())
            if len(ends):
                buffer = np.concatenate(pending).astype(TOKEN_ID)
                yield batch["doc_ids"].flatten(), buffer[: ends[-1]], np.append(0, ends)
                pending = [buffer[ends[-1] :]]

    def _batch_at(self, offset: int) -> pa.RecordBatch:
        self._file.seek(offset)
        return pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)


class _SequencePacker:
    """Packs consecutive documents into fixed-length token sequences and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: type):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._sink, self._length = sink, length
        self._writer = pa.ipc.new_stream(sink, self._schema)
        self._ids = np.zeros(0, id_type)
        self._ends = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._n_tokens, self._batch_offsets = 0, []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ends = np.append(self._ends, len(self._ids) + np.cumsum(lengths))
        self._ids = np.append(self._ids, token_ids.astype(self._ids.dtype))
        while len(self._ids) >= SEQUENCES_PER_BATCH * self._length:
            self._write(SEQUENCES_PER_BATCH * self._length)

    def close(self) -> dict:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()
        return {
            "n_sequences": math.ceil(self._n_tokens / self._length),
            "n_tokens": self._n_tokens,
            "batch_offsets": self._batch_offsets,
        }

    def _write(self, n_tokens: int) -> None:
        length = self._length
        padded = np.pad(self._ids[:n_tokens], (0, -n_tokens % length))
        row_offsets = np.searchsorted(
            self._ends, np.arange(0, len(padded) + 1, length), "right"
        )
        n_complete_docs = row_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(padded, length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < n_tokens, length
            ),
            to_lists(self._doc_ids[:n_complete_docs], row_offsets),
            to_lists(
                ((self._ends[:n_complete_docs] - 1) % length + 1).astype(np.int32),
                row_offsets,
            ),
        ]
        batch = pa.record_batch(columns, schema=self._schema)
        self._writer.write_batch(batch)
        self._batch_offsets.append(
            self._sink.tell() - pa.ipc.get_record_batch_size(batch)
        )
        self._ids, self._doc_ids = self._ids[n_tokens:], self._doc_ids[n_complete_docs:]
        self._ends = self._ends[n_complete_docs:] - n_tokens
        self._n_tokens += n_tokens


def _make_text_encoder(
    tokenizer_json: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts as token ids and offsets."""
    # Each task has one core, and every extra thread would allocate its own heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_strings(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        token_ids, offsets = [], [0]
        for batch in itertools.batched(strings, _STRINGS_PER_CALL):
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                token_ids += encoding.ids
                offsets.append(len(token_ids))
        return np.array(token_ids, TOKEN_ID), np.diff(offsets)

    def encode_unchunked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, lengths = encode_strings(to_strings(texts))
        return token_ids, lengths_to_offsets(lengths)

    return (
        ChunkCache(encode_strings).encode
        if _supports_chunked_encoding(tokenizer_json)
        else encode_unchunked
    )


def _supports_chunked_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding a text in chunks yields the same ids as encoding it whole."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and all(token["special"] for token in config["added_tokens"])
    )
