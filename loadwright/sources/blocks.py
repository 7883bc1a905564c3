"""Stream archives, and files that Spark cannot scan, as size-bounded text blocks.

Tasks only decompress, decode and split on line or record boundaries. The blocks are then parsed by
the same expressions as any other text.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.functions.delimited import (
    CsvDialect,
    header_length,
    complete_records_length,
)
from loadwright.functions.text import get_decode_error_handler
from loadwright.sources.archives import is_corrupt_archive_error, open_decompressed
from loadwright.storage import open_filesystem

BLOCK_BYTES = 4 << 20


def read_line_blocks(
    objects: DataFrame, encoding: str, compression: str | None
) -> DataFrame:
    """Return blocks of complete lines as `object_key`, `text` and the line offset `lines_before`.

    A corrupt object yields the blocks read so far, followed by a row with `unpack_error` set.
    """

    def read_blocks(key: str, source: bytes | str) -> Iterator[dict]:
        lines_before = 0
        try:
            for text in _align_chunks(
                _decode_chunks(key, source, encoding, compression),
                _complete_lines_length,
            ):
                yield {"text": text, "lines_before": lines_before}
                lines_before += text.count("\n")
        except Exception as error:
            if not is_corrupt_archive_error(error):
                raise
            yield {"text": "", "unpack_error": f"{type(error).__name__}: {error}"}

    return _map_objects(
        objects, read_blocks, "text string, lines_before bigint, unpack_error string"
    )


def record_blocks(
    objects: DataFrame,
    dialect: CsvDialect,
    compression: str | None,
    *,
    first_only: bool = False,
) -> DataFrame:
    """Return `object_key` and `text` blocks of complete CSV records, prefixed with the file header.

    With `first_only`, reading stops once the header is complete. A corrupt object fails the job.
    """

    def read_blocks(key: str, source: bytes | str) -> Iterator[dict]:
        header = ""
        chunks = _decode_chunks(key, source, dialect.encoding, compression)
        try:
            for text in _align_chunks(
                chunks, lambda buffer: complete_records_length(buffer, dialect)
            ):
                text = header + text
                header = header or text[: header_length(text, dialect)]
                if header:
                    yield {"text": header if first_only else text}
        except Exception as error:
            raise OSError(f"cannot unpack {key}: {error}") from error

    max_blocks = 1 if first_only else None
    return _map_objects(
        objects, lambda *args: islice(read_blocks(*args), max_blocks), "text string"
    )


def _map_objects(
    objects: DataFrame,
    read_blocks: Callable[[str, bytes | str], Iterator[dict]],
    columns_ddl: str,
) -> DataFrame:
    """Call `read_blocks` with each object's key and its location, falling back to its bytes."""
    source_column = "location" if "location" in objects.columns else "file_bytes"
    schema = StructType.fromDDL(f"object_key string, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for key, value in zip(
                batch["object_key"].to_pylist(), batch[source_column]
            ):
                for block in read_blocks(key, value.as_py() or b""):
                    buffer.append({"object_key": key, **block})
                    buffer_size += len(key) + len(block["text"])
                    if buffer_size >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return objects.select("object_key", source_column).mapInArrow(
        process_batches, schema
    )


def _decode_chunks(
    key: str, source: bytes | str, encoding: str, compression: str | None
) -> Iterator[str]:
    if isinstance(source, bytes):
        file = io.BytesIO(source)
    else:
        filesystem, path = open_filesystem(source)
        file = filesystem.open_input_file(path)
    with file:
        decompressed = open_decompressed(file, key, compression)
        chunks = iter(lambda: decompressed.read(BLOCK_BYTES), b"")
        yield from codecs.iterdecode(
            chunks, encoding, get_decode_error_handler(encoding)
        )


def _align_chunks(
    chunks: Iterable[str], complete_prefix_length: Callable[[str], int]
) -> Iterator[str]:
    """Realign text chunks to end at the boundaries reported by `complete_prefix_length`."""
    buffer = ""
    for chunk in chunks:
        if length := complete_prefix_length(buffer):
            yield buffer[:length]
        buffer = buffer[length:] + chunk
    if buffer:
        yield buffer


def _complete_lines_length(text: str) -> int:
    return text.rfind("\n") + 1
