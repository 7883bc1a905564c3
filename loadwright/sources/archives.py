"""Open compressed objects as streams."""

from __future__ import annotations

import bz2
import gzip
import lzma
import zipfile
import zlib
from functools import reduce
from operator import or_
from typing import BinaryIO

from pyspark.sql import Column
from pyspark.sql.functions import lit

# Maps file extensions to compression formats.
COMPRESSION_BY_SUFFIX = {".gz": "gzip", ".bz2": "bzip2", ".zip": "zip"}

_CORRUPT_ARCHIVE_ERRORS = (
    EOFError,
    ValueError,
    RuntimeError,
    gzip.BadGzipFile,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


def is_archive(object_key: Column, compression: str | None) -> Column:
    """Return a boolean column indicating whether an object needs decompression.

    `compression` is `gzip`, `bzip2`, `zip` (single member), None, or `infer` to detect the format
    from the object key's extension.
    """
    if compression not in (None, "infer", *COMPRESSION_BY_SUFFIX.values()):
        raise ValueError(f"unknown compression: {compression}")
    if compression == "infer":
        return reduce(or_, map(object_key.endswith, COMPRESSION_BY_SUFFIX))
    return lit(compression is not None)


def open_decompressed(
    file: BinaryIO, object_key: str, compression: str | None
) -> BinaryIO:
    """Return a decompressed stream for a seekable file.

    An empty file yields an empty stream regardless of the compression format.
    """
    if compression == "infer":
        compression = COMPRESSION_BY_SUFFIX.get("".join(object_key.rpartition(".")[1:]))
    if compression is None or not file.read(1):
        return file
    file.seek(0)
    return {"gzip": gzip.open, "bzip2": bz2.open, "zip": _open_single_member}[
        compression
    ](file)


def is_corrupt_archive_error(error: Exception) -> bool:
    """Return whether `error` indicates a corrupt archive rather than a retryable storage error."""
    return (
        isinstance(error, _CORRUPT_ARCHIVE_ERRORS)
        or str(error) == "Invalid data stream"
    )


def _open_single_member(file: BinaryIO) -> BinaryIO:
    archive = zipfile.ZipFile(file)
    members = [member for member in archive.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise ValueError(f"expected one member, found {len(members)}")
    return archive.open(members[0])
