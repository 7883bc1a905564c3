"""Compress exported files into zip archives for delivery."""

from __future__ import annotations

import posixpath
import shutil
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from loadwright.storage import open_filesystem, qualify_uri

_COPY_BUFFER_BYTES = 1 << 20


def zip_files(spark: SparkSession, source_dir: str, output_dir: str) -> int:
    """Compress each file in `source_dir` to `<output_dir>/<name>.zip` and return the file count.

    Each archive has a single member with the file's base name. Tasks stream the bytes, so files
    can be any size. Archives are written to a temporary path and renamed on completion, so task
    retries are safe.
    """
    target_uri = qualify_uri(spark, output_dir)

    def zip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                _zip_file(path, target_uri)
            yield batch

    paths_df = spark.read.format("binaryFile").load(source_dir).select("path")
    return paths_df.mapInArrow(zip_partition, paths_df.schema).count()


def _zip_file(source_uri: str, target_uri: str) -> None:
    source_fs, source_path = open_filesystem(source_uri)
    target_fs, target_dir = open_filesystem(target_uri)
    name = posixpath.basename(source_path)
    temp_path = f"{target_dir}/_{name}.{uuid.uuid4().hex}"
    target_fs.create_dir(target_dir)
    # Some older tools cannot read ZIP64, so enable it only when the file size requires it.
    needs_zip64 = source_fs.get_file_info(source_path).size > zipfile.ZIP64_LIMIT // 2
    with (
        source_fs.open_input_stream(source_path, compression=None) as input_stream,
        target_fs.open_output_stream(temp_path, compression=None) as output_stream,
        zipfile.ZipFile(output_stream, "w", zipfile.ZIP_DEFLATED) as archive,
        archive.open(name, "w", force_zip64=needs_zip64) as member,
    ):
        shutil.copyfileobj(input_stream, member, _COPY_BUFFER_BYTES)
    target_fs.move(temp_path, f"{target_dir}/{name}.zip")
