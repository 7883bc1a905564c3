"""Read stored files as rows of `object_key`, `size_bytes`, `last_modified` and `file_bytes`.

This schema suits non-splittable formats, such as archives, JSON documents and multiline CSV.
Contents are read only for the objects that pass the filters, and not at all if `file_bytes` is not
selected. Files listed from a directory also have a `location`, from which the line and record
readers stream them instead.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
)

from loadwright.frames import union_all
from loadwright.functions.delimited import split_lines
from loadwright.functions.temporal import timestamp_ntz_literal
from loadwright.functions.text import decode_bytes
from loadwright.operators.joins import join_lookup
from loadwright.sources.archives import is_archive
from loadwright.sources.blocks import read_line_blocks
from loadwright.sources.lines import is_parquet_path, number_lines
from loadwright.sources.listing import list_folder
from loadwright.storage import get_uri_path
from loadwright.workspace import stored

Patterns = str | Sequence[str]
Transform = Callable[[DataFrame], DataFrame]

# An object below this size is never worth a shuffle.
MIN_SPLIT_OBJECT_BYTES = 1 << 20

_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
_WILDCARD = re.compile(r"(\*\*|\*|\?)")

# Files that Spark's text scan would skip, fail on, or decompress automatically.
_UNSCANNABLE_KEY = (
    r"(?:\A|/)[_.][^/]*\z|:|\.(?:_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zstd?)\z"
)


def read_objects(
    spark: SparkSession, root: str, prefixes: str | Sequence[str] = ""
) -> DataFrame:
    """Read the objects under the given prefixes from a `.parquet` object table or a directory.

    Files in a directory are keyed by their relative path, and `last_modified` is in UTC.
    """
    if not is_parquet_path(root):
        return list_folder(spark, root, as_list(prefixes))
    matches_prefix = reduce(or_, map(col("object_key").startswith, as_list(prefixes)))
    return spark.read.parquet(root).filter(matches_prefix)


def read_matching(spark: SparkSession, root: str, patterns: Patterns) -> DataFrame:
    """Read the objects that match any glob pattern, listing only the patterns' literal prefixes.

    `*` matches any characters except a slash, `**` also matches slashes, and `?` matches a single
    non-slash character.
    """
    prefixes = [_WILDCARD.split(pattern)[0] for pattern in as_list(patterns)]
    return read_objects(spark, root, prefixes).filter(
        reduce(or_, map(_key_matches_glob, as_list(patterns)))
    )


def read_paths(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List the files that Spark's readers discover at the given paths, keyed by full path."""
    files = spark.read.load(as_list(paths), "binaryFile")
    location = _decode_uri("_metadata.file_path")
    listing = files.select(_extract_path(location), "length", location)
    return stored(listing.toDF("object_key", "size_bytes", "location"))


def select_objects(
    objects: DataFrame, prefix: str = "", suffixes: str | Sequence[str] = ""
) -> DataFrame:
    """Filter to the objects under a prefix, at any depth, whose key ends in one of the suffixes."""
    key = col("object_key")
    suffix_list = as_list(suffixes) or [""]
    return objects.filter(
        key.startswith(prefix) & reduce(or_, map(key.endswith, suffix_list))
    )


def repeat_per_matching_pattern(df: DataFrame, patterns: Patterns) -> DataFrame:
    """Emit the rows of already matched objects once per pattern that they match."""
    if len(as_list(patterns)) == 1:
        return df
    match_count = sum(_key_matches_glob(pattern).cast("int") for pattern in patterns)
    return df.select(inline(array_repeat(struct("*"), match_count)))


def list_objects(
    objects: DataFrame,
    prefix: str = "",
    suffixes: str | Sequence[str] = "",
    *,
    within_hours: float = 0,
    now: dt.datetime | None = None,
) -> DataFrame:
    """List the non-empty objects without reading their contents.

    If `within_hours` is positive, keep only those modified strictly after `now` (UTC) minus that
    many hours.
    """
    listing = select_objects(objects, prefix, suffixes).filter(col("size_bytes") > 0)
    if within_hours > 0:
        cutoff = (now or dt.datetime.now(dt.timezone.utc)) - dt.timedelta(
            hours=within_hours
        )
        listing = listing.filter(col("last_modified") > timestamp_ntz_literal(cutoff))
    return listing.drop("file_bytes", "location")


def object_text(encoding: str = "utf-8") -> Column:
    """Decode an object's contents as text."""
    return decode_bytes(col("file_bytes"), encoding)


def make_object_splitter(
    objects: DataFrame, encoding: str, compression: str | None
) -> Callable[[Transform, Transform], DataFrame]:
    """Measure the objects and return `split_objects(to_blocks, to_rows)` to split them into rows.

    `to_rows` receives DataFrames with `object_key` and `text`. Uncompressed objects from a Parquet
    table stay in the JVM; archives and files from a directory go through `to_blocks` first. If an
    object exceeds the average bytes per core, its task only splits it, and its rows are then
    repartitioned across all cores to avoid skew. The rows of the other objects are not shuffled.
    """
    parallelism = objects.sparkSession.sparkContext.defaultParallelism
    size = col("size_bytes")
    has_location = "location" in objects.columns
    is_streamed = lit(has_location) | is_archive(col("object_key"), compression)
    total_size, max_size, any_streamed = objects.agg(
        F.sum(size), F.max(size), F.max(is_streamed)
    ).first()
    skew_threshold = max((total_size or 0) // parallelism, MIN_SPLIT_OBJECT_BYTES)
    is_large = coalesce(size > skew_threshold, lit(False))

    def read_rows(
        files: DataFrame, to_blocks: Transform, to_rows: Transform
    ) -> DataFrame:
        if has_location:
            return to_rows(
                to_blocks(
                    files.drop("file_bytes").repartition(parallelism, "object_key")
                )
            )
        plain_rows = to_rows(
            files.filter(~is_streamed).withColumn("text", object_text(encoding))
        )
        return (
            plain_rows.union(to_rows(to_blocks(files.filter(is_streamed))))
            if any_streamed
            else plain_rows
        )

    def split_objects(to_blocks: Transform, to_rows: Transform) -> DataFrame:
        if (max_size or 0) <= skew_threshold:
            return read_rows(objects, to_blocks, to_rows)
        repartitioned = read_rows(
            objects.filter(is_large), to_blocks, to_rows
        ).repartition(parallelism)
        return read_rows(objects.filter(~is_large), to_blocks, to_rows).union(
            repartitioned
        )

    return split_objects


def read_object_lines(objects: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Return `object_key`, `line_no` (1-based) and `line` for each line of uncompressed objects."""
    return decompress_lines(objects, encoding, None)[0]


def decompress_lines(
    objects: DataFrame,
    encoding: str = "utf-8",
    compression: str | None = "infer",
    *,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered lines, and the objects with an `unpack_error`, which yield no lines.

    Each archive is decompressed once, into blocks in the shared directory. With `strict`, a corrupt
    archive fails the job. Spark scans uncompressed files from a directory natively, splitting large
    ones across tasks.
    """
    line_dfs = []
    error_dfs = [
        objects.selectExpr("object_key", "string(null) AS unpack_error").limit(0)
    ]

    def read_valid_blocks(files: DataFrame) -> DataFrame:
        blocks = stored(read_line_blocks(files, encoding, compression))
        error_dfs.append(blocks.select("object_key", "unpack_error").dropna())
        if strict and (first_error := error_dfs[-1].first()):
            raise OSError(
                f"cannot unpack {first_error.object_key}: {first_error.unpack_error}"
            )
        return join_lookup(
            blocks, error_dfs[-1].select("object_key"), ["object_key"], "left_anti"
        )

    if "location" in objects.columns and "\r\n".encode(encoding) == b"\r\n":
        key = col("object_key")
        is_scannable = ~is_archive(key, compression) & ~key.rlike(_UNSCANNABLE_KEY)
        line_dfs += _scan_lines(objects.filter(is_scannable), encoding)
        objects = objects.filter(~is_scannable)
    if not line_dfs or not objects.isEmpty():
        line_dfs.append(
            make_object_splitter(objects, encoding, compression)(
                read_valid_blocks, _explode_numbered_lines
            )
        )
    return union_all(line_dfs), union_all(error_dfs)


def as_list(texts: str | Sequence[str]) -> list[str]:
    """Normalize one or more paths, prefixes or patterns to a list."""
    return [texts] if isinstance(texts, str) else list(texts)


def _explode_numbered_lines(texts: DataFrame) -> DataFrame:
    line_offset = col("lines_before") if "lines_before" in texts.columns else lit(0)
    first_line_no = (line_offset.cast("bigint") + 1).alias("first_no")
    lines = texts.select(
        "object_key", first_line_no, posexplode(split_lines(col("text")))
    )
    return lines.selectExpr("object_key", "first_no + pos AS line_no", "col AS line")


def _scan_lines(files: DataFrame, encoding: str) -> list[DataFrame]:
    """Read files with Spark's text scan, collecting the paths that it needs to plan its splits."""
    root = left("location", length("location") - length("object_key"))
    scans = []
    for root_uri, locations in (
        files.groupBy(root).agg(collect_set("location")).collect()
    ):
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in locations
        ]
        scan = files.sparkSession.read.text(
            escaped_paths, lineSep="\n", recursiveFileLookup=True
        )
        key = substr(
            _extract_path(_decode_uri("file_name")),
            lit(len(get_uri_path(root_uri)) + 1),
        )
        lines = number_lines(scan, key, keep_mark=True)
        decoded = lines.withColumn("raw_line", decode_bytes(col("raw_line"), encoding))
        scans.append(decoded.toDF("object_key", "line_no", "line"))
    return scans


def _decode_uri(uri_column: str) -> Column:
    return url_decode(replace(uri_column, lit("+"), lit("%2B")))


def _extract_path(location: Column) -> Column:
    return regexp_replace(location, r"\A[^/]*+(?://[^/]*+)?", "")


def _key_matches_glob(pattern: str) -> Column:
    tokens = _WILDCARD.split(pattern)
    regex = "".join(_WILDCARDS.get(token) or re.escape(token) for token in tokens)
    return col("object_key").rlike(rf"(?s)\A{regex}\z")
