"""Column functions for decoding, trimming, tokenizing and formatting text."""

from __future__ import annotations

import codecs
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    substr,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

# A word is a run of Unicode letters, Unicode numbers, underscores and ASCII apostrophes.
WORD_CHARACTERS = r"\p{L}\p{N}_'"


def decode_bytes(data: Column, encoding: str = "utf-8") -> Column:
    """Decode a binary column using any encoding that Python supports.

    Invalid bytes become the replacement character. `ascii` drops them instead, which makes
    mixed-encoding feeds comparable. UTF-8 and all single-byte encodings are decoded in the JVM.
    """
    codec = codecs.lookup(encoding).name
    as_utf8 = data.cast("string")
    if codec == "utf-8":
        return make_valid_utf8(as_utf8)
    if (characters := _single_byte_characters(codec)) is None:
        return _apply_arrow_udf(
            lambda value: value.decode(codec, "replace"), data, pa.string()
        )
    text = decode(data, "ISO-8859-1")
    translations = {
        chr(byte): char for byte, char in enumerate(characters) if char != chr(byte)
    }
    if codec == "ascii":
        text = regexp_replace(text, r"[^\x00-\x7F]+", "")
    elif translations:
        text = translate(text, "".join(translations), "".join(translations.values()))
    if any(map(str.isascii, translations)):
        return text
    return when(_is_ascii(as_utf8), as_utf8).otherwise(text)


def is_valid_encoding(data: Column, encoding: str) -> Column:
    """Return whether the bytes are valid in the given encoding."""
    codec = codecs.lookup(encoding).name

    def is_decodable(value: bytes) -> bool:
        return value.decode(codec, "ignore") == value.decode(codec, "replace")

    if codec == "utf-8":
        return is_valid_utf8(data.cast("string"))
    if (characters := _single_byte_characters(codec)) is None:
        return _apply_arrow_udf(is_decodable, data, pa.bool_())
    unmapped = "".join(
        rf"\x{byte:02X}" for byte, char in enumerate(characters) if char == "\ufffd"
    )
    return ~decode(data, "ISO-8859-1").rlike(f"[{unmapped}]") if unmapped else lit(True)


def get_decode_error_handler(encoding: str) -> str:
    """Return the name of the Python codec error handler that matches `decode_bytes`."""
    return "ignore" if codecs.lookup(encoding).name == "ascii" else "replace"


def strip_bom(text: Column) -> Column:
    """Remove a single leading byte order mark (BOM)."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def mask_non_ascii(text: Column) -> Column:
    """Replace each non-ASCII code point with a question mark."""
    return when(_is_ascii(text), text).otherwise(
        regexp_replace(text, r"[^\x00-\x7F]", "?")
    )


def replace_line_breaks(text: Column) -> Column:
    """Replace each line feed and carriage return with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def add_prefix(text: Column, prefix: str) -> Column:
    """Prepend a literal prefix to the text."""
    return concat(lit(prefix), text)


def strip_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. `trim` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces, tabs and carriage returns."""
    return text.rlike(r"\A[ \t\r]*+\z")


def words(text: Column) -> Column:
    """Tokenize text into an array of words, preserving order and case."""
    return regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0)


def format_sequence_number(number: Column, width: int = 4) -> Column:
    """Return the last `width` digits of a number, zero-padded: 10007 becomes `0007`."""
    return right(concat(lit("0" * width), number.cast("string")), lit(width))


def _single_byte_characters(codec: str) -> list[str] | None:
    """Return the character for each byte value, or None for a multi-byte encoding."""
    decoder = codecs.getincrementaldecoder(codec)
    characters = [decoder("replace").decode(bytes([byte])) for byte in range(256)]
    return characters if all(len(char) == 1 for char in characters) else None


def _apply_arrow_udf(
    convert: Callable[[bytes], object], data: Column, return_type: pa.DataType
) -> Column:
    def convert_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if v is None else convert(v) for v in values.to_pylist()], return_type
        )

    return arrow_udf(convert_batch, from_arrow_type(return_type))(data)


def _is_ascii(text: Column) -> Column:
    """Check for pure ASCII. Most values are, and checking is much cheaper than converting."""
    return (length(text) == octet_length(text)) & is_valid_utf8(text)
