"""Expressions for parsing delimited text stored in a column.

`from_csv` can neither count the fields of a record nor split a whole file into records, and it
skips tabs along with spaces. These expressions follow the quoting rules of Python's `csv` module.
All regex quantifiers are possessive, so matching is linear in the length of the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_BYTE_ORDER_MARK = r"(?:\A\ufeff)?+"


@dataclass(frozen=True)
class CsvDialect:
    """Format options for a delimited file.

    A quote character inside a quoted field is escaped by doubling it. `quote=None` disables
    quoting. `skip_spaces` ignores spaces before a field.
    """

    delimiter: str = ","
    quote: str | None = '"'
    encoding: str = "utf-8"
    skip_spaces: bool = False

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or (
            self.quote is not None and len(self.quote) != 1
        ):
            raise ValueError(
                "the delimiter and the quote mark must be single characters"
            )
        if self.delimiter == self.quote or (self.skip_spaces and self.delimiter == " "):
            raise ValueError(
                "the delimiter cannot also be the quote mark or a skipped space"
            )


STANDARD_CSV = CsvDialect()


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF. A trailing newline does not add an empty line."""
    normalized = replace(text, lit("\r\n"), lit("\n"))
    return regexp_extract_all(normalized, lit(r"(?!\z)([^\n]*+)\n?"), 1)


def split_records(text: Column, dialect: CsvDialect = STANDARD_CSV) -> Column:
    """Split a file's contents into non-blank records. Quoted fields may span lines."""
    return regexp_extract_all(text, lit(_record_pattern(dialect)), 1)


def first_record(text: Column, dialect: CsvDialect = STANDARD_CSV) -> Column:
    """Return the first non-blank record of a file, or an empty string if there is none."""
    return regexp_extract(text, _record_pattern(dialect), 1)


def record_fields(record: Column, dialect: CsvDialect = STANDARD_CSV) -> Column:
    """Split a record into fields and unquote them. An unclosed quote consumes the remainder.

    Records with no quote characters or spaces to skip use a plain split as a fast path.
    """
    delimiter = _escape_regex(dialect.delimiter)
    plain_fields = split(record, delimiter)
    markers = [dialect.quote] if dialect.quote else []
    markers += [f"{dialect.delimiter} "] if dialect.skip_spaces else []
    if not markers:
        return plain_fields
    prefixed = concat(lit(dialect.delimiter), record)
    field_pattern = f"{delimiter}{_spaces_pattern(dialect)}({_quoted_field_pattern(dialect)}[^{delimiter}]*+)"
    fields = regexp_extract_all(prefixed, lit(field_pattern), 1)
    if dialect.quote:
        fields = transform(fields, lambda field: _unquote(field, dialect.quote))
    return when(reduce(or_, map(prefixed.contains, markers)), fields).otherwise(
        plain_fields
    )


def complete_records_length(text: str, dialect: CsvDialect) -> int:
    """Return the end offset of the last terminated record. `text` must start at a record boundary."""
    return re.match(rf"{_BYTE_ORDER_MARK}(?:{_record(dialect)}\r?\n)*+", text).end()


def header_length(text: str, dialect: CsvDialect) -> int:
    """Return the end offset of the first non-blank record, or 0 if there is none."""
    match = re.match(_next_record_pattern(dialect, r"\Z"), text)
    return match.end() if match else 0


def _unquote(field: Column, quote_char: str) -> Column:
    quote = _escape_regex(quote_char)
    # Match non-quote characters, then either an escaped quote or the closing quote and remainder.
    segment_pattern = (
        rf"(?s)(?:\A{quote}|\G(?!\A))([^{quote}]*+)(?:{quote}({quote})|{quote}?(.*+))"
    )
    unquoted = regexp_replace(field, segment_pattern, "$1$2$3")
    return when(field.startswith(quote_char), unquoted).otherwise(field)


def _spaces_pattern(dialect: CsvDialect) -> str:
    return " *+" if dialect.skip_spaces else ""


def _escape_regex(character: str) -> str:
    return "\\" + character if character in r"\.^$|?*+()[]{}-&" else character


def _quoted_field_pattern(dialect: CsvDialect) -> str:
    if dialect.quote is None:
        return ""
    quote = _escape_regex(dialect.quote)
    return f"(?:{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}?+)?+"


def _record(dialect: CsvDialect) -> str:
    delimiter = _escape_regex(dialect.delimiter)
    field_pattern = rf"{_spaces_pattern(dialect)}{_quoted_field_pattern(dialect)}(?:[^{delimiter}\r\n]++|\r(?!\n))*+"
    return f"{field_pattern}(?:{delimiter}{field_pattern})*+"


def _next_record_pattern(dialect: CsvDialect, end_anchor: str) -> str:
    """Build a regex for the next non-blank record. Java and Python differ only in `end_anchor`."""
    padding = "[" + " \t".replace(dialect.delimiter, "") + "]*+"
    blank_lines = rf"{_BYTE_ORDER_MARK}(?:{padding}\r?\n)*+(?!{padding}{end_anchor})"
    return rf"{blank_lines}({_record(dialect)})(?:\r?\n)?"


def _record_pattern(dialect: CsvDialect) -> str:
    return r"\G" + _next_record_pattern(dialect, r"\z")
