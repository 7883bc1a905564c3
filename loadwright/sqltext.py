"""Quoting for identifiers and literals in SQL statements."""

from __future__ import annotations


def quote_name(name: str) -> str:
    """Quote a single identifier, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote each part of a qualified name such as `dataset.table`."""
    return ".".join(quote_name(part) for part in name.split("."))


def quote_string_literal(text: str) -> str:
    """Return `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
