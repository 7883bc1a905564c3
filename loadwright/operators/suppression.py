"""Suppression rules: a row is suppressed if its text contains all terms of at least one rule."""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    crc32,
    exists,
    explode,
    forall,
    from_json,
    get,
    lit,
    min_by,
    regexp_extract_all,
    split,
    struct,
    when,
)

from loadwright.frames import column
from loadwright.functions.text import is_blank
from loadwright.operators.joins import join_lookup, measure_for_broadcast
from loadwright.workspace import pin

# A rule is only evaluated on text that contains its anchor, a substring of one of its terms.
_SCANNED_ANCHOR_LENGTH = 64
_ANCHOR_LENGTH = 8


def parse_rules(lines_df: DataFrame, line_col: str = "line") -> DataFrame:
    """Split the non-blank lines of rule files on commas into `terms`, without trimming."""
    return lines_df.filter(~is_blank(column(line_col))).select(
        split(column(line_col), ",").alias("terms")
    )


def mark_suppressed(
    df: DataFrame, text_col: str, rules_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Add a `suppressed` flag. Terms are case-sensitive literals and may occur in any order.

    Rule sets within the session's broadcast threshold are evaluated during the scan, at a cost
    nearly independent of the rule count. Larger sets produce the same result using equi-joins,
    which require `id_cols` to be non-null and to uniquely identify a row.
    """
    rules_df, can_broadcast = measure_for_broadcast(rules_df)
    if can_broadcast:
        rules = [terms for (terms,) in rules_df.collect()]
        return df.withColumn("suppressed", _matches_any(column(text_col), rules))
    matched_df = _find_matching_ids(df, text_col, rules_df, id_cols).withColumn(
        "suppressed", lit(True)
    )
    return df.join(matched_df, list(id_cols), "left").fillna({"suppressed": False})


def drop_suppressed(
    df: DataFrame, text_col: str, rules_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Drop rows that match any suppression rule."""
    return (
        mark_suppressed(df, text_col, rules_df, id_cols)
        .filter(~col("suppressed"))
        .drop("suppressed")
    )


def _matches_any(text: Column, rules: list[list[str]]) -> Column:
    """Check if any rule matches, finding anchors with one regex and their rules by hash lookup."""
    if not rules:
        return lit(False)
    rules_by_anchor = _group_rules_by_anchor(rules)
    hash_table = [[] for _ in rules_by_anchor]
    for anchor, anchor_rules in rules_by_anchor.items():
        hash_table[zlib.crc32(anchor.encode()) % len(hash_table)] += anchor_rules
    buckets = from_json(lit(json.dumps(hash_table)), "array<array<array<string>>>")

    def has_matching_rule(anchor: Column) -> Column:
        candidates = get(buckets, (crc32(anchor) % len(hash_table)).cast("int"))
        return exists(
            candidates, lambda terms: forall(terms, lambda term: text.contains(term))
        )

    matched_anchors = regexp_extract_all(
        text, lit(f"(?=({_build_trie_regex(list(rules_by_anchor))}))"), 1
    )
    return coalesce(
        exists(array_distinct(matched_anchors), has_matching_rule), lit(False)
    )


def _group_rules_by_anchor(rules: list[list[str]]) -> dict[str, list[list[str]]]:
    """Group rules by a prefix of their longest term, such that no anchor is a prefix of another."""
    rules_by_anchor, anchor = {}, None
    for prefix, terms in sorted(
        (max(rule, key=len)[:_SCANNED_ANCHOR_LENGTH], rule) for rule in rules
    ):
        anchor = anchor if anchor is not None and prefix.startswith(anchor) else prefix
        rules_by_anchor.setdefault(anchor, []).append(terms)
    return rules_by_anchor


def _build_trie_regex(anchors: list[str]) -> str:
    """Build a trie-structured regex from a sorted list of anchors."""
    branches = [
        rf"\x{{{ord(first_char):X}}}"
        + _build_trie_regex([anchor[1:] for anchor in group])
        for first_char, group in groupby(
            filter(None, anchors), key=lambda anchor: anchor[0]
        )
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


def _find_matching_ids(
    df: DataFrame, text_col: str, rules_df: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Return the IDs of rows that match a rule, joining on anchors to find candidate rules."""
    anchored_rules_df = pin(_with_anchors(rules_df))
    anchor_lengths = anchored_rules_df.agg(collect_set(F.length("_anchor"))).first()[
        0
    ] or [_ANCHOR_LENGTH]

    text_df = df.select(*map(column, id_cols), column(text_col).alias("_text"))
    ngrams = array_distinct(
        concat(*[_substrings("_text", length) for length in anchor_lengths])
    )
    ngrams_df = text_df.select(*map(column, id_cols), explode(ngrams).alias("_anchor"))
    candidates_df = join_lookup(ngrams_df, anchored_rules_df, ["_anchor"], "inner")
    has_all_terms = forall("terms", lambda term: contains(col("_text"), term))
    return (
        candidates_df.join(text_df, list(id_cols))
        .filter(has_all_terms)
        .select(*map(column, id_cols))
        .distinct()
    )


def _with_anchors(rules_df: DataFrame) -> DataFrame:
    """Choose each rule's rarest term n-gram as its anchor, preferring longer ones on ties."""
    terms_df = rules_df.distinct().withColumn("term", explode("terms"))
    is_short = F.length("term") < _ANCHOR_LENGTH
    ngrams = when(is_short, array("term")).otherwise(
        _substrings("term", _ANCHOR_LENGTH)
    )
    ngrams_df = terms_df.select("terms", explode(ngrams).alias("piece"))
    frequencies_df = join_lookup(
        ngrams_df, ngrams_df.groupBy("piece").count(), ["piece"]
    )
    rarest_ngram = min_by("piece", struct("count", -F.length("piece"), "piece"))
    return frequencies_df.groupBy("terms").agg(rarest_ngram.alias("_anchor"))


def _substrings(text_col: str, length: int) -> Column:
    return regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{length}}}))"), 1)
