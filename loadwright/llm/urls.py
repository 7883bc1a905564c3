"""URL filtering against allowlists and blocklists of any size, using only DataFrame operations.

Each URL is expanded into a few candidate lookup keys. A blocked Bloom filter of the listed keys
discards nearly all candidates during the scan, and an exact join on the rest removes the false
positives. Pages that match no list are not shuffled.

The filter also contains the rule hosts, and path prefixes are checked only for hosts that pass it.
A URL on an unlisted site therefore costs one probe per host label, however varied the rules are.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    inline,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from loadwright.frames import column
from loadwright.llm.bloom import BlockedBloomFilter, bloom_filter_join
from loadwright.llm.frames import unique_column_name
from loadwright.operators.joins import join_lookup
from loadwright.workspace import stored

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = "^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no `://`.

    Strips the scheme, user info, default port, `www.`, fragment, trailing slash and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = regexp_replace(url_path(url), "/$", "")
    params = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    non_tracking_params = F.filter(
        params, lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER)
    )
    query = nullif(array_join(sort_array(non_tracking_params), "&"), lit(""))
    return when(url.contains("://"), concat_ws("?", concat(host, path), query))


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    *,
    url_column: str = "url",
    bits_per_key: float = 16,
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule` and `verdict` (`allow` or `block`).

    `rules` has the columns `verdict`, `host` and `path`. A rule matches URLs on its host or any
    subdomain by path prefix. The longest match takes precedence, and ties resolve to `block`.
    An unmatched URL has a null `rule`; it is blocked if its canonical form equals that of a `url`
    in `blocked_urls`, and allowed otherwise.

    A null URL or one without `://` has an empty host and path and is allowed. Rules without a
    host or verdict are ignored, and a null rule path matches every path. The output has one row
    per input row, including duplicates. Existing columns with the four output names are replaced.
    """
    entries = stored(_combine_rules_and_blocklist(rules, blocked_urls))
    bloom_keys = entries.select(explode(array("key", "host"))).dropna()
    bloom = BlockedBloomFilter.build(bloom_keys, bits_per_key=bits_per_key)
    urls = pages.select(column(url_column).alias("url"))
    probes = _candidate_rule_keys(urls, entries, bloom)
    if blocked_urls is not None:
        probes = probes.union(urls.select("url", _url_key(col("url"))))
    matches = join_lookup(
        bloom.possible_hits(probes, col("key")),
        entries.select("key", "rule", "verdict"),
        ["key"],
        "inner",
    )
    best_col = unique_column_name(pages, "_best")
    precedence = struct(length("rule"), "verdict", "rule")
    verdicts = matches.groupBy(col("url").alias(url_column)).agg(
        F.max(precedence).alias(best_col)
    )
    classified = bloom_filter_join(pages, stored(verdicts), url_column, "left")
    output_columns = {
        "host": url_host(column(url_column)),
        "path": url_path(column(url_column)),
        "rule": col(best_col)["rule"],
        "verdict": coalesce(col(best_col)["verdict"], lit(ALLOW)),
    }
    return classified.withColumns(output_columns).drop(best_col)


def _combine_rules_and_blocklist(
    rules: DataFrame, blocked_urls: DataFrame | None
) -> DataFrame:
    """Union rules and blocked URLs into one lookup table, with each rule's host and path length."""
    host = url_host(concat(lit("://"), "host"))
    path = coalesce("path", lit(""))
    entries = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (host != "")).select(
        _rule_key(host, path).alias("key"),
        concat(host, path).alias("rule"),
        "verdict",
        host.alias("host"),
        length(path).alias("path_length"),
    )
    if blocked_urls is not None:
        blocklist = blocked_urls.select(
            _url_key(col("url")).alias("key"), lit(BLOCK).alias("verdict")
        )
        entries = entries.unionByName(blocklist.dropna(), allowMissingColumns=True)
    return entries.distinct()


def _candidate_rule_keys(
    urls: DataFrame, entries: DataFrame, bloom: BlockedBloomFilter
) -> DataFrame:
    """Build keys from host suffixes that pass the Bloom filter and rule-length path prefixes."""
    rules = entries.filter(col("host").isNotNull())
    label_counts, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set("path_length")
    ).first()
    url = col("url")
    parsed = urls.select(url, url_host(url).alias("host"), url_path(url).alias("path"))
    suffixes = array(*(substring_index("host", ".", -count) for count in label_counts))
    domain = explode(array_distinct(suffixes.cast("array<string>")))
    domains = parsed.select(
        url, "path", length("path").alias("longest"), domain.alias("domain")
    )
    probes = bloom.possible_hits(domains, col("domain"))
    probes = probes.withColumn("length", explode(lit(path_lengths).cast("array<int>")))
    key = _rule_key(col("domain"), left("path", "length"))
    return probes.filter(col("length") <= col("longest")).select(url, key.alias("key"))


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key.

    Hosts and paths never contain `#`, so it is a safe delimiter and keeps rule keys distinct
    from URL keys.
    """
    return concat(host, lit("#"), path)


def _url_key(url: Column) -> Column:
    return concat(lit("##"), canonicalize_url(url))
