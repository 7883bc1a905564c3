"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression on simple text statistics produces a likelihood ratio for each document. The
prior is the rate of good documents under its path, shrunk towards the host rate, which is in turn
shrunk towards the corpus rate. Shrinkage strength at each level is estimated from the
between-group variance, so a site with few documents has little effect on the prior.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    regexp_extract,
    try_divide,
    when,
    xxhash64,
)

from loadwright.frames import column, repartition_if_small
from loadwright.llm.arrays import (
    unique_per_row,
    from_binary,
    flatten_matrix,
    row_sums,
    to_lists,
)
from loadwright.llm.bloom import bloom_filter_join
from loadwright.llm.frames import apply_kernel, bounded_sample
from loadwright.llm.urls import url_host, url_path
from loadwright.llm.words import build_shingle_sets, hash_words
from loadwright.operators.joins import join_lookup
from loadwright.workspace import stored

# Each class yields one feature: the fraction of a text's characters that belong to it.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:?",
    "exclamations": "!",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_ends": "\n",
}
FEATURES = (
    "log_words",
    "log_word_length",
    "word_variety",
    "stutters",
    "repeated_phrases",
    *_CHARACTER_CLASSES,
)

# Lower and upper bounds on each level's prior concentration, in document pseudo-counts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0

_RIDGE, _NEWTON_STEPS = 1.0, 30


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression on `FEATURES`, with the prior log odds of its training set."""

    weights: tuple[float, ...]
    intercept: float
    prior_log_odds: float

    @classmethod
    def fit(cls, features: np.ndarray, is_good: np.ndarray) -> TextClassifier:
        """Fit a ridge logistic regression, or a prior-only model if either class is missing."""
        n_good = int(is_good.sum())
        n_bad = int((~is_good).sum())
        prior = float(np.log((n_good + 1) / (n_bad + 1)))
        if not (n_good and n_bad):
            return cls((0.0,) * len(FEATURES), prior, prior)
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        weights = np.zeros(design.shape[1])
        penalty = _RIDGE * np.eye(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ weights / 2)) / 2
            hessian = (design.T * (probs * (1 - probs))) @ design + penalty
            weights += np.linalg.solve(
                hessian, design.T @ (is_good - probs) - penalty @ weights
            )
        slopes = weights[:-1] / scale
        return cls(tuple(slopes.tolist()), float(weights[-1] - slopes @ mean), prior)

    def log_odds(self, features: Column) -> Column:
        """Return the log odds that a document is good, given its feature array."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.intercept))


def extract_site_columns(url: Column) -> dict[str, Column]:
    """Return the `host` and `path` (first directory) arguments for scoring crawled pages."""
    return {"host": url_host(url), "path": regexp_extract(url_path(url), "^/[^/]*/", 0)}


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column,
    path: Column,
    min_quality: float = 0.5,
    max_labelled: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `quality` (probability of being good), `kept` and score components.

    The components are `text_quality`, the classifier's prediction, and `host_prior` and
    `path_prior`, the smoothed leave-one-out rates. `labels` has the id and a binary `quality`;
    the classifier is fitted on a hash-based sample of at most `max_labelled` of its rows.

    Null labels are ignored, and duplicates are resolved by majority vote. Without labels every text
    scores 0.5. `min_quality` is inclusive. A text that is null or has no words scores 0, has null
    components and is excluded from site statistics. Long texts are not truncated. A null host or
    path forms its own group. The output has one row per input row; other columns are ignored.
    """
    features_df = repartition_if_small(docs).select(
        column(id_column).alias("id"),
        xxhash64(host).alias("host"),
        xxhash64(xxhash64(host), path).alias("path"),
        apply_kernel(lambda: text_features, column(text_column), "array<double>").alias(
            "features"
        ),
    )
    features_df = stored(features_df)
    has_words = col("features")[FEATURES.index("log_words")] > 0
    labels = labels.select(column(id_column).alias("id"), "quality")
    classifier = _fit_classifier(features_df.filter(has_words), labels, max_labelled)

    log_odds = when(has_words, classifier.log_odds(col("features")))
    scored = features_df.select("id", "host", "path", log_odds.alias("log_odds"))
    scored = _with_site_priors(
        scored.withColumn("text_quality", _sigmoid(col("log_odds")))
    )
    log_likelihood_ratio = col("log_odds") - classifier.prior_log_odds
    prior_odds = col("path_prior") / (1 - col("path_prior"))
    quality = coalesce(_sigmoid(log_likelihood_ratio + log(prior_odds)), lit(0.0))
    return scored.select(
        col("id").alias(id_column),
        quality.alias("quality"),
        (quality >= min_quality).alias("kept"),
        "text_quality",
        "host_prior",
        "path_prior",
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Filter out the documents that `score_quality` rejects, preserving all columns.

    If a row is rejected, all rows with its id are dropped. Rows with a null id are always kept.
    """
    scores = score_quality(docs, labels, id_column=id_column, **options)
    rejected_ids = stored(scores.filter(~col("kept")).select(column(id_column)))
    return bloom_filter_join(docs, rejected_ids, id_column, "left_anti")


def text_features(texts: pa.Array) -> pa.Array:
    """Compute `FEATURES` for each text, without truncation."""
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    n_distinct = np.diff(unique_per_row(word_hashes, offsets)[1])
    n_shingles = np.diff(build_shingle_sets(word_hashes, offsets, 3)[1])
    repeats_previous = np.zeros(len(word_hashes) + 1, bool)
    repeats_previous[1:-1] = word_hashes[1:] == word_hashes[:-1]
    repeats_previous[offsets] = False

    data, byte_offsets = from_binary(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    classes = byte_to_class[data]
    length = np.maximum(row_sums(data >> 6 != 2, byte_offsets), 1)
    features = [
        np.log1p(n_words),
        np.log(length / np.maximum(n_words, 1)),
        np.log(n_distinct + 2) / np.log(n_words + 2),
        row_sums(repeats_previous[:-1], offsets) / np.maximum(n_words, 1),
        1 - n_shingles / np.maximum(n_words - 2, 1),
        *(
            row_sums(classes == k + 1, byte_offsets) / length
            for k in range(len(_CHARACTER_CLASSES))
        ),
    ]
    return to_lists(*flatten_matrix(np.column_stack(features)))


def _fit_classifier(
    features_df: DataFrame, labels: DataFrame, max_labelled: int
) -> TextClassifier:
    votes = (
        labels.dropna().groupBy("id").agg(avg(col("quality").cast("int")).alias("vote"))
    )
    examples = features_df.join(votes, "id").select("id", "features", "vote").distinct()
    sample = bounded_sample(stored(examples), col("id"), max_labelled).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return TextClassifier.fit(features, sample["vote"].to_numpy() >= 0.5)


def _with_site_priors(scored: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior means for each document's host and path."""
    score = col("text_quality")
    grouped = scored.filter(score.isNotNull()).groupBy("host", "path")
    paths = stored(
        grouped.agg(count("*").alias("path_docs"), F.sum(score).alias("path_good"))
    )
    hosts = paths.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"), F.sum("path_good").alias("host_good")
    )
    n_docs, n_good = (
        x or 0 for x in paths.agg(F.sum("path_docs"), F.sum("path_good")).first()
    )
    sites = stored(join_lookup(paths, hosts, ["host"]).drop("host"))
    host_stats = hosts.withColumns(
        {"corpus_docs": lit(n_docs), "corpus_good": lit(n_good)}
    )
    host_weight = _estimate_prior_concentration(host_stats, "host", "corpus")
    path_weight = _estimate_prior_concentration(sites, "path", "host")

    def posterior(level: str, prior: Column, weight: float) -> Column:
        n_other_good = col(f"{level}_good") - score
        n_other_docs = col(f"{level}_docs") - 1
        mean = (n_other_good + weight * prior) / (n_other_docs + weight)
        return when(score.isNotNull(), least(greatest(mean, lit(1e-9)), lit(1 - 1e-9)))

    host_prior = posterior("host", lit((n_good + 1) / (n_docs + 2)), host_weight)
    joined = join_lookup(scored, sites, ["path"]).withColumn("host_prior", host_prior)
    return joined.withColumn(
        "path_prior", posterior("path", col("host_prior"), path_weight)
    )


def _estimate_prior_concentration(groups: DataFrame, level: str, parent: str) -> float:
    """Estimate a beta prior's concentration from overdispersion, by the method of moments."""
    n_docs = col(f"{level}_docs")
    n_parent = col(f"{parent}_docs")
    rate = col(f"{level}_good") / n_docs
    parent_rate = try_divide(f"{parent}_good", n_parent)
    noise = parent_rate * (1 - parent_rate) * (1 - n_docs / n_parent)
    excess_variance, max_excess_variance = groups.agg(
        F.sum(n_docs * (rate - parent_rate) ** 2 - noise), F.sum((n_docs - 1) * noise)
    ).first()
    if not max_excess_variance or excess_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(max_excess_variance / excess_variance - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
