"""Classify order value as High or Low using features available before billing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, hour, lit, lower, when

from loadwright.functions.numbers import parse_whole_number
from loadwright.functions.text import strip_whitespace
from loadwright.operators.metrics import bounded_mean, label_high_low
from loadwright.workspace import pin

_NUM_HASH_FEATURES = 1 << 13


@dataclass(frozen=True)
class OrderValueModel:
    """A High/Low order classifier and the mean subtotal used as its label threshold."""

    mean_subtotal: float
    classifier: LogisticRegressionModel

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `p_high`, the probability of High. Uses only the features, never the subtotal."""
        scored = self.classifier.transform(
            _hash_features(orders.withColumns(_feature_columns()))
        )
        p_high = vector_to_array(col("probability"))[1]
        return scored.select(*orders.columns, p_high.alias("p_high"))


def fit_order_value_model(
    orders: DataFrame, max_iterations: int = 25
) -> OrderValueModel | None:
    """Fit a logistic regression on orders with finite subtotals, or return None for empty input.

    All features are categorical, so orders are pre-aggregated by features and label. The solver
    iterates over weighted rows, whose count is bounded by feature cardinality as the input grows.
    """
    mean, n_orders = orders.agg(bounded_mean(col("subtotal")), count("*")).first()
    if not n_orders:
        return None
    label = (
        (label_high_low(col("subtotal"), mean) == "High").cast("double").alias("label")
    )
    features = [expr.alias(name) for name, expr in _feature_columns().items()]
    training_df = pin(_hash_features(orders.groupBy(*features, label).count()))
    # An L2 penalty of 1 / n_orders is equivalent to a standard normal prior on each coefficient.
    estimator = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / n_orders,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    return OrderValueModel(mean, estimator.fit(training_df))


def _feature_columns() -> dict[str, Column]:
    guest_count = parse_whole_number(col("guest_count"))
    features = {
        "_brand": lower(strip_whitespace(col("brand"))),
        "_store": col("store_id"),
        "_channel": col("channel_id"),
        "_hour": hour("order_ts"),
        "_party": when(guest_count >= 0, guest_count),
    }
    return {
        name: coalesce(expr.cast("string"), lit("?")) for name, expr in features.items()
    }


def _hash_features(df: DataFrame) -> DataFrame:
    """Add hashed `features`. No vocabulary is needed; unseen categories have no learned weight."""
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(_feature_columns())
    )
    return hasher.setOutputCol("features").transform(df)
