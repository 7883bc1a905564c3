"""Predict ratings from movie and member biases.

This is the baseline predictor of Koren (2008): the global mean plus a movie effect plus a member
effect, each shrunk towards zero when there are few ratings. Members rate only a few movies each,
so the data is too sparse to fit latent factors on top of the baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, zeroifnull

from loadwright.operators.joins import join_lookup
from loadwright.workspace import pin

LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0


@dataclass(frozen=True)
class RatingModel:
    """The global mean rating and the effects of the movies and members seen in training."""

    mean: float
    movie_effects: DataFrame
    member_effects: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted` to rows with `mid` and `member_id`. Unseen ids get an effect of zero."""
        joined = join_lookup(pairs, self.movie_effects, ["mid"])
        joined = join_lookup(
            joined, self.member_effects, ["member_id"], keys_from=pairs
        )
        unclipped = (
            self.mean + zeroifnull("mid_effect") + zeroifnull("member_id_effect")
        )
        predicted = least(greatest(unclipped, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
        return joined.select(*pairs.columns, predicted.alias("predicted"))


def fit_rating_model(ratings: DataFrame, damping: float = 2.0) -> RatingModel:
    """Fit on `mid`, `member_id` and `rating`. `damping` is the shrinkage pseudo-count."""
    mean = ratings.agg(avg("rating")).first()[0] or (LOWEST_RATING + HIGHEST_RATING) / 2

    def fit_effects(df: DataFrame, key: str, residual: Column) -> DataFrame:
        effect = F.sum(residual) / (count("*") + damping)
        return pin(df.groupBy(key).agg(effect.alias(f"{key}_effect")))

    centered_rating = col("rating") - mean
    movie_effects = fit_effects(ratings, "mid", centered_rating)
    joined = join_lookup(ratings, movie_effects, ["mid"])
    member_effects = fit_effects(
        joined, "member_id", centered_rating - col("mid_effect")
    )
    return RatingModel(mean, movie_effects, member_effects)
