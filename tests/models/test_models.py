import random
from datetime import datetime

import pytest

from loadwright.frames import create_small_dataframe
from loadwright.models.order_value import fit_order_value_model
from loadwright.models.ratings import fit_rating_model
from tests.support import collect_rows

RATING_COLUMNS = "mid bigint, member_id bigint, rating int"
ORDER_COLUMNS = (
    "brand string, store_id bigint, channel_id bigint, order_ts timestamp_ntz, "
    "guest_count string, subtotal double"
)
NOON = datetime(2024, 1, 1, 12)


def test_predicts_held_out_ratings_from_movie_and_member_effects(spark):
    ratings = [
        (m, u, 1 + 2 * (m % 2) + 2 * (u % 2)) for m in range(30) for u in range(30)
    ]
    random.Random(1).shuffle(ratings)
    model = fit_rating_model(
        create_small_dataframe(spark, ratings[100:], RATING_COLUMNS)
    )
    predictions = collect_rows(
        model.predict(
            create_small_dataframe(spark, [*ratings[:100], (99, 99, 3)], RATING_COLUMNS)
        )
    )
    errors = [abs(rating - prediction) for *_, rating, prediction in predictions]
    assert len(errors) == 101 and sum(errors) / len(errors) < 0.3


def test_empty_training_set_predicts_rating_scale_midpoint(spark):
    model = fit_rating_model(create_small_dataframe(spark, [], RATING_COLUMNS))
    assert (
        collect_rows(
            model.predict(create_small_dataframe(spark, [(1, 1, None)], RATING_COLUMNS))
        )[0][-1]
        == 3.0
    )


def test_order_score_depends_on_guest_count_and_ignores_subtotal(spark):
    train_rows = [
        ("A", 1, 1, NOON, str(1 + n % 4), 10.0 * (1 + n % 4)) for n in range(200)
    ]
    model = fit_order_value_model(
        create_small_dataframe(spark, train_rows, ORDER_COLUMNS)
    )
    test_rows = [
        (" a", 1, 1, NOON, guest_count, subtotal)
        for guest_count in ("1", "4.0")
        for subtotal in (0.0, 99.0)
    ]
    unseen_rows = [(None,) * 6, ("new", 9, 9, NOON, "n/a", 1.0)]
    scores = [
        row[-1]
        for row in collect_rows(
            model.score(
                create_small_dataframe(spark, test_rows + unseen_rows, ORDER_COLUMNS)
            )
        )
    ]
    assert model.mean_subtotal == 25.0
    assert scores[0] == scores[1] < 0.1 and scores[2] == scores[3] > 0.9
    assert all(0 < score < 1 for score in scores[4:])


def test_handles_single_class_or_empty_training_set(spark):
    single_class_df = create_small_dataframe(
        spark, [("A", 1, 1, NOON, "1", 0.1)] * 10, ORDER_COLUMNS
    )
    assert collect_rows(fit_order_value_model(single_class_df).score(single_class_df))[
        0
    ][-1] == pytest.approx(0)
    assert fit_order_value_model(single_class_df.filter("false")) is None
