"""Brute-force, error-bound and accuracy checks for queries that SQL cannot fully specify."""

import bz2
import csv
import gzip
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime

import pytest

from loadwright.frames import create_small_dataframe
from loadwright.plans import (
    common_sql,
    landing,
    landing_sql,
    movies,
    sales,
    streams,
    streams_sql,
)
from loadwright.plans.text import approx_frequent_words
from loadwright.plans.text_sql import WORD_COUNTS
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def till_files(database):
    """Return each non-empty POS export's key, mtime and non-blank lines (None if corrupt)."""

    def read_lines(key, data):
        try:
            if key.endswith(".zip"):
                archive = zipfile.ZipFile(io.BytesIO(data))
                data = archive.read(archive.namelist()[0])
            elif not key.endswith(".csv"):
                data = (gzip if key.endswith(".gz") else bz2).decompress(data)
        except (EOFError, OSError, ValueError, zipfile.BadZipFile):
            return None
        return [
            line for line in re.split(r"\r?\n", data.decode("latin-1")) if line.strip()
        ]

    files = database.sql(
        r"""SELECT object_key, last_modified, file_bytes FROM landing_files
        WHERE regexp_full_match(object_key, 'pos/.*\.csv(\.gz|\.bz2|\.zip)?') AND size_bytes > 0"""
    )
    return [
        (key, modified, read_lines(key, data))
        for key, modified, data in files.fetchall()
    ]


def typed(line):
    fields = next(csv.reader([line], quotechar="'"))
    store, check, dish, quantity, amount, *_ = fields + [""] * 5
    store, check, quantity = (
        int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
        for text in (store, check, quantity)
    )
    is_decimal = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", amount)
    return store, check, dish or None, quantity, float(amount) if is_decimal else None


def is_sale(line):
    return None not in typed(line) and len(next(csv.reader([line], quotechar="'"))) == 5


def test_pos_rows_match_python_csv_reader(spark, data_dir, till_files):
    expected = [
        (key, *typed(line)) for key, _, lines in till_files for line in lines or []
    ]
    assert_same_rows(landing.csv_dialect_scan(spark, data_dir), expected)


def test_incremental_ingest_processes_each_pos_export_in_first_eligible_run(
    spark, data_dir, till_files
):
    expected = [
        (
            key,
            1 if modified < datetime(2024, 3, 1) else 2,
            "unreadable" if lines is None else "loaded",
            len(lines or []),
        )
        for key, modified, lines in till_files
    ]
    assert_same_rows(landing.pos_incremental_ingest(spark, data_dir), expected)


def test_landing_audit_counts_corrupt_pos_exports_and_malformed_lines(
    spark, data_dir, till_files
):
    problems_df = landing.landing_problems(spark, data_dir).filter(
        "object_key LIKE 'pos/%'"
    )
    expected_counts = [
        (key, 1 if lines is None else sum(not is_sale(line) for line in lines))
        for key, _, lines in till_files
    ]
    counts_df = problems_df.groupBy("object_key").sum("occurrences")
    assert_same_rows(
        counts_df, [(key, count) for key, count in expected_counts if count]
    )


def test_dish_sales_match_python_aggregation(spark, data_dir, database, till_files):
    min_brand_sql = (
        "SELECT source_location_id, min(brand_short_name) FROM stores GROUP BY 1"
    )
    brands = dict(database.sql(min_brand_sql).fetchall())
    groups = defaultdict(list)
    for key, _, lines in till_files:
        for store, check, dish, quantity, amount in map(
            typed, filter(is_sale, lines or [])
        ):
            date_dir = key.split("/")[-2]
            day = (
                datetime.strptime(date_dir, "%Y%m%d").date()
                if len(date_dir) == 8
                else None
            )
            groups[day, brands.get(store), dish].append(
                ((store, check), quantity, amount)
            )
    expected = []
    for group_key, line_items in groups.items():
        checks, quantities, amounts = zip(*line_items, strict=True)
        expected.append((*group_key, len(set(checks)), sum(quantities), sum(amounts)))
    assert_same_rows(landing.pos_dish_sales_report(spark, data_dir), expected)


def test_films_are_numbered_consecutively_by_descending_earnings(
    spark, data_dir, database
):
    ranked_df = landing.film_clean_rank(spark, data_dir)
    assert_matches_sql(ranked_df.drop("row_no"), database, landing_sql.CLEANED_FILMS)
    row_numbers, earnings = zip(
        *sorted(collect_rows(ranked_df.select("row_no", "earnings")))
    )
    assert list(row_numbers) == list(range(len(row_numbers)))
    assert list(earnings) == sorted(earnings, reverse=True)


def test_published_records_round_trip_and_each_key_maps_to_one_partition(
    spark, data_dir, database
):
    published_df = streams.topic_publish_keyed(spark, data_dir)
    assert_matches_sql(
        published_df.drop("partition_no"), database, streams_sql.PUBLISHED_RECORDS
    )
    partitions_by_key = defaultdict(set)
    for key, partition in collect_rows(
        published_df.select("record_key", "partition_no")
    ):
        partitions_by_key[key].add(partition)
    assert set().union(*partitions_by_key.values()) <= set(range(12))
    assert all(
        len(ids) == 1 for key, ids in partitions_by_key.items() if key is not None
    )


def test_frequent_words_are_complete_and_within_error_bounds(spark, data_dir, database):
    counts = {word: count for word, count, _ in database.sql(WORD_COUNTS).fetchall()}
    total = sum(counts.values())
    actual = collect_rows(approx_frequent_words(spark, data_dir))
    assert {word for word, n in counts.items() if n >= 0.001 * total} <= {
        row[0] for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total and counts[word] >= 0.0005 * total
        assert abs(estimate - counts[word]) <= 0.0002 * total


def test_distinct_customer_estimates_are_within_five_percent(spark, data_dir, database):
    exact = database.sql(
        """SELECT ['store_month', 'store', 'month', 'all'][grouping(store_id, month) + 1],
                  store_id, month, count(*), count(DISTINCT customer_id)
        FROM (SELECT store_id, date_trunc('month', order_ts)::DATE AS month, customer_id
              FROM store_orders)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY CUBE (store_id, month)"""
    ).fetchall()
    estimates = {
        row[:-1]: row[-1]
        for row in collect_rows(sales.approx_distinct_customers(spark, data_dir))
    }
    assert set(estimates) == {row[:-1] for row in exact}
    assert all(
        abs(estimates[row[:-1]] - row[-1]) <= max(2, 0.05 * row[-1]) for row in exact
    )


def test_quantiles_are_observed_subtotals_within_rank_error(spark, data_dir, database):
    query = "SELECT store_id, list(subtotal) FROM store_orders WHERE isfinite(subtotal) GROUP BY 1"
    subtotals = dict(database.sql(query).fetchall())
    for store, n, *estimates in collect_rows(
        sales.approx_subtotal_quantiles(spark, data_dir)
    ):
        values = subtotals.pop(store)
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * n + 1
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * n - 1
            )
    assert not subtotals


def test_predicted_ratings_outperform_movie_mean_baseline(
    spark, large_data_dir, large_database
):
    large_database.register(
        "result", movies.rating_prediction(spark, large_data_dir).toArrow()
    )
    large_database.execute("""CREATE VIEW split AS
        SELECT DISTINCT review_id, mid, member_id, rating,
               coalesce(rating BETWEEN 1 AND 5 AND review_id % 5 <> 0, false) AS trains
        FROM reviews WHERE mid IS NOT NULL AND member_id IS NOT NULL""")
    predicted_sql = (
        "SELECT * EXCLUDE (predicted) FROM result WHERE predicted BETWEEN 1 AND 5"
    )
    held_out_sql = "SELECT * EXCLUDE (trains) FROM split WHERE NOT trains"
    assert_same_rows(
        *(
            large_database.sql(query).fetchall()
            for query in (predicted_sql, held_out_sql)
        )
    )
    ((model_mse, baseline_mse),) = large_database.sql(
        """SELECT avg((rating - predicted) ** 2),
                  avg((rating - coalesce(mean, (SELECT avg(rating) FROM split WHERE trains))) ** 2)
        FROM result
        LEFT JOIN (SELECT mid, avg(rating) AS mean FROM split WHERE trains GROUP BY 1) USING (mid)
        """
    ).fetchall()
    assert model_mse < baseline_mse


def test_held_out_ratings_do_not_influence_predictions(spark, tmp_path):
    train_rows = [(1, 1, 1, 5), (1, 1, 1, 5), (2, 2, 1, 1), (3, None, 1, 1)]
    schema = "review_id bigint, mid bigint, member_id bigint, rating int"
    predictions = []
    for rating in (1, 5):
        held_out_rows = [
            (5, 1, 1, rating),
            (10, 9, 9, rating),
            (6, 1, 1, None),
            (7, 2, 1, 9 * rating),
        ]
        input_dir = tmp_path / str(rating)
        create_small_dataframe(spark, train_rows + held_out_rows, schema).write.parquet(
            str(input_dir / "reviews.parquet")
        )
        result_df = movies.rating_prediction(spark, str(input_dir))
        predictions.append(
            dict(collect_rows(result_df.select("review_id", "predicted")))
        )
    assert predictions[0] == predictions[1]
    assert (
        predictions[0][5] == predictions[0][6] > predictions[0][10] > predictions[0][7]
    )


def test_predicted_labels_outperform_brand_and_channel_baseline(
    spark, large_data_dir, large_database
):
    large_database.register(
        "result", sales.ltv_label_prediction(spark, large_data_dir).toArrow()
    )
    scored = large_database.sql(
        f"""WITH kept AS (
            SELECT *, order_ts < TIMESTAMP '2024-03-01' AS trains,
                   subtotal > avg(subtotal) FILTER (trains) OVER () AS high
            FROM ({common_sql.CURRENT_ORDERS}) WHERE order_ts IS NOT NULL AND isfinite(subtotal)
        ), shares AS (
            SELECT *, coalesce(avg(high::INT) FILTER (trains) OVER (PARTITION BY brand, channel_id),
                               avg(high::INT) FILTER (trains) OVER ()) AS share
            FROM kept
        )
        SELECT high, ltv, p_high, share
        FROM (SELECT * FROM shares WHERE NOT trains) FULL JOIN result USING (order_id)"""
    ).df()
    assert (scored["ltv"] == scored["high"].map({True: "High", False: "Low"})).all()
    assert scored["p_high"].between(0, 1).all()
    # ROC AUC increases with the mean rank of the High orders, so comparing ranks is sufficient.
    mean_ranks = scored[["p_high", "share"]].rank()[scored["high"]].mean()
    assert mean_ranks["p_high"] > mean_ranks["share"]
