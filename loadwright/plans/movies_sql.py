"""DuckDB SQL reference queries for `loadwright.plans.movies`."""

from loadwright.plans import common_sql as sql
from loadwright.plans.landing_sql import FILM_RECORDS

_PRIMARY_KEYS = {
    "members": "member_id",
    "movies": "mid",
    "reviews": "review_id",
    "movie_guests": "mid,member_id",
}
_PARENT_TABLES = {"mid": "movies", "member_id": "members"}
_FOREIGN_KEYS = [
    (child, key) for child in ("reviews", "movie_guests") for key in _PARENT_TABLES
]
_REQUIRED_COLUMNS = [
    ("members", "member_id"),
    ("movies", "mid"),
    ("reviews", "review_id"),
    *_FOREIGN_KEYS,
]
_TEXT_COLUMNS = [("members", "member_name"), ("movies", "title"), ("reviews", "review")]


def _is_duplicate_key(key: str) -> str:
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(","))
    return f"{all_not_null} AND count(*) OVER (PARTITION BY {key}) > 1"


_CHECKS = [
    *(
        (table, key, "unique", _is_duplicate_key(key))
        for table, key in _PRIMARY_KEYS.items()
    ),
    *(
        (table, column, "not_null", f"{column} IS NULL")
        for table, column in _REQUIRED_COLUMNS
    ),
    *(
        (table, column, "max_length", f"length({column}) > 45")
        for table, column in _TEXT_COLUMNS
    ),
    ("movies", "price", "range", "abs(price) > 99"),
]

VIOLATION_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           count(*) FILTER (broken) AS violations
    FROM (SELECT {condition} AS broken FROM {table})"""
    for table, column, rule, condition in _CHECKS
)

VIOLATING_KEYS = " UNION ALL BY NAME ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           {_PRIMARY_KEYS[table]}
    FROM (SELECT *, {condition} AS broken FROM {table}) WHERE broken"""
    for table, column, rule, condition in _CHECKS
)

MISSING_PARENTS = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, {key} AS missing_id, count(*) AS n
    FROM {child} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {_PARENT_TABLES[key]})
    GROUP BY {key}""" for child, key in _FOREIGN_KEYS)

_IS_ORPHAN = """mid NOT IN (SELECT mid FROM judged_movies WHERE verdict = 'loaded')
    OR member_id NOT IN (SELECT member_id FROM judged_members WHERE verdict = 'loaded')"""

LOAD_STATUS_COUNTS = f"""
WITH judged_members AS (
    SELECT member_id,
           CASE WHEN member_id IS NULL THEN 'null_key'
                WHEN length(member_name) > 45 THEN 'bad_value'
                WHEN {_is_duplicate_key("member_id")} THEN 'duplicate_key' ELSE 'loaded' END AS verdict
    FROM members
), judged_movies AS (
    SELECT mid,
           CASE WHEN mid IS NULL THEN 'null_key'
                WHEN length(title) > 45 OR abs(price) > 99 THEN 'bad_value'
                WHEN {_is_duplicate_key("mid")} THEN 'duplicate_key' ELSE 'loaded' END AS verdict
    FROM movies
)
SELECT table_name, verdict, count(*) AS n FROM (
    SELECT 'members' AS table_name, verdict FROM judged_members
    UNION ALL SELECT 'movies', verdict FROM judged_movies
    UNION ALL
    SELECT 'reviews',
           CASE WHEN review_id IS NULL OR mid IS NULL OR member_id IS NULL THEN 'null_key'
                WHEN length(review) > 45 THEN 'bad_value'
                WHEN {_is_duplicate_key("review_id")} THEN 'duplicate_key'
                WHEN {_IS_ORPHAN} THEN 'orphan' ELSE 'loaded' END
    FROM reviews
    UNION ALL
    SELECT 'movie_guests',
           CASE WHEN mid IS NULL OR member_id IS NULL THEN 'null_key'
                WHEN {_is_duplicate_key("mid,member_id")} THEN 'duplicate_key'
                WHEN {_IS_ORPHAN} THEN 'orphan' ELSE 'loaded' END
    FROM movie_guests
) GROUP BY ALL
"""

LEAD_ROLES = f"""
SELECT * FROM (
    SELECT dense_rank() OVER (ORDER BY title) AS mid, title,
           dense_rank() OVER (ORDER BY cast_name NULLS LAST) AS cast_id, cast_name
    FROM (SELECT DISTINCT {sql.field_by_header("title")} AS title,
                 {sql.field_by_header("lead_actor_actress")} AS cast_name
          FROM ({FILM_RECORDS}) WHERE record_no > 0)
    WHERE title IS NOT NULL
) WHERE length(title) <= 45 AND length(cast_name) <= 45
"""

MOVIE_RATINGS = """
SELECT m.mid, m.title, avg(r.rating) AS avg_rating,
       ((SELECT sum(quantity) FROM movie_guests WHERE mid = m.mid) * m.price)::DECIMAL(38,0)
           AS revenue,
       (sum(g.quantity) * m.price)::DECIMAL(38,0) AS revenue_as_defined
FROM movies AS m JOIN reviews AS r ON r.mid = m.mid JOIN movie_guests AS g ON g.mid = m.mid
GROUP BY m.mid, m.title, m.price
"""

RATINGS_AND_QUANTITIES = """
SELECT coalesce(r.mid, g.mid) AS mid, coalesce(ratings, []) AS ratings,
       coalesce(quantities, []) AS quantities
FROM (SELECT mid, list(rating ORDER BY rating NULLS FIRST) AS ratings FROM reviews GROUP BY mid) r
FULL JOIN (SELECT mid, list(quantity ORDER BY quantity NULLS FIRST) AS quantities
           FROM movie_guests GROUP BY mid) g ON r.mid IS NOT DISTINCT FROM g.mid
"""

NUMBERED_PURCHASES = """
SELECT row_number() OVER (ORDER BY create_ts NULLS LAST, quantity DESC NULLS LAST,
                                   mid NULLS LAST, member_id NULLS LAST) AS purchase_id, *
FROM movie_guests
"""

PURCHASED_UNITS = """
SELECT mid, member_id, create_ts, unnest(range(quantity))::INTEGER AS unit_no FROM movie_guests
"""
