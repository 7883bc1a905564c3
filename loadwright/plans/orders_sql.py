"""DuckDB SQL reference queries for `loadwright.plans.orders`."""

from loadwright.plans import common_sql as sql

ORDERS_BY_BRAND_FILTER = """
SELECT CASE WHEN brand IS NULL THEN 'null' WHEN brand = '' THEN 'empty' ELSE 'text' END
           AS filter_label,
       order_id, updated_ts, brand
FROM store_orders WHERE coalesce(brand, '') IN ('', 'Café Olvane')
"""

ORDERS_OF_ONE_DAY = f"""
SELECT order_id, updated_ts, {sql.datetime("business_date")} AS business_ts, subtotal
FROM store_orders WHERE business_ts::DATE = DATE '2024-01-13'
"""

LARGEST_ORDERS = """
SELECT row_number() OVER (ORDER BY subtotal DESC, order_id, updated_ts DESC)::INTEGER AS place,
       order_id, updated_ts, store_id, subtotal
FROM (SELECT DISTINCT * FROM store_orders) WHERE NOT isnan(subtotal) QUALIFY place <= 100
"""

DATE_OFFSETS = """
SELECT order_id, updated_ts, strftime(updated_ts, '%Y-%m-%d') AS today_text,
       updated_ts - INTERVAL 24 HOUR AS yesterday_ts, updated_ts::DATE + 30 AS due_date,
       updated_ts::DATE - 7 AS window_first, updated_ts::DATE - 1 AS window_last,
       strftime(updated_ts::DATE - 7, '%Y%m%d') AS window_first_text,
       floor((epoch_us(TIMESTAMP '2024-01-01') - epoch_us(order_ts)) / 86400e6)::BIGINT
           AS days_to_new_year
FROM store_orders
"""

CONVERTED_EPOCHS = f"""
SELECT order_id, updated_ts,
       CASE length(paid_epoch::VARCHAR) WHEN 10 THEN epoch_ms(paid_epoch * 1000)
            WHEN 13 THEN epoch_ms(paid_epoch) END AS paid_ts,
       floor(epoch(order_ts))::BIGINT AS order_epoch,
       epoch({sql.datetime("business_date", allow_date=True)})::BIGINT AS business_epoch
FROM store_orders
"""

STORE_DIMENSION = """
SELECT source_location_id AS locationId, brand_short_name AS brand,
       source_location_id AS store_number, time_zone AS tz_short, time_zone2 AS tz
FROM stores
"""


def _to_local_time(utc_time: str) -> str:
    return f"timezone(usable, timezone('UTC', {utc_time}))"


# To handle DST transitions, try the previous and next day's UTC offsets, preferring the former.
LOCAL_TIMES = f"""
WITH zoned AS MATERIALIZED (
    SELECT order_id, updated_ts, order_ts, coalesce(z.zone, 'UTC') AS zone,
           CASE WHEN coalesce(z.zone, 'UTC') IN (SELECT name FROM pg_timezone_names())
                THEN coalesce(z.zone, 'UTC') END AS usable,
           {sql.datetime("left(business_date || ' 00:00:00', 19)")} AS wall
    FROM store_orders LEFT JOIN ({sql.STORE_ZONES}) AS z USING (store_id)
), candidates AS (
    SELECT *, wall - INTERVAL 1 DAY AS eve, wall + INTERVAL 1 DAY AS morrow,
           wall - ({_to_local_time("eve")} - eve) AS by_earlier,
           wall - ({_to_local_time("morrow")} - morrow) AS by_later
    FROM zoned
)
SELECT order_id, updated_ts, zone, {_to_local_time("order_ts")} AS local_ts,
       CASE WHEN {_to_local_time("by_earlier")} <> wall AND {_to_local_time("by_later")} = wall THEN by_later
            ELSE by_earlier END AS business_utc
FROM candidates
"""

PAID_TOTALS = """
SELECT order_id, updated_ts,
       CASE WHEN list_count(tender_cents) = len(tender_cents)
            THEN try_cast(coalesce(list_sum(tender_cents), 0) AS BIGINT) END AS paid_cents
FROM store_orders
"""

TAXED_TOTALS = """
SELECT order_id, updated_ts,
       CASE WHEN NOT isnan(subtotal) THEN printf('%.2f', subtotal * 1.13::DOUBLE)::DOUBLE END
           AS taxed_total
FROM store_orders
"""

PRICED_ITEMS = """
SELECT source, id, name, cost, cost * rate::DOUBLE AS total FROM (
    SELECT 'orders' AS source, order_id AS id, NULL::VARCHAR AS name,
           CASE WHEN NOT isnan(subtotal) THEN subtotal END AS cost, 1.13 AS rate
    FROM store_orders
    UNION ALL SELECT 'movies', mid, title, price::DOUBLE, 1.05 FROM movies
)
"""
