"""DuckDB reference queries for `loadwright.plans.tables`."""

from loadwright.plans import common_sql as sql


def _trim_to_null(expr: str) -> str:
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"nullif(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


_NUMBER_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"

CONFORMED_ORDERS = f"""
SELECT order_id, {_trim_to_null("brand")} AS brand, store_id,
       date_trunc('second', order_ts) AS order_ts,
       CASE WHEN NOT isnan(subtotal) THEN subtotal END AS subtotal,
       CASE WHEN guests = floor(guests) THEN try_cast(guests AS BIGINT) END AS guest_count,
       {_trim_to_null("order_note")} AS order_note, NULL::VARCHAR AS promo_code
FROM (SELECT *, {sql.typed("guest_count", _NUMBER_PATTERN, "DOUBLE")} AS guests FROM store_orders)
"""

TIME_PARTITIONS = " UNION ALL ".join(f"""
    SELECT '{unit}' AS unit, date_trunc('{unit}', order_ts)::DATE AS partition_start,
           count(*) AS n, min(order_ts) AS first_ts, max(order_ts) AS last_ts
    FROM store_orders GROUP BY partition_start""" for unit in ("day", "month", "year"))

RECEIPT_RANGES = """
SELECT CASE WHEN receipt_no IS NULL THEN 'null'
            WHEN receipt_no BETWEEN 1000 AND 489999 THEN 'range' ELSE 'outside' END AS kind,
       CASE WHEN receipt_no BETWEEN 1000 AND 489999
            THEN 1000 + (receipt_no - 1000) // 20000 * 20000 END AS range_start,
       count(*) AS n, min(receipt_no) AS min_receipt, max(receipt_no) AS max_receipt
FROM store_orders GROUP BY ALL
"""

CUSTOMER_MONTHS = """
SELECT date_trunc('month', order_ts)::DATE AS order_month, customer_id, count(*) AS n,
       sum(subtotal) FILTER (isfinite(subtotal)) AS subtotal_sum
FROM store_orders GROUP BY ALL
"""

ORDER_TABLE_DESCRIPTION = """
SELECT (ordinal_position - 1)::INTEGER AS column_pos, column_name,
       CASE rtrim(data_type, '[]') WHEN 'VARCHAR' THEN 'STRING' WHEN 'DOUBLE' THEN 'FLOAT'
            WHEN 'TIMESTAMP' THEN 'DATETIME' ELSE 'INTEGER' END AS column_type,
       CASE WHEN ends_with(data_type, '[]') THEN 'REPEATED' ELSE 'NULLABLE' END AS column_mode,
       'order extracts' AS description, (SELECT count(*) FROM store_orders) AS table_rows
FROM information_schema.columns WHERE table_name = 'store_orders'
"""

ARCHIVE_STEPS = """
SELECT step_no, step_no IN (1, 3, 4) AS succeeded,
       CASE WHEN step_no < 3 THEN copy_rows END AS source_rows, copy_rows, copy_quantity
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS step_no, count(*) AS copy_rows,
             sum(quantity)::BIGINT AS copy_quantity
      FROM movie_guests)
"""

EXPORTED_ORDERS = """
SELECT order_id, nullif(brand, '') AS brand, customer_id, order_ts,
       CASE WHEN NOT isnan(subtotal) THEN subtotal END AS subtotal,
       nullif(guest_count, '') AS guest_count, nullif(order_note, '') AS order_note, updated_ts
FROM store_orders
"""

DELIVERED_REVIEWS = """
SELECT review_id, nullif(review, '') AS review, rating, mid, member_id FROM reviews
"""
