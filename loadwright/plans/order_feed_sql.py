"""DuckDB SQL reference queries for `loadwright.plans.order_feed`."""

from loadwright.plans import common_sql as sql

_FEED_CTE = f"""
WITH ascii_lines AS (
    SELECT file_name, line_no,
           regexp_replace({sql.latin1("raw_line")}, '[^[:ascii:]]', '', 'g') AS line
    FROM order_feed
), split AS MATERIALIZED (
    SELECT file_name, line_no, {sql.csv_fields("line", spaces=" *")} AS f FROM ascii_lines
), parsed AS (
    SELECT file_name, line_no, f, f[1] AS brand, {sql.integer("f[2]")} AS customer_id,
           {sql.integer("f[3]")} AS order_id, {sql.date("f[4]")} AS order_date,
           {sql.integer("f[5]")} AS channel_id, {sql.decimal("f[6]")} AS subtotal
    FROM split WHERE len(f) = 6
), good AS (
    SELECT * FROM parsed
    WHERE (f[2] IS NULL OR customer_id IS NOT NULL) AND (f[3] IS NULL OR order_id IS NOT NULL)
      AND (f[4] IS NULL OR order_date IS NOT NULL) AND (f[5] IS NULL OR channel_id IS NOT NULL)
      AND (f[6] IS NULL OR subtotal IS NOT NULL)
), priced AS (
    SELECT * FROM parsed WHERE line_no > 1 AND subtotal IS NOT NULL
)"""

MEAN_SUBTOTAL = f"""{_FEED_CTE}
SELECT count(*) AS n, (SELECT count(*) FROM order_feed WHERE line_no > 1) - count(*) AS rejected,
       avg(subtotal) AS mean_subtotal
FROM priced HAVING count(*) > 0
"""

LABELLED_LINES = f"""{_FEED_CTE}
SELECT file_name, line_no, brand, f[2] AS customer_id, f[3] AS order_id, f[4] AS order_date,
       f[5] AS channel_id, subtotal,
       CASE WHEN subtotal > avg(subtotal) OVER () THEN 'High' ELSE 'Low' END AS ltv
FROM priced
"""

RECONCILED_ORDERS = f"""{_FEED_CTE}, sent AS (
    SELECT order_id, count(*) AS lines, max(subtotal) AS feed_subtotal
    FROM parsed WHERE order_id IS NOT NULL AND subtotal IS NOT NULL GROUP BY order_id
), kept AS (
    SELECT order_id, updated_ts, CASE WHEN isfinite(subtotal) THEN subtotal END AS db_subtotal
    FROM ({sql.CURRENT_ORDERS})
)
SELECT order_id, coalesce(lines, 0) AS feed_lines, feed_subtotal, db_subtotal,
       CASE WHEN updated_ts IS NULL THEN 'feed_only' WHEN lines IS NULL THEN 'db_only'
            WHEN db_subtotal IS NULL THEN 'unpriced'
            WHEN abs(feed_subtotal - db_subtotal) > 0.005 THEN 'differs' ELSE 'matches'
       END AS status
FROM sent FULL JOIN kept USING (order_id)
"""

REJECTS_BY_FILE = f"""{_FEED_CTE}
SELECT file_name,
       CASE WHEN len(split.f) <> 6 THEN 'expected 6 fields, found ' || len(split.f)
            WHEN split.f[2] IS NOT NULL AND customer_id IS NULL THEN 'invalid customer_id'
            WHEN split.f[3] IS NOT NULL AND order_id IS NULL THEN 'invalid order_id'
            WHEN split.f[4] IS NOT NULL AND order_date IS NULL THEN 'invalid order_date'
            WHEN split.f[5] IS NOT NULL AND channel_id IS NULL THEN 'invalid channel_id'
            ELSE 'invalid subtotal' END AS reject_reason,
       count(*) AS lines, min(line_no) AS first_line_no
FROM split ANTI JOIN good USING (file_name, line_no) LEFT JOIN parsed USING (file_name, line_no)
WHERE line_no > 1 GROUP BY ALL
"""

VALID_ORDERS = f"""{_FEED_CTE}
SELECT brand, customer_id, order_id, order_date, channel_id, subtotal FROM good
"""

RELOADED_DATES = f"""{_FEED_CTE}
SELECT order_date, CASE WHEN order_date = DATE '2024-01-13' THEN 2 ELSE 1 END AS load_no,
       count(*) AS n, sum(subtotal) AS subtotal_sum
FROM good WHERE order_date IS DISTINCT FROM DATE '2024-01-14' GROUP BY order_date
"""

TAXED_ORDERS = f"""{_FEED_CTE}, plain AS (
    SELECT f[1] AS brand, {sql.integer("trim(f[2])")} AS customer_id,
           {sql.integer("trim(f[3])")} AS order_id,
           {sql.datetime("trim(f[4])", allow_date=True)} AS order_date,
           {sql.integer("trim(f[5])")} AS channel_id, {sql.decimal("trim(f[6])")} AS subtotal
    FROM (SELECT string_split(line, ',') AS f FROM ascii_lines WHERE line_no > 1) WHERE len(f) = 6
)
SELECT *, subtotal * 1.13::DOUBLE AS subtotal_after_tax,
       CASE WHEN subtotal_after_tax > 20 THEN 'over' ELSE 'below' END AS band
FROM plain WHERE COLUMNS(*) IS NOT NULL
"""

LOAD_ATTEMPTS = f"""{_FEED_CTE}, totals AS (
    SELECT count(*) AS good_rows, sum(subtotal) AS amount,
           (SELECT count(*) FROM order_feed WHERE line_no > 1) - count(*) AS bad_rows
    FROM good WHERE line_no > 1
), attempts AS (
    SELECT *, attempt <> 3 OR bad_rows = 0 AS succeeded,
           CASE WHEN attempt = 2 OR NOT succeeded THEN 2 ELSE 1 END AS copies
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM totals)
)
SELECT attempt, succeeded, bad_rows, CASE WHEN succeeded THEN good_rows ELSE 0 END AS loaded_rows,
       good_rows * copies AS table_rows, amount * copies AS subtotal_sum
FROM attempts
"""
