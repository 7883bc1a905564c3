"""DuckDB reference queries for `loadwright.plans.sales`."""

from loadwright.plans import common_sql as sql


def _with_fiscal_weeks(relation: str) -> str:
    """Build SQL that joins each distinct `business_date` to its first matching fiscal week."""
    return f"""
    SELECT business_date, fiscal_year, fiscal_week, fiscal_quarter, fiscal_period
    FROM (SELECT DISTINCT business_date FROM {relation}) LEFT JOIN fiscal_weeks
      ON business_date BETWEEN {sql.date("week_start[:10]")} AND {sql.date("week_end[:10]")}
    QUALIFY row_number() OVER (PARTITION BY business_date ORDER BY list_pos) = 1
    """


FISCAL_DAYS = _with_fiscal_weeks("""(SELECT range::DATE AS business_date
        FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 DAY))""")

FISCAL_WEEK_SALES = f"""
WITH zones AS MATERIALIZED (
    SELECT * FROM ({sql.STORE_ZONES}) WHERE zone IN (SELECT name FROM pg_timezone_names())
), dated AS (
    SELECT store_id, subtotal,
           timezone(coalesce(zone, 'UTC'), timezone('UTC', order_ts))::DATE AS business_date
    FROM ({sql.CURRENT_ORDERS}) LEFT JOIN zones USING (store_id)
    WHERE order_ts IS NOT NULL AND isfinite(subtotal)
)
SELECT store_id, fiscal_year, fiscal_week, count(*) AS orders, sum(subtotal) AS subtotal_sum,
       sum(subtotal) * 1.13::DOUBLE AS taxed_sum, avg(subtotal) AS subtotal_mean
FROM dated JOIN ({_with_fiscal_weeks("dated")}) USING (business_date) GROUP BY ALL
"""

GAP_FILLED_STORE_SALES = f"""
WITH dated AS (
    SELECT order_id, store_id, order_ts::DATE AS business_date, subtotal
    FROM ({sql.CURRENT_ORDERS}) WHERE store_id IS NOT NULL AND order_ts IS NOT NULL
), spine AS (
    SELECT store_id,
           unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE
               AS business_date
    FROM dated GROUP BY store_id
)
SELECT store_id, business_date, business_date::VARCHAR AS date_text, count(order_id) AS orders,
       coalesce(sum(subtotal) FILTER (isfinite(subtotal)), 0) AS subtotal_sum
FROM spine LEFT JOIN dated USING (store_id, business_date) GROUP BY ALL
"""

CUSTOMER_VALUES = f"""
SELECT *, CASE WHEN taxed_total > avg(taxed_total) OVER () THEN 'High' ELSE 'Low' END AS ltv
FROM (SELECT customer_id, count(*) AS orders, sum(subtotal * 1.13::DOUBLE) AS taxed_total
      FROM ({sql.CURRENT_ORDERS}) WHERE customer_id IS NOT NULL AND isfinite(subtotal)
      GROUP BY customer_id)
"""


def _daily_sales_query(run_no: int, run_time: str) -> str:
    return f"""
    SELECT order_ts::DATE AS business_date, {run_no} AS run_no, count(*) AS orders,
           sum(subtotal) FILTER (isfinite(subtotal)) AS subtotal_sum
    FROM (SELECT order_ts, subtotal FROM store_orders WHERE updated_ts < TIMESTAMP '{run_time}'
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1)
    WHERE order_ts IS NOT NULL GROUP BY 1
    """


REFRESHED_DAILY_SALES = f"""
SELECT * FROM ({_daily_sales_query(1, "2024-03-21")} UNION ALL {_daily_sales_query(2, "2024-04-01")})
WHERE (run_no = 2) = (business_date BETWEEN DATE '2024-03-18' AND DATE '2024-03-31')
"""

CUSTOMER_RECEIPTS = """
SELECT customer_id, list(receipt_no ORDER BY receipt_no NULLS FIRST) AS receipts, count(*) AS n
FROM store_orders GROUP BY customer_id
"""

CUSTOMER_RECEIPT_PAGES = """
SELECT customer_id, receipt_no // 65536 AS page, list(receipt_no ORDER BY receipt_no) AS receipts,
       list(n ORDER BY receipt_no) AS counts
FROM (SELECT customer_id, receipt_no, count(*) AS n FROM store_orders GROUP BY ALL) GROUP BY ALL
"""

_ESTIMATE_EXPR = "max(receipt_no) + (max(receipt_no) - count(*)) / count(*)"

TILL_ESTIMATES = f"""
SELECT store_id, till_no, max(receipt_no) AS max_serial, count(*) AS n, {_ESTIMATE_EXPR} AS estimate
FROM store_orders WHERE receipt_no IS NOT NULL GROUP BY store_id, till_no
"""

POOLED_ESTIMATES = f"""
SELECT store_id, count(*)::INTEGER AS pools, avg(estimate) AS estimate_mean,
       median(estimate) AS estimate_median
FROM (SELECT store_id, {_ESTIMATE_EXPR} AS estimate
      FROM (SELECT *, unnest([[1], [2], [3], [1, 2], [1, 3], [2, 3], [1, 2, 3]]) AS pool
            FROM store_orders WHERE store_id IS NOT NULL AND receipt_no IS NOT NULL)
      WHERE list_contains(pool, till_no) GROUP BY store_id, pool)
GROUP BY store_id
"""
