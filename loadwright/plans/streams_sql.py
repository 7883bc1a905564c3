"""DuckDB reference queries for `loadwright.plans.streams`."""

from loadwright.plans import common_sql as sql

# Partition assignment is implementation-defined, so the partition column is omitted.
PUBLISHED_RECORDS = """
SELECT 'object' AS kind, store_id::VARCHAR AS record_key, order_id, brand, NULL::VARCHAR AS note
FROM store_orders
UNION ALL
SELECT 'string', NULL, NULL, NULL, order_note FROM store_orders WHERE order_note IS NOT NULL
"""

TILL_RECORD_LINES = f"""
SELECT topic, partition_no, offset_no, key_bytes, value_bytes,
       concat(topic, ':', partition_no, ':', offset_no,
              ': key=', coalesce({sql.latin1("key_bytes")}, 'None'),
              ' value=', coalesce({sql.latin1("value_bytes")}, 'None')) AS line
FROM topic_records WHERE starts_with(topic, 'till.')
"""

DECODED_RECORDS = f"""
SELECT topic, partition_no, offset_no, value_bytes,
       CASE WHEN value_bytes IS NULL THEN 'tombstone' WHEN j IS NULL THEN 'invalid'
            WHEN json_type(j) = 'OBJECT' THEN 'object' WHEN json_type(j) = 'VARCHAR' THEN 'string'
            ELSE 'other' END AS kind,
       {sql.integer("(j ->> '$.index')")} AS index_value,
       CASE WHEN json_type(j) = 'VARCHAR' THEN j ->> '$'
            WHEN json_type(j, '$.key') = 'VARCHAR' THEN j ->> '$.key' END AS text_value
FROM (SELECT *, {sql.json("value_bytes")} AS j FROM topic_records)
"""

LATEST_VALUES = """
SELECT topic, partition_no, key_bytes, offset_no, record_ts, value_bytes
FROM topic_records WHERE key_bytes IS NOT NULL
QUALIFY offset_no = max(offset_no) OVER (PARTITION BY topic, partition_no, key_bytes)
    AND value_bytes IS NOT NULL
"""

ORDERED_MESSAGES = """
SELECT ordering_key, seq, order_id,
       printf('%04d message: %s', seq % 10000, strftime(updated_ts, '%Y-%m-%d %H:%M:%S')) AS data,
       'String' AS attr_format, 'datetime' AS attr_order_by
FROM (SELECT *, coalesce(store_id::VARCHAR, '') AS ordering_key,
             row_number() OVER (PARTITION BY store_id ORDER BY updated_ts, order_id) - 1 AS seq
      FROM (SELECT DISTINCT order_id, updated_ts, store_id FROM store_orders))
"""

STORE_MEANS = f"""
SELECT store_id,
       (SELECT min(brand_short_name) FROM stores WHERE source_location_id = store_id)
           AS store_brand,
       count(*) AS orders, avg(subtotal) AS cost_mean, avg(subtotal * 1.13::DOUBLE) AS total_mean
FROM ({sql.CURRENT_ORDERS}) WHERE store_id IS NOT NULL AND isfinite(subtotal) GROUP BY store_id
"""

LOG_ALERTS = f"""
SELECT job_name, time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start,
       count(*) FILTER (level = 'WARNING') AS warnings,
       count(*) FILTER (level <> 'WARNING') AS errors, min(logged_at) AS first_at
FROM ({sql.PARSED_LOG_LINES}) WHERE level IN ('WARNING', 'ERROR', 'CRITICAL')
GROUP BY job_name, window_start HAVING errors >= 1 OR warnings >= 3
"""
