"""DuckDB reference queries for `loadwright.plans.storage_events`."""

from loadwright.plans import common_sql as sql
from loadwright.sources.notifications import HISTORY_COLUMNS

_VALID_MESSAGES = f"""
    SELECT * FROM (SELECT message_id, attrs, {sql.json("payload")} AS j FROM bucket_messages)
    WHERE json_type(j) = 'OBJECT'
"""

_EVENTS_CTE = f"""events AS (
    SELECT DISTINCT message_id, publish_time, attrs['bucketId'] AS bucket_id,
           attrs['objectId'] AS object_id, attrs['eventType'] AS event_type,
           {sql.utc_time("attrs['eventTime']")} AS event_time,
           {sql.integer("attrs['objectGeneration']")} AS generation,
           {sql.integer("attrs['overwroteGeneration']")} AS overwrote,
           map_contains(attrs, 'overwroteGeneration') AS is_overwrite,
           event_type IN ('OBJECT_DELETE', 'OBJECT_ARCHIVE') AS is_removal
    FROM bucket_messages
)"""


def _history_column(name: str, type_name: str) -> str:
    expr = f"(CASE WHEN map_contains(attrs, '{name}') THEN attrs['{name}'] ELSE j ->> '{name}' END)"
    parsers = {"string": str, "bigint": sql.integer, "timestamp": sql.utc_time}
    return f'{parsers[type_name](expr)} AS "{name}"'


HISTORY = f"""
SELECT {", ".join(_history_column(*column) for column in HISTORY_COLUMNS.items())} FROM ({_VALID_MESSAGES})
"""

OBJECT_STATES = f"""
WITH {_EVENTS_CTE}
SELECT bucket_id, object_id, max(generation) AS generation,
       NOT bool_or(is_removal AND generation = newest) AS is_live,
       max(publish_time) AS last_publish_time
FROM (SELECT *, max(generation) OVER (PARTITION BY bucket_id, object_id) AS newest FROM events
      WHERE bucket_id IS NOT NULL AND object_id IS NOT NULL AND generation IS NOT NULL
        AND (is_removal OR event_type IN ('OBJECT_FINALIZE', 'OBJECT_METADATA_UPDATE')))
GROUP BY bucket_id, object_id
"""

HOURLY_EVENTS = f"""
WITH {_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, bucket_id, event_type, count(*) AS events,
       count(*) FILTER (is_overwrite) AS overwrites
FROM events WHERE event_time IS NOT NULL AND bucket_id IS NOT NULL AND event_type IS NOT NULL
GROUP BY ALL
"""

OVERWRITE_PAIRS = f"""
WITH {_EVENTS_CTE}
SELECT u.message_id AS upload_id, r.message_id AS removal_id, bucket_id, object_id,
       r.generation AS old_generation,
       epoch_us(r.publish_time) - epoch_us(u.publish_time) AS gap_micros
FROM events AS u JOIN events AS r USING (bucket_id, object_id)
WHERE u.event_type = 'OBJECT_FINALIZE' AND r.is_removal AND u.overwrote = r.generation
  AND abs(gap_micros) <= 3600000000
"""

FIELD_PROFILE = f"""
WITH messages AS (
    SELECT DISTINCT ON (message_id) json_keys(j) AS p, coalesce(map_keys(attrs), []) AS a
    FROM ({_VALID_MESSAGES})
)
SELECT field_name, count(*) AS messages, count(*) FILTER (field_name IN p) AS in_payload,
       count(*) FILTER (field_name IN a) AS in_attrs,
       count(*) FILTER (field_name IN p AND field_name IN a) AS overridden
FROM (SELECT *, unnest(list_distinct(p || a)) AS field_name FROM messages) GROUP BY field_name
"""

LOST_VALUES = f"""
WITH fields AS (
    SELECT field_name, (MAP {HISTORY_COLUMNS})[field_name] AS kind,
           CASE WHEN map_contains(attrs, field_name) THEN attrs[field_name]
                ELSE j ->> field_name END AS text
    FROM (SELECT *, unnest(list_distinct(list_concat(json_keys(j), map_keys(attrs)))) AS field_name
          FROM ({_VALID_MESSAGES}))
)
SELECT field_name, coalesce('not a ' || kind, 'no such column') AS reason, count(*) AS deliveries
FROM fields
WHERE text IS NOT NULL AND (kind IS NULL OR kind = 'bigint' AND {sql.integer("text")} IS NULL
                            OR kind = 'timestamp' AND {sql.utc_time("text")} IS NULL)
GROUP BY ALL
"""

VERSION_ROOTS = f"""
WITH RECURSIVE {_EVENTS_CTE}, uploads AS (
    SELECT * FROM events WHERE event_type = 'OBJECT_FINALIZE'
       AND bucket_id IS NOT NULL AND object_id IS NOT NULL AND generation IS NOT NULL
), links AS MATERIALIZED (
    SELECT u.bucket_id, u.object_id, u.generation, max(p.generation) AS predecessor
    FROM uploads AS u LEFT JOIN uploads AS p
      ON p.bucket_id = u.bucket_id AND p.object_id = u.object_id
     AND p.generation = u.overwrote AND p.generation < u.generation
    GROUP BY ALL
), chains AS (
    SELECT bucket_id, object_id, generation, generation AS root_generation, 0::BIGINT AS depth
    FROM links WHERE predecessor IS NULL
    UNION ALL
    SELECT bucket_id, object_id, links.generation, root_generation, depth + 1
    FROM chains JOIN links USING (bucket_id, object_id) WHERE predecessor = chains.generation
)
SELECT * FROM chains
"""
