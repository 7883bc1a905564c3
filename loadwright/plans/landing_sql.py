"""DuckDB reference queries for `loadwright.plans.landing`."""

from loadwright.plans import common_sql as sql

_COST_RECORDS = sql.csv_records("costs/%.csv", "decode(file_bytes)")
FILM_RECORDS = sql.csv_records("films/%.csv", sql.latin1("file_bytes"))

RECENT_TILL_EXPORTS = """
SELECT object_key, size_bytes, last_modified, etag, storage_class FROM landing_files
WHERE (object_key LIKE 'pos/%.csv' OR object_key LIKE 'pos/%.csv.gz')
  AND size_bytes > 0 AND last_modified > TIMESTAMP '2024-03-29 00:00:00'
"""

COST_RECORDS_BY_PATTERN = f"""
WITH records AS (
    SELECT object_key, {sql.field_by_header("id")} AS id, {sql.field_by_header("name")} AS name,
           {sql.field_by_header("cost")} AS cost, {sql.field_by_header("note")} AS note
    FROM ({_COST_RECORDS}) WHERE record_no > 0 AND len(string_split(object_key, '/')) = 3
)
SELECT * FROM records UNION ALL SELECT * FROM records WHERE ends_with(object_key, '_fix.csv')
"""

TAXED_MEANS = f"""
SELECT id, count(*) AS n, avg(cost * 1.13::DOUBLE) AS taxed_mean
FROM (SELECT {sql.integer(sql.field_by_header("id"))} AS id, {sql.decimal(sql.field_by_header("cost"))} AS cost
      FROM ({_COST_RECORDS}) WHERE record_no > 0)
WHERE id IS NOT NULL AND cost IS NOT NULL GROUP BY id
"""

POSITIONAL_COST_MEANS = f"""
SELECT id, count(*) AS n, avg(cost) AS cost_mean, avg(cost * 1.13::DOUBLE) AS total_mean
FROM (SELECT {sql.integer("f[1]")} AS id, {sql.decimal("f[3]")} AS cost
      FROM (SELECT string_split(line, ',') AS f FROM ({sql.object_lines("costs/%.csv")})
            WHERE line_no > 1)
      WHERE len(f) = 3)
WHERE id IS NOT NULL AND cost IS NOT NULL GROUP BY id
"""

FILM_COLUMN_TYPES = f"""
WITH records AS MATERIALIZED ({FILM_RECORDS}), cells AS (
    SELECT unnest(header) AS column_name, unnest(CASE WHEN record_no > 0 THEN fields END) AS cell
    FROM records
)
SELECT column_name,
       CASE WHEN count(cell) = 0 THEN 'STRING'
            WHEN count({sql.integer("cell")}) = count(cell) THEN 'INTEGER'
            WHEN count({sql.decimal("cell")}) = count(cell) THEN 'FLOAT' ELSE 'STRING'
       END AS inferred_type,
       count(cell) AS filled,
       (SELECT count(*) FROM records WHERE record_no > 0) - count(cell) AS missing,
       CASE WHEN inferred_type <> 'STRING' THEN sum({sql.decimal("cell")}) END AS total
FROM cells WHERE column_name IS NOT NULL GROUP BY column_name
"""

# Row numbers are omitted because the order of ties is nondeterministic.
CLEANED_FILMS = f"""
SELECT title, year_release, printf('%.2f', box_office / 1000000)::DOUBLE AS earnings, country,
       type_of_subject, lead_actor_actress,
       lead_actor_actress IS NOT NULL AS lead_actor_actress_known
FROM (SELECT DISTINCT {sql.field_by_header("title")} AS title, {sql.field_by_header("country")} AS country,
             {sql.integer(sql.field_by_header("year_release"), "INTEGER")} AS year_release,
             {sql.decimal(sql.field_by_header("box_office"))} AS box_office,
             {sql.field_by_header("subject")} AS subject,
             {sql.field_by_header("type_of_subject")} AS type_of_subject,
             {sql.field_by_header("lead_actor_actress")} AS lead_actor_actress
      FROM ({FILM_RECORDS}) WHERE record_no > 0)
WHERE box_office IS NOT NULL AND year_release >= 1990
"""

PEOPLE = f"""
SELECT CASE WHEN json_type(j, 'id') LIKE '%BIGINT' THEN try_cast(j ->> 'id' AS BIGINT) END AS id,
       CASE WHEN json_type(j, 'name') = 'VARCHAR' THEN j ->> 'name' END AS name,
       CASE WHEN json_type(j, 'age') LIKE '%BIGINT' THEN try_cast(j ->> 'age' AS BIGINT) END AS age,
       CASE WHEN json_type(j, 'city') = 'VARCHAR' THEN j ->> 'city' END AS city
FROM (SELECT CASE WHEN json_valid(line) THEN line END AS j
      FROM ({sql.object_lines("people/%.jsonl")}))
WHERE json_type(j) = 'OBJECT'
"""

DERIVED_PEOPLE = f"""
SELECT try(id * 2) AS double_id, nullif(name, '') AS name, try(age + 5) AS age_plus_5
FROM ({PEOPLE})
"""

REPLY_WEEKS = f"""
WITH replies AS (
    SELECT object_key, {sql.json("file_bytes")} AS j,
           CASE WHEN json_type(j, '$.data.fiscalCalendar') = 'ARRAY'
                THEN json_extract(j, '$.data.fiscalCalendar[*]')
                WHEN json_type(j, '$.data.fiscalCalendarDate') = 'OBJECT'
                THEN [json_extract(j, '$.data.fiscalCalendarDate')] END AS weeks
    FROM landing_files WHERE object_key LIKE 'calendar/%.json'
)
SELECT object_key, list_pos, w ->> 'weekStart' AS week_start, w ->> 'weekEnd' AS week_end,
       try_cast(w ->> 'year' AS INTEGER) AS fiscal_year,
       try_cast(w ->> 'week' AS INTEGER) AS fiscal_week,
       try_cast(w ->> 'quarter' AS INTEGER) AS fiscal_quarter,
       try_cast(w ->> 'period' AS INTEGER) AS fiscal_period
FROM (SELECT object_key, unnest(weeks) AS w, generate_subscripts(weeks, 1)::INTEGER - 1 AS list_pos
      FROM replies)
"""

DECLARED_FIELDS = f"""
WITH lists AS (
    SELECT object_key, json_extract({sql.json("file_bytes")}, '$[*]') AS fields
    FROM landing_files WHERE object_key LIKE 'schemas/%.json'
)
SELECT object_key, field_pos, f ->> 'name' AS field_name,
       CASE upper(f ->> 'type') WHEN 'STRING' THEN 'string' WHEN 'INTEGER' THEN 'bigint'
            WHEN 'FLOAT' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
            WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'DATETIME' THEN 'timestamp_ntz'
       END AS data_type,
       upper(f ->> 'mode') IS DISTINCT FROM 'REQUIRED' AS nullable
FROM (SELECT object_key, unnest(fields) AS f,
             generate_subscripts(fields, 1)::INTEGER - 1 AS field_pos
      FROM lists)
"""
