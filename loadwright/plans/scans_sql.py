"""DuckDB reference queries for `loadwright.plans.scans`."""

from loadwright.plans import common_sql as sql


def _integer_columns(start_index: int, names: str) -> str:
    columns = enumerate(names.split(), start_index)
    return ", ".join(
        f"{sql.integer(f'c[{i}]', 'INTEGER')} AS {name}" for i, name in columns
    )


def _last_valid(label: str, value_expr: str) -> str:
    return f"arg_max({value_expr}, line_no) FILTER (label = '{label}')"


WORD_ROWS = f"""
SELECT object_key, line_no,
       {_integer_columns(1, "level page_num block_num par_num line_num word_num")},
       {_integer_columns(7, "box_left box_top box_width box_height")},
       {sql.decimal("c[11]")} AS conf, coalesce(c[12], '') AS text
FROM (SELECT *, string_split(line, chr(9)) AS c FROM ({sql.object_lines("scans/%.tsv")}))
WHERE line_no > 1 AND len(c) IN (11, 12)
"""

CHARACTER_BOXES = f"""
SELECT object_key, line_no, c[1] AS symbol,
       {_integer_columns(2, "box_left box_bottom box_right box_top page")}
FROM (SELECT *, string_split(line, ' ') AS c FROM ({sql.object_lines("scans/%.box")}))
WHERE len(c) = 6
"""

_DIGITS = sql.typed("value", "[0-9]+", "INTEGER")

ORIENTATIONS = f"""
WITH pairs AS (
    SELECT object_key, line_no, c[1] AS label, c[2] AS value
    FROM (SELECT *, string_split(line, ': ') AS c FROM ({sql.object_lines("scans/%.osd")}))
    WHERE len(c) = 2
)
SELECT object_key, {_last_valid("Page number", _DIGITS)} AS page_num,
       {_last_valid("Orientation in degrees", _DIGITS)} AS orientation,
       {_last_valid("Rotate", _DIGITS)} AS rotate,
       {_last_valid("Orientation confidence", sql.decimal("value"))} AS orientation_conf,
       {_last_valid("Script", "value")} AS script,
       {_last_valid("Script confidence", sql.decimal("value"))} AS script_conf
FROM landing_files LEFT JOIN pairs USING (object_key)
WHERE object_key LIKE 'scans/%.osd' GROUP BY object_key
"""

PRINTED_LINES = f"""
SELECT object_key, page_num, block_num, par_num, line_num,
       string_agg(text, ' ' ORDER BY word_num, line_no) AS line_text, count(*) AS words,
       avg(conf) AS mean_conf
FROM ({WORD_ROWS})
WHERE level = 5 AND COLUMNS('_num$|conf') IS NOT NULL AND regexp_matches(text, '[^ ]')
GROUP BY ALL
"""

PAGE_TEXTS = f"""
SELECT object_key, page_num,
       string_agg(line_text, chr(10) ORDER BY block_num, par_num, line_num) AS page_text,
       sum(words)::BIGINT AS words, weighted_avg(mean_conf, words) AS mean_conf
FROM ({PRINTED_LINES}) GROUP BY object_key, page_num
"""
