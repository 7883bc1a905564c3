"""DuckDB SQL reference queries for `loadwright.plans.logs`."""

from loadwright.plans import common_sql as sql

_IS_FLAGGED = "regexp_matches(log_line, 'ERROR|WARNING|CRITICAL')"


def _is_suppressed(text_expr: str) -> str:
    return f"""EXISTS (
        SELECT 1
        FROM (SELECT object_key, line_no AS rule_no, unnest(string_split(line, ',')) AS term
              FROM ({sql.object_lines("rules/%")}) WHERE regexp_matches(line, '\\S'))
        GROUP BY object_key, rule_no HAVING bool_and(contains({text_expr}, term))
    )"""


FLAGGED_LINES = f"""
SELECT log_file, line_no, log_line, logged_at, level, string_split(source, '.')[1] AS module,
       CASE WHEN contains(source, '.') THEN substr(source, strpos(source, '.') + 1) END
           AS function_name,
       message
FROM ({sql.PARSED_LOG_LINES}) WHERE {_IS_FLAGGED}
"""

UNSUPPRESSED_LINES = f"""
SELECT log_file, line_no, log_line FROM job_logs WHERE NOT {_is_suppressed("log_line")}
"""

ALERT_DIGESTS = f"""
SELECT log_file, job_name, flagged_lines, {_is_suppressed("text")} AS suppressed,
       '*`[' || job_name || ']`*' || chr(10) || '>' || replace(text, chr(10), chr(10) || '>')
           AS digest
FROM (SELECT log_file, job_name, count(*) AS flagged_lines,
             string_agg(log_line || chr(10), '' ORDER BY line_no) AS text
      FROM job_logs WHERE {_IS_FLAGGED} GROUP BY ALL)
"""

ASSEMBLED_RECORDS = f"""
SELECT log_file, record_no AS line_no, max(logged_at) AS logged_at, max(level) AS level,
       max(source) AS source, count(*) AS lines,
       string_agg(coalesce(message, log_line), chr(10) ORDER BY line_no) AS message
FROM (SELECT *, max(line_no) FILTER (logged_at IS NOT NULL)
                    OVER (PARTITION BY log_file ORDER BY line_no) AS record_no
      FROM ({sql.PARSED_LOG_LINES}))
WHERE record_no IS NOT NULL GROUP BY log_file, record_no
"""

RUN_SUMMARIES = f"""
SELECT log_file, job_name, count(*) AS lines, min(logged_at) AS started_at,
       date_diff('second', min(logged_at), max(logged_at)) AS seconds,
       count(*) FILTER (level = 'WARNING') AS warnings,
       count(*) FILTER (level IN ('ERROR', 'CRITICAL')) AS errors,
       coalesce(bool_or(starts_with(message, 'End of the job')), false) AS finished
FROM ({sql.PARSED_LOG_LINES}) GROUP BY log_file, job_name
"""

PREFIXED_ASCII_LINES = r"""
SELECT 'Demo >> ' || regexp_replace(regexp_replace(log_line, '[\r\n]', ' ', 'g'),
                                    '[^[:ascii:]]', '?', 'g') AS line
FROM job_logs
"""
