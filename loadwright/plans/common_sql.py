"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def typed(text: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts `text` if it fully matches `pattern` and returns null otherwise."""
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {data_type}) END"


def integer(text: str, data_type: str = "BIGINT") -> str:
    """Build SQL that parses an optionally signed integer."""
    return typed(text, "[+-]?[0-9]+", data_type)


def decimal(text: str) -> str:
    """Build SQL that parses a decimal number without an exponent."""
    return typed(text, "[+-]?[0-9]+([.][0-9]+)?", "DOUBLE")


def date(text: str) -> str:
    """Build SQL that parses a `yyyy-MM-dd` date."""
    return typed(text, DATE_PATTERN, "DATE")


def datetime(text: str, *, allow_date: bool = False) -> str:
    """Build SQL that parses a timestamp, also accepting date-only values if `allow_date` is true."""
    return typed(
        text, f"{DATE_PATTERN}( {TIME_PATTERN}){'?' if allow_date else ''}", "TIMESTAMP"
    )


def utc_time(text: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp with a `Z` suffix."""
    return typed(text, f"{DATE_PATTERN}T{TIME_PATTERN}([.][0-9]+)?Z", "TIMESTAMP")


def latin1(data: str) -> str:
    """Build SQL that decodes bytes as Latin-1."""
    characters = f"[chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex({data}), '..')]"
    return f"CASE WHEN {data} IS NOT NULL THEN coalesce(array_to_string({characters}, ''), '') END"


def json(data: str) -> str:
    """Build SQL that decodes bytes if they are valid UTF-8 JSON and returns null otherwise."""
    return f"CASE WHEN json_valid(try(decode({data}))) THEN try(decode({data})) END"


def csv_fields(record: str, spaces: str = "") -> str:
    """Build SQL that splits a CSV record into unquoted fields, with null for empty fields."""
    quoted_content = '(?:[^"]|"")*'
    raw_fields = f"""regexp_extract_all(',' || {record}, ',{spaces}((?:"{quoted_content}"?)?[^,]*)', 1)"""
    unquoted = f"""replace(regexp_extract(cell, '^"({quoted_content})', 1), '""', '"')
        || regexp_replace(cell, '^"{quoted_content}"?', '')"""
    return f"[nullif({unquoted}, '') FOR cell IN {raw_fields}]"


def object_lines(key_pattern: str) -> str:
    """Select `object_key`, `line_no` and `line` from UTF-8 objects matching a LIKE pattern."""
    return f"""
    SELECT object_key, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM (SELECT object_key,
                 regexp_split_to_array(regexp_replace(decode(file_bytes), '\\r?\\n$', ''),
                                       '\\r?\\n') AS lines
          FROM landing_files WHERE object_key LIKE '{key_pattern}' AND octet_length(file_bytes) > 0)
    """


def csv_records(key_pattern: str, text: str) -> str:
    """Select `object_key`, `header`, `fields` and `record_no`, where record 0 is the header."""
    record_pattern = """(?:"[^"]*"|[^"\\r\\n])+"""
    return f"""
    SELECT object_key, record_no, {csv_fields("first_record")} AS header,
           {csv_fields("record")} AS fields
    FROM (SELECT object_key, records[1] AS first_record, unnest(records) AS record,
                 generate_subscripts(records, 1) - 1 AS record_no
          FROM (SELECT object_key, regexp_extract_all({text}, '{record_pattern}') AS records
                FROM landing_files WHERE object_key LIKE '{key_pattern}'))
    """


def field_by_header(name: str) -> str:
    """Build SQL that looks up a `csv_records` field by name, using its file's header."""
    return f"fields[list_position(header, '{name}')]"


CURRENT_ORDERS = """
    SELECT * FROM store_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_ts DESC) = 1
"""

STORE_ZONES = """
    SELECT source_location_id AS store_id, min(nullif(time_zone2, '')) AS zone
    FROM stores GROUP BY 1
"""

_RECORD_LINE_PATTERN = (
    f"(?s)^({DATE_PATTERN} [0-9:]{{8}}) \\[([A-Z]+)\\] : <(.*?)> : (.*)$"
)

PARSED_LOG_LINES = f"""
    SELECT log_file, line_no, job_name, log_line, {datetime("part.time")} AS logged_at,
           CASE WHEN logged_at IS NOT NULL THEN part.level END AS level,
           CASE WHEN logged_at IS NOT NULL THEN part.source END AS source,
           CASE WHEN logged_at IS NOT NULL THEN part.message END AS message
    FROM (SELECT *, regexp_extract(log_line, '{_RECORD_LINE_PATTERN}',
                                   ['time', 'level', 'source', 'message']) AS part
          FROM job_logs)
"""
