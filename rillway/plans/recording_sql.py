"""Shared DuckDB SQL fragments: CTEs over the recorded tables, with parsed payloads and naive UTC timestamps."""

from __future__ import annotations

from rillway.schemas import USER_FIELDS

USER_COLUMNS = ", ".join(USER_FIELDS)
ARRIVAL_ORDER = "msg_ts, msg_partition, msg_offset"
NEWEST_FILE_ROW_FIRST = "file_mtime DESC, file_id DESC, file_row DESC"
UTF_8_TEXT = "try(decode(msg_value))"
LATIN_1_TEXT = """array_to_string(list_transform(
    regexp_extract_all(hex(msg_value), '..'), lambda pair: chr(('0x' || pair)::INTEGER)), '')"""


def with_ctes(*ctes: str) -> str:
    """Build a ``WITH RECURSIVE`` clause from the given common table expressions."""
    return "WITH RECURSIVE " + ",\n".join(ctes)


def _select_in_utc(table: str, *timestamp_columns: str) -> str:
    converted = ", ".join(
        f"{column} AT TIME ZONE 'UTC' AS {column}" for column in timestamp_columns
    )
    return f"SELECT * REPLACE ({converted}) FROM {table}"


def _parse_payloads(table: str, decode_expr: str = UTF_8_TEXT) -> str:
    return f"""
        SELECT *, CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS doc
        FROM (SELECT *, {decode_expr} AS text FROM ({_select_in_utc(table, "msg_ts")}))"""


def _json_field(name: str, json_types: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{name}') IN ({json_types}) "
        f"THEN TRY_CAST(json_extract_string(doc, '$.{name}') AS {sql_type}) END"
    )


def _string_field(name: str) -> str:
    return _json_field(name, "'VARCHAR'", "VARCHAR")


def _integer_field(name: str, sql_type: str) -> str:
    return _json_field(name, "'BIGINT', 'UBIGINT'", sql_type)


def _time(name: str) -> str:
    naive_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({_string_field(name)}, '{naive_pattern}') THEN {_string_field(name)} || 'Z'
        WHEN regexp_full_match({_string_field(name)}, '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN {_string_field(name)}
        END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'"""


def build_registrations_cte(decode_expr: str) -> str:
    """Build the ``registrations`` CTE, decoding payloads with the SQL expression ``decode_expr``."""
    string_fields = [
        name
        for name in USER_FIELDS
        if name not in ("registration_dttm", "id", "salary")
    ]
    return f"""registrations AS (
    SELECT *, doc IS NOT NULL AS readable,
        {_time("registration_dttm")} AS registration_dttm,
        date_trunc('second', registration_dttm) AS registration_ts,
        {_integer_field("id", "BIGINT")} AS id,
        {_json_field("salary", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")} AS salary,
        {", ".join(f"{_string_field(name)} AS {name}" for name in string_fields)}
    FROM ({_parse_payloads("user_topic", decode_expr)}))"""


REGISTRATIONS_CTE = build_registrations_cte(UTF_8_TEXT)

SALES_CTE = f"""sales AS (
    SELECT *, doc IS NOT NULL AS readable,
        {_string_field("sale_dt")} AS sale_dt,
        date_trunc('second', {_time("sale_dt")}) AS sale_ts,
        {_integer_field("price", "INTEGER")} AS price,
        {_integer_field("user_id", "BIGINT")} AS user_id
    FROM ({_parse_payloads("sale_topic")}))"""

IS_FIRST_ARRIVAL = f"row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER}) = 1"

# Requires REGISTRATIONS_CTE.
DAILY_BATCHES_CTE = "daily AS (SELECT *, dense_rank() OVER (ORDER BY msg_ts::DATE) - 1 AS batch_no FROM registrations)"

# Requires REGISTRATIONS_CTE.
WATERMARKED_CTE = """watermarked AS (
    SELECT *, max(registration_ts) OVER earlier_days - INTERVAL 24 HOURS AS watermark_ts
    FROM registrations WHERE id IS NOT NULL AND registration_ts IS NOT NULL
    WINDOW earlier_days AS (
        ORDER BY msg_ts::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))"""

# Requires REGISTRATIONS_CTE.
SIGNUPS_CTE = f"""signups AS (
    SELECT id, registration_ts, country FROM registrations
    WHERE id IS NOT NULL AND registration_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER}) = 1)"""

TEXT_MESSAGES_CTE = f"""texts AS (
    SELECT *, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text
    FROM ({_select_in_utc("text_topics", "msg_ts")}))"""

ALL_MESSAGES_CTE = f"""messages AS (
    SELECT 'user_topic' AS source, * FROM ({_select_in_utc("user_topic", "msg_ts")})
    UNION ALL SELECT 'sale_topic', * FROM ({_select_in_utc("sale_topic", "msg_ts")})
    UNION ALL SELECT 'text_topics', * FROM ({_select_in_utc("text_topics", "msg_ts")}))"""

USER_FILES_CTE = (
    f"files AS ({_select_in_utc('user_files', 'file_mtime', 'registration_dttm')})"
)

# Requires USER_FILES_CTE.
CURRENT_USERS_CTE = f"""users AS (
    SELECT * FROM files WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {NEWEST_FILE_ROW_FIRST}) = 1)"""

USER_UPDATES_CTE = f"updates AS ({_select_in_utc('user_updates', 'registration_dttm')})"

CHANGE_FEED_CTE = f"feed AS ({_select_in_utc('user_changes', 'commit_ts')})"

# Requires CHANGE_FEED_CTE.
EFFECTIVE_CHANGES_CTE = """deciding AS (
    SELECT * FROM feed WHERE id IS NOT NULL AND change_type IN ('delete', 'insert', 'update_postimage'))"""

STORED_COUNTS_CTE = f"stored AS ({_select_in_utc('stored_counts', 'window_start')})"

PROGRESS_EVENTS_CTE = f"""logged AS (
    SELECT DISTINCT *, duration_ms.trigger_execution AS duration
    FROM ({_select_in_utc("progress_log", "trigger_ts")}))"""
