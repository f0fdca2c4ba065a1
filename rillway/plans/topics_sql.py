"""The results of :mod:`rillway.plans.topics`, stated in DuckDB's SQL."""

from rillway.plans.recording_sql import (
    ALL_MESSAGES_CTE,
    ARRIVAL_ORDER,
    LATIN_1_TEXT,
    REGISTRATIONS_CTE,
    SALES_CTE,
    TEXT_MESSAGES_CTE,
    UTF_8_TEXT,
    with_ctes,
)
from rillway.schemas import SALE, USER

TAILED_TEXT = f"""{with_ctes(TEXT_MESSAGES_CTE)}
SELECT msg_partition, msg_offset, key_text, value_text FROM texts WHERE topic = 'test_topic'"""

TEXT_FROM_TIME = f"""{with_ctes(TEXT_MESSAGES_CTE)}
SELECT topic, msg_partition, msg_offset, msg_ts, key_text, value_text FROM texts
WHERE starts_with(topic, 'test_')
QUALIFY msg_offset >=
    min(msg_offset) FILTER (msg_ts >= TIMESTAMP '2024-01-28') OVER (PARTITION BY topic, msg_partition)"""

LATEST_VALUES = f"""{with_ctes(TEXT_MESSAGES_CTE)}
SELECT topic, key_text, value_text, {ARRIVAL_ORDER} FROM texts WHERE key_text IS NOT NULL
QUALIFY msg_value IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY topic, key_text ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC)"""

ARCHIVE_INVENTORY = f"""{with_ctes(ALL_MESSAGES_CTE)}
SELECT topic, msg_ts::DATE AS msg_date, count(*) AS n_messages, count(*) - count(msg_value) AS n_null_values,
    coalesce(sum(octet_length(msg_key)), 0)::BIGINT AS key_bytes,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM messages GROUP BY ALL"""

CONSUMER_POSITIONS = f"""{with_ctes(ALL_MESSAGES_CTE)}
SELECT topic, msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS next_offset, max(msg_ts) AS last_msg_ts
FROM messages GROUP BY ALL"""

DECODED_PAYLOADS = f"""
SELECT msg_partition, msg_offset,
    CASE WHEN utf8 IS NOT NULL THEN 'utf-8' WHEN msg_value IS NOT NULL THEN 'iso-8859-1' END AS charset,
    coalesce(utf8, {LATIN_1_TEXT}) AS payload,
    octet_length(msg_value)::INTEGER AS n_bytes, length(payload)::INTEGER AS n_chars
FROM (SELECT *, {UTF_8_TEXT} AS utf8 FROM user_topic)"""


def _validation_errors_sql(
    source: str, parsed_cte: str, field_to_column: dict[str, str]
) -> str:
    invalid_field_exprs = [
        f"CASE WHEN json_type(doc, '$.{field}') <> 'NULL' AND {column} IS NULL THEN '{field}' END"
        for field, column in sorted(field_to_column.items())
    ]
    return f"""
    SELECT '{source}' AS source, msg_partition, msg_offset, msg_value, text, readable,
        nullif(concat_ws(',', {", ".join(invalid_field_exprs)}), '') AS bad_fields
    FROM {parsed_cte}"""


_USER_CHECKS = {
    "id": "id",
    "registration_dttm": "registration_dttm",
    "salary": "salary",
}
_SALE_CHECKS = {"price": "price", "sale_dt": "sale_ts", "user_id": "user_id"}

REJECTS = f"""{with_ctes(REGISTRATIONS_CTE, SALES_CTE)}
SELECT source, msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value' WHEN text IS NULL THEN 'bad_encoding'
        WHEN NOT readable THEN 'bad_json' WHEN bad_fields IS NOT NULL THEN 'bad_field' END AS reason,
    bad_fields
FROM ({_validation_errors_sql("user_topic", "registrations", _USER_CHECKS)}
    UNION ALL {_validation_errors_sql("sale_topic", "sales", _SALE_CHECKS)})
WHERE reason IS NOT NULL"""

FIELD_CENSUS = f"""{with_ctes(REGISTRATIONS_CTE, SALES_CTE)},
documents AS (
    SELECT 'user_topic' AS source, msg_ts, doc, {USER.names} AS names FROM registrations WHERE readable
    UNION ALL SELECT 'sale_topic', msg_ts, doc, {SALE.names} FROM sales WHERE readable)
SELECT source, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(field.type)
        ELSE 'number' END AS json_type,
    count(*) AS n_messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
    list_contains(names, field.key) AS declared
FROM documents, json_each(doc) AS field GROUP BY ALL"""

OFFSET_AUDIT = f"""{with_ctes(ALL_MESSAGES_CTE)},
gaps AS (
    SELECT *, coalesce(msg_offset - 1 - lag(msg_offset) OVER in_order, 0) AS gap FROM messages
    WINDOW in_order AS (PARTITION BY source, topic, msg_partition ORDER BY msg_offset))
SELECT source, topic, msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS n_gaps, sum(gap)::BIGINT AS n_missing,
    max(gap) AS longest_gap, count(*) / sum(count(*)) OVER (PARTITION BY source, topic) AS topic_share
FROM gaps GROUP BY source, topic, msg_partition"""

LATENESS = f"""{with_ctes(REGISTRATIONS_CTE, SALES_CTE)},
timed AS (
    SELECT 'user_topic' AS source, {ARRIVAL_ORDER}, registration_ts AS event_ts FROM registrations
    UNION ALL SELECT 'sale_topic', {ARRIVAL_ORDER}, sale_ts FROM sales),
marked AS (
    SELECT source, event_ts, max(event_ts) OVER earlier AS newest FROM timed WHERE event_ts IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY source ORDER BY {ARRIVAL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
limits AS (
    SELECT source, unnest([1, 6, 12, 24, 48, 96]) AS delay_hours
    FROM (SELECT unnest(['user_topic', 'sale_topic']) AS source))
SELECT source, delay_hours, count(event_ts) AS n_events,
    count(*) FILTER (event_ts <= newest - to_hours(delay_hours)) AS n_late
FROM limits LEFT JOIN marked USING (source) GROUP BY ALL"""
