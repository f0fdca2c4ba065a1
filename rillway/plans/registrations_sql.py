"""The results of :mod:`rillway.plans.registrations`, stated in DuckDB's SQL."""

from rillway.plans.recording_sql import (
    ARRIVAL_ORDER,
    DAILY_BATCHES_CTE,
    IS_FIRST_ARRIVAL,
    LATIN_1_TEXT,
    REGISTRATIONS_CTE,
    SIGNUPS_CTE,
    USER_COLUMNS,
    UTF_8_TEXT,
    WATERMARKED_CTE,
    build_registrations_cte,
    with_ctes,
)

_ON_TIME_CTE = f"""fresh AS (
    SELECT * FROM daily WHERE id IS NOT NULL AND registration_ts >= msg_ts - INTERVAL 24 HOURS
    QUALIFY {IS_FIRST_ARRIVAL})"""

_TRAILING_COUNTS_CTE = f"""clocks AS (
    SELECT as_of, row_number() OVER (ORDER BY as_of) - 1 AS commit_version FROM (
        SELECT DISTINCT time_bucket(INTERVAL 12 HOURS, msg_ts) + INTERVAL 12 HOURS AS as_of
        FROM registrations)),
live AS (
    SELECT as_of, commit_version, country FROM clocks JOIN registrations
        ON msg_ts < as_of AND id IS NOT NULL AND registration_ts >= as_of - INTERVAL 24 HOURS
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY {ARRIVAL_ORDER}) = 1),
counts AS (SELECT as_of, commit_version, country, count(*) AS count_by_country FROM live GROUP BY ALL)"""

# Converts the "steps" CTE (commit_version, country, old and new count) into change feed rows.
_CHANGE_ROWS = """
SELECT commit_version, if(old IS NULL, 'insert', 'update_postimage') AS change_type, country,
    new::BIGINT AS count_by_country
FROM steps WHERE new IS NOT NULL AND old IS DISTINCT FROM new
UNION ALL
SELECT commit_version, if(new IS NULL, 'delete', 'update_preimage'), country, old::BIGINT
FROM steps WHERE old IS NOT NULL AND old IS DISTINCT FROM new"""

INGESTED_REGISTRATIONS = f"""{with_ctes(REGISTRATIONS_CTE)}
SELECT msg_partition, msg_offset, {USER_COLUMNS}, registration_ts
FROM registrations WHERE id IS NOT NULL AND registration_dttm IS NOT NULL"""

RECENT_COUNTS = f"""{with_ctes(REGISTRATIONS_CTE)}
SELECT country, count(*) AS count_by_country FROM (
    SELECT country FROM registrations WHERE id IS NOT NULL AND registration_ts >= TIMESTAMP '2024-01-30'
    QUALIFY {IS_FIRST_ARRIVAL})
GROUP BY country"""

DAILY_COUNTS = f"""{with_ctes(REGISTRATIONS_CTE, WATERMARKED_CTE)}
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, country, count(*) AS count_by_country
FROM (
    SELECT registration_ts::DATE::TIMESTAMP AS window_start, country FROM watermarked
    WHERE watermark_ts IS NULL OR registration_ts > watermark_ts QUALIFY {IS_FIRST_ARRIVAL})
GROUP BY ALL"""

SLIDING_COUNTS = f"""{with_ctes(REGISTRATIONS_CTE, SIGNUPS_CTE)}
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, country, count(*) AS count_by_country
FROM (SELECT date_trunc('hour', registration_ts) - to_hours(unnest(range(24))) AS window_start, country
      FROM signups)
GROUP BY ALL"""

COUNTRY_TABLE = f"""{with_ctes(REGISTRATIONS_CTE, DAILY_BATCHES_CTE, _ON_TIME_CTE)}
SELECT country, count(*) AS count_by_country FROM fresh GROUP BY country"""

COUNTRY_CHANGES = f"""{with_ctes(REGISTRATIONS_CTE, DAILY_BATCHES_CTE, _ON_TIME_CTE)},
steps AS (
    SELECT batch_no AS commit_version, country, sum(n) OVER (PARTITION BY country ORDER BY batch_no) AS new,
        nullif(new - n, 0) AS old
    FROM (SELECT batch_no, country, count(*) AS n FROM fresh GROUP BY ALL))
{_CHANGE_ROWS}"""

SERVED_COUNTS = f"""{with_ctes(REGISTRATIONS_CTE, DAILY_BATCHES_CTE)},
members AS (SELECT country, id, min(batch_no) AS since FROM daily WHERE id IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT batch_no, country, count(*) AS count_by_country, max(since) = batch_no AS grew
    FROM (SELECT DISTINCT batch_no FROM daily) JOIN members ON since <= batch_no
    GROUP BY batch_no, country)
SELECT 'complete' AS output_mode, batch_no, country, count_by_country FROM totals
UNION ALL SELECT 'update', batch_no, country, count_by_country FROM totals WHERE grew"""

PUBLISHED_TRAILING_COUNTS = f"""{with_ctes(REGISTRATIONS_CTE, _TRAILING_COUNTS_CTE)}
SELECT as_of, country, count_by_country FROM counts"""

TRAILING_COUNT_CHANGES = f"""{with_ctes(REGISTRATIONS_CTE, _TRAILING_COUNTS_CTE)},
steps AS (
    SELECT commit_version, country, max(old) AS old, max(new) AS new FROM (
        SELECT commit_version, country, NULL AS old, count_by_country AS new FROM counts
        UNION ALL SELECT commit_version + 1, country, count_by_country, NULL FROM counts)
    WHERE commit_version IN (SELECT commit_version FROM clocks) GROUP BY ALL)
{_CHANGE_ROWS}"""

FIRST_REGISTRATIONS = f"""{with_ctes(REGISTRATIONS_CTE)}
SELECT {ARRIVAL_ORDER}, {USER_COLUMNS} FROM registrations WHERE id IS NOT NULL QUALIFY {IS_FIRST_ARRIVAL}"""

ONCE_A_DAY_REGISTRATIONS = f"""{with_ctes(REGISTRATIONS_CTE)},
numbered AS MATERIALIZED (
    SELECT msg_partition, msg_offset, msg_ts, id, registration_ts, country,
        row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL_ORDER}) AS place
    FROM registrations WHERE id IS NOT NULL),
passed (id, place, passed_at) AS (
    SELECT id, place, msg_ts FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.id, min(n.place), min(n.msg_ts) FROM passed p
    JOIN numbered n ON n.id = p.id AND n.msg_ts >= p.passed_at + INTERVAL 24 HOURS GROUP BY n.id)
SELECT * EXCLUDE (place) FROM numbered SEMI JOIN passed USING (id, place)"""

LATE_REGISTRATIONS = f"""{with_ctes(REGISTRATIONS_CTE, WATERMARKED_CTE)}
SELECT msg_partition, msg_offset, id, country, registration_ts, watermark_ts
FROM watermarked WHERE registration_ts <= watermark_ts"""

SALVAGED_REGISTRATIONS = f"""{with_ctes(build_registrations_cte(LATIN_1_TEXT))}
SELECT msg_partition, msg_offset, {USER_COLUMNS} FROM registrations WHERE readable AND {UTF_8_TEXT} IS NULL"""

REDELIVERIES = f"""{with_ctes(REGISTRATIONS_CTE)}
SELECT id, count(*) AS n_messages, count(DISTINCT msg_value) AS n_payloads,
    count(DISTINCT [country]) AS n_countries, count(DISTINCT [registration_ts]) AS n_times,
    min(msg_ts) AS first_seen, max(msg_ts) AS last_seen, n_countries > 1 OR n_times > 1 AS conflicting
FROM registrations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

SPIKES = f"""{with_ctes(REGISTRATIONS_CTE, SIGNUPS_CTE)},
hourly AS (
    SELECT country, date_trunc('hour', registration_ts) AS hour_start, count(*) AS n_registrations
    FROM signups GROUP BY ALL)
SELECT h.*, coalesce(sum(e.n_registrations), 0)::BIGINT AS previous_24h
FROM hourly h LEFT JOIN hourly e ON e.country IS NOT DISTINCT FROM h.country
    AND e.hour_start >= h.hour_start - INTERVAL 24 HOURS AND e.hour_start < h.hour_start
GROUP BY h.country, h.hour_start, h.n_registrations
HAVING h.n_registrations >= 5 AND h.n_registrations * 24 > 4 * previous_24h"""
