"""The results of :mod:`rillway.plans.stored_counts`, stated in DuckDB's SQL."""

from rillway.plans.recording_sql import (
    DAILY_BATCHES_CTE,
    USER_FILES_CTE,
    IS_FIRST_ARRIVAL,
    LATIN_1_TEXT,
    REGISTRATIONS_CTE,
    STORED_COUNTS_CTE,
    CURRENT_USERS_CTE,
    UTF_8_TEXT,
    WATERMARKED_CTE,
    build_registrations_cte,
    with_ctes,
)


def _build_recount_cte(source_table: str) -> str:
    return f"""recount AS (
    SELECT registration_dttm::DATE::TIMESTAMP AS window_start, country, count(DISTINCT id) AS count_by_country
    FROM {source_table} WHERE id IS NOT NULL AND registration_dttm IS NOT NULL GROUP BY ALL)"""


RECOUNTED = (
    f"{with_ctes(USER_FILES_CTE, _build_recount_cte('files'))} SELECT * FROM recount"
)

BACKFILLED = f"""{with_ctes(REGISTRATIONS_CTE, STORED_COUNTS_CTE, _build_recount_cte("registrations"))},
recent AS (SELECT * FROM recount WHERE window_start >= TIMESTAMP '2024-01-24')
SELECT * FROM recent UNION ALL SELECT * FROM stored ANTI JOIN recent USING (window_start)"""

GREATEST_TOTALS = f"""{with_ctes(REGISTRATIONS_CTE, STORED_COUNTS_CTE, _build_recount_cte("registrations"))}
SELECT window_start, country, max(count_by_country) AS count_by_country
FROM (SELECT * FROM stored UNION ALL SELECT * FROM recount) GROUP BY ALL"""

RECONCILIATION = f"""{with_ctes(USER_FILES_CTE, CURRENT_USERS_CTE, STORED_COUNTS_CTE, _build_recount_cte("users"))},
sides AS (
    SELECT *, true AS is_stored FROM stored
    UNION ALL SELECT *, false FROM recount SEMI JOIN stored USING (window_start))
SELECT window_start, country, count(*) FILTER (is_stored) AS stored_rows,
    max(count_by_country) FILTER (is_stored) AS stored_count,
    coalesce(max(count_by_country) FILTER (NOT is_stored), 0) AS actual_count,
    CASE WHEN stored_rows = 0 THEN 'missing' WHEN stored_rows > 1 THEN 'repeated'
        WHEN actual_count = 0 THEN 'extra' WHEN actual_count = stored_count THEN 'equal'
        ELSE 'different' END AS verdict
FROM sides GROUP BY window_start, country"""

_CHARSET_FALLBACK_CTE = build_registrations_cte(
    f"coalesce({UTF_8_TEXT}, {LATIN_1_TEXT})"
)

SERVED_TABLES = f"""{with_ctes(STORED_COUNTS_CTE, _CHARSET_FALLBACK_CTE, DAILY_BATCHES_CTE, WATERMARKED_CTE)},
batches AS (SELECT DISTINCT batch_no, msg_ts::DATE AS msg_date FROM daily),
counted AS (
    SELECT * FROM watermarked WHERE watermark_ts IS NULL OR registration_ts > watermark_ts QUALIFY {IS_FIRST_ARRIVAL})
SELECT batch_no, window_start, country, max(count_by_country) AS count_by_country FROM (
    SELECT batch_no, window_start, country, count_by_country FROM batches, stored
    UNION ALL
    SELECT batch_no, registration_ts::DATE::TIMESTAMP, country, count(*)
    FROM batches JOIN counted ON msg_ts::DATE <= msg_date GROUP BY ALL)
GROUP BY ALL"""
