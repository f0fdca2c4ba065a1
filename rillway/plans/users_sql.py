"""The results of :mod:`rillway.plans.users`, stated in DuckDB's SQL."""

from rillway.plans.recording_sql import (
    DAILY_BATCHES_CTE,
    USER_FILES_CTE,
    REGISTRATIONS_CTE,
    USER_UPDATES_CTE,
    USER_COLUMNS,
    CURRENT_USERS_CTE,
    with_ctes,
)
from rillway.schemas import USER

_RANGES = """
    min(registration_dttm) AS min_registration_dttm, max(registration_dttm) AS max_registration_dttm,
    min(salary) AS min_salary, max(salary) AS max_salary"""

EXPLORED_PROFILE = (
    f"{with_ctes(USER_FILES_CTE)} SELECT count(id) AS count_id, {_RANGES} FROM files"
)

EXPORTED_USERS = f"{with_ctes(USER_FILES_CTE)} SELECT {USER_COLUMNS} FROM files"

FIRST_USERS = f"""{with_ctes(USER_FILES_CTE)}
SELECT (row_number() OVER (ORDER BY id NULLS LAST, file_id, file_row))::INTEGER AS row_no,
    file_id, file_row, {USER_COLUMNS}
FROM files QUALIFY row_no <= 50"""


def _column_profile_sql(column: str, is_string: bool) -> str:
    return f"""
    SELECT '{column}' AS column_name, count({column}) AS n_filled, count(*) - count({column}) AS n_null,
        count(DISTINCT {column}) AS n_distinct,
        ({f"count(*) FILTER ({column} = '')" if is_string else "NULL"})::BIGINT AS n_empty,
        ({f"max(length({column}))" if is_string else "NULL"})::INTEGER AS max_length
    FROM user_files"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(f.name, f.dataType.typeName() == "string") for f in USER
)

COUNTRY_PROFILES = f"""{with_ctes(USER_FILES_CTE)}
SELECT grouping(country) = 1 AS is_total, country, count(*) AS count_by_country, count(id) AS count_id,
    count(DISTINCT id) AS distinct_ids, {_RANGES}
FROM files GROUP BY ROLLUP (country)"""

SALARY_SPLIT = """
SELECT if(salary IS NULL, 'missing', 'present') AS output_name, file_id, file_row, id, country, salary
FROM user_files"""

CURRENT_USERS = f"""{with_ctes(USER_FILES_CTE, CURRENT_USERS_CTE)}
SELECT file_id, file_row, {USER_COLUMNS}, n_copies
FROM users JOIN (SELECT id, count(*) AS n_copies FROM files GROUP BY id) USING (id)"""

ALL_USER_RECORDS = f"""{with_ctes(USER_FILES_CTE, USER_UPDATES_CTE, REGISTRATIONS_CTE)}
SELECT 'user_files' AS source, {USER_COLUMNS} FROM files
UNION ALL SELECT 'user_updates', {USER_COLUMNS} FROM updates
UNION ALL SELECT 'user_topic', {USER_COLUMNS} FROM registrations WHERE readable"""

LINKED_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS kind,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM user_files
    UNION SELECT id, 'cc', trim(cc, ' ') FROM user_files),
spokes AS (
    SELECT id AS a, min(id) OVER (PARTITION BY kind, contact) AS b
    FROM contacts WHERE id IS NOT NULL AND contact <> ''),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (id, origin) AS (
    SELECT DISTINCT id, id FROM user_files WHERE id IS NOT NULL
    UNION SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b)
SELECT id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS n_accounts
FROM reached GROUP BY id"""

REPLAYED_FILES = f"""{with_ctes(USER_FILES_CTE)}
SELECT batch_no, file_id, file_row, {USER_COLUMNS}
FROM files JOIN (
    SELECT file_id, row_number() OVER (ORDER BY max(file_mtime) DESC, file_id DESC) - 1 AS batch_no
    FROM files GROUP BY file_id) USING (file_id)"""

LOAD_LOG = """
WITH landing AS (
    SELECT file_id, row_number() OVER (ORDER BY max(file_mtime), file_id) - 1 AS load_no
    FROM user_files GROUP BY file_id),
loaded AS (
    SELECT file_id, load_no, id, min(load_no) OVER (PARTITION BY id) AS first_load
    FROM user_files JOIN landing USING (file_id))
SELECT file_id, load_no, count(*) AS n_rows, count(*) - count(id) AS n_null_ids,
    count(DISTINCT id) FILTER (first_load = load_no) AS n_new_ids,
    count(DISTINCT id) FILTER (first_load < load_no) AS n_known_ids
FROM loaded GROUP BY ALL"""

CORRECTED_USERS = f"""{with_ctes(USER_FILES_CTE, CURRENT_USERS_CTE, USER_UPDATES_CTE)},
newest AS (
    SELECT * FROM updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_id DESC) = 1)
SELECT {USER_COLUMNS}, if(id IN (SELECT id FROM users), 'updated', 'inserted') AS merge_action FROM newest
UNION ALL SELECT {USER_COLUMNS}, 'kept' FROM users ANTI JOIN newest USING (id)"""

CORRECTION_CHANGES = f"""{with_ctes(USER_FILES_CTE, CURRENT_USERS_CTE, USER_UPDATES_CTE)},
states AS (
    SELECT NULL::BIGINT AS commit_version, id, struct_pack({USER_COLUMNS}) AS image FROM users
    UNION ALL
    SELECT batch_no, id, struct_pack({USER_COLUMNS}) FROM updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, batch_no ORDER BY update_id DESC) = 1),
steps AS (
    SELECT *, lag(image) OVER (PARTITION BY id ORDER BY commit_version NULLS FIRST) AS earlier FROM states
    QUALIFY commit_version IS NOT NULL AND earlier IS DISTINCT FROM image)
SELECT commit_version, if(earlier IS NULL, 'insert', 'update_postimage') AS change_type, unnest(image)
FROM steps
UNION ALL SELECT commit_version, 'update_preimage', unnest(earlier) FROM steps WHERE earlier IS NOT NULL"""

UPSERTED_USERS = f"""{with_ctes(USER_FILES_CTE, CURRENT_USERS_CTE, REGISTRATIONS_CTE)},
latest AS (
    SELECT * FROM registrations WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1)
SELECT {USER_COLUMNS}, msg_ts AS updated_at FROM latest
UNION ALL SELECT {USER_COLUMNS}, NULL FROM users ANTI JOIN latest USING (id)"""

FOLLOWED_USERS = f"""{with_ctes(REGISTRATIONS_CTE, DAILY_BATCHES_CTE)},
joined AS (SELECT coalesce(max(batch_no), 0) AS joined_at FROM daily WHERE msg_ts < TIMESTAMP '2024-01-27'),
written AS (
    SELECT batch_no, id, struct_pack({USER_COLUMNS}) AS new FROM daily WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1),
steps AS (
    SELECT *, lag(new) OVER in_order AS old, lead(batch_no) OVER in_order AS next_batch_no
    FROM written, joined WINDOW in_order AS (PARTITION BY id ORDER BY batch_no)),
later AS (SELECT * FROM steps WHERE batch_no > joined_at AND old IS DISTINCT FROM new)
SELECT commit_version, change_type, unnest(image) FROM (
    SELECT joined_at AS commit_version, 'insert' AS change_type, new AS image
    FROM steps WHERE batch_no <= joined_at AND coalesce(next_batch_no > joined_at, true)
    UNION ALL SELECT batch_no, if(old IS NULL, 'insert', 'update_postimage'), new FROM later
    UNION ALL SELECT batch_no, 'update_preimage', old FROM later WHERE old IS NOT NULL)"""
