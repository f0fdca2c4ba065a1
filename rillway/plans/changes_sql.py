"""The results of :mod:`rillway.plans.changes`, stated in DuckDB's SQL."""

from rillway.plans.recording_sql import (
    EFFECTIVE_CHANGES_CTE,
    CHANGE_FEED_CTE,
    with_ctes,
)

_VALUE_COLUMNS = "email, country, salary, title"


def _build_snapshot_sql(version: str) -> str:
    return f"""(
    SELECT * FROM deciding WHERE commit_version <= {version}
    QUALIFY change_type <> 'delete'
        AND row_number() OVER (PARTITION BY id ORDER BY commit_version DESC, change_type DESC) = 1)"""


CHANGES_FROM_MIDWAY = f"""{with_ctes(CHANGE_FEED_CTE, EFFECTIVE_CHANGES_CTE)}
SELECT 168::BIGINT AS commit_version, 'insert' AS change_type, id, {_VALUE_COLUMNS} FROM {_build_snapshot_sql("168")}
UNION ALL
SELECT commit_version, change_type, id, {_VALUE_COLUMNS} FROM feed WHERE id IS NOT NULL AND commit_version > 168"""

REPLICA = f"""{with_ctes(CHANGE_FEED_CTE, EFFECTIVE_CHANGES_CTE)}
SELECT id, {_VALUE_COLUMNS}, commit_version AS last_version, commit_ts AS last_commit_ts
FROM {_build_snapshot_sql("(SELECT max(commit_version) FROM feed)")}"""

COUNTRY_COUNTS = """
SELECT country, sum(weight)::BIGINT AS count_by_country,
    sum(if(salary IS NULL, 0, weight))::BIGINT AS count_with_salary
FROM (
    SELECT *, CASE WHEN change_type IN ('insert', 'update_postimage') THEN 1
        WHEN change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END AS weight
    FROM user_changes)
GROUP BY country HAVING count_by_country <> 0 OR count_with_salary <> 0"""

PAST_TABLE = f"""{with_ctes(CHANGE_FEED_CTE, EFFECTIVE_CHANGES_CTE)}
SELECT id, {_VALUE_COLUMNS}, commit_version AS last_version
FROM {_build_snapshot_sql("(SELECT max(commit_version) FROM feed WHERE commit_ts <= TIMESTAMP '2024-01-27')")}"""

NET_CHANGES = f"""{with_ctes(CHANGE_FEED_CTE, EFFECTIVE_CHANGES_CTE)}
SELECT id,
    CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS net_change,
    o.email AS old_email, o.country AS old_country, o.salary AS old_salary, o.title AS old_title,
    n.email AS new_email, n.country AS new_country, n.salary AS new_salary, n.title AS new_title
FROM {_build_snapshot_sql("48")} o FULL JOIN {_build_snapshot_sql("288")} n USING (id)
WHERE (o.id, o.email, o.country, o.salary, o.title)
    IS DISTINCT FROM (n.id, n.email, n.country, n.salary, n.title)"""

HISTORY = f"""{with_ctes(CHANGE_FEED_CTE, EFFECTIVE_CHANGES_CTE)},
states AS (
    SELECT *, CASE WHEN change_type <> 'delete' THEN struct_pack({_VALUE_COLUMNS}) END AS state FROM deciding
    QUALIFY row_number() OVER (PARTITION BY id, commit_version ORDER BY change_type DESC) = 1),
turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY commit_version))
SELECT id, {_VALUE_COLUMNS}, commit_version AS from_version, lead(commit_version) OVER onward AS to_version,
    commit_ts AS valid_from, lead(commit_ts) OVER onward AS valid_to
FROM turns WINDOW onward AS (PARTITION BY id ORDER BY commit_version) QUALIFY change_type <> 'delete'"""

CONSISTENCY = f"""{with_ctes(CHANGE_FEED_CTE, EFFECTIVE_CHANGES_CTE)},
checked AS (
    SELECT f.change_type, f.commit_version, coalesce(e.change_type <> 'delete', false) AS was_present,
        CASE WHEN f.change_type = 'insert' AND was_present THEN 'already_present'
            WHEN f.change_type NOT IN ('delete', 'update_preimage') THEN 'consistent'
            WHEN NOT was_present THEN 'absent'
            WHEN (f.email, f.country, f.salary, f.title)
                IS DISTINCT FROM (e.email, e.country, e.salary, e.title) THEN 'other_values'
            ELSE 'consistent' END AS verdict
    FROM feed f LEFT JOIN deciding e ON e.id = f.id AND e.commit_version < f.commit_version
    WHERE f.id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY f.id, f.commit_version, f.change_type
        ORDER BY e.commit_version DESC, e.change_type DESC))
SELECT change_type, verdict, count(*) AS n_rows, min(commit_version) AS first_version,
    max(commit_version) AS last_version
FROM checked GROUP BY ALL"""

COMMIT_SUMMARY = f"""{with_ctes(CHANGE_FEED_CTE)},
unchanged AS (
    SELECT commit_version, count(id) AS n FROM (
        SELECT commit_version, id, {_VALUE_COLUMNS} FROM feed WHERE change_type = 'update_preimage'
        INTERSECT SELECT commit_version, id, {_VALUE_COLUMNS} FROM feed WHERE change_type = 'update_postimage')
    GROUP BY ALL),
commits AS (
    SELECT commit_version, max(commit_ts) AS commit_ts,
        count(*) FILTER (change_type = 'insert') AS n_inserted,
        count(*) FILTER (change_type = 'update_postimage') AS n_updated,
        count(*) FILTER (change_type = 'delete') AS n_deleted
    FROM feed GROUP BY ALL)
SELECT commits.*, coalesce(n, 0) AS n_unchanged,
    (sum(n_inserted - n_deleted) OVER (ORDER BY commit_version))::BIGINT AS table_rows
FROM commits LEFT JOIN unchanged USING (commit_version)"""
