"""The results of :mod:`rillway.plans.sales`, stated in DuckDB's SQL."""

from rillway.plans.recording_sql import (
    EFFECTIVE_CHANGES_CTE,
    CHANGE_FEED_CTE,
    USER_FILES_CTE,
    NEWEST_FILE_ROW_FIRST,
    REGISTRATIONS_CTE,
    SALES_CTE,
    SIGNUPS_CTE,
    USER_COLUMNS,
    CURRENT_USERS_CTE,
    with_ctes,
)

_REVENUE = "coalesce(sum(price), 0)::BIGINT AS revenue"

INGESTED_SALES = f"""{with_ctes(SALES_CTE)}
SELECT msg_partition, msg_offset, sale_ts, sale_ts::DATE AS sale_date, price, user_id
FROM sales WHERE sale_ts IS NOT NULL AND price IS NOT NULL"""

ENRICHED_SALES = f"""{with_ctes(SALES_CTE, USER_FILES_CTE)}
SELECT msg_partition, msg_offset, sale_dt, price, user_id, sale_ts, file_id, file_row, {USER_COLUMNS},
    id IS NOT NULL AS user_found
FROM sales LEFT JOIN files ON id = user_id"""

SALES_WITH_LANDED_USERS = f"""{with_ctes(SALES_CTE, USER_FILES_CTE)}
SELECT msg_partition, msg_offset, user_id, price, id IS NOT NULL AS user_found, file_id, email, country, title
FROM sales LEFT JOIN files ON id = user_id AND file_mtime < msg_ts::DATE + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY {NEWEST_FILE_ROW_FIRST}) = 1"""

# Self-join to earlier days: with a RANGE window, DuckDB intermittently fails to filter out a late sale.
CLOSED_HOURS = f"""{with_ctes(SALES_CTE)},
days AS (SELECT msg_ts::DATE AS arrival_date, max(sale_ts) AS newest FROM sales GROUP BY ALL),
closings AS (
    SELECT days.arrival_date, max(earlier.newest) - INTERVAL 24 HOURS AS closed_on_arrival
    FROM days LEFT JOIN days AS earlier ON earlier.arrival_date < days.arrival_date GROUP BY ALL),
timed AS (
    SELECT price, date_trunc('hour', sale_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
        closed_on_arrival, (SELECT max(newest) FROM days) - INTERVAL 24 HOURS AS closed_at_last
    FROM sales JOIN closings ON msg_ts::DATE = arrival_date WHERE sale_ts IS NOT NULL)
SELECT window_start, window_end, count(*) AS n_sales, {_REVENUE} FROM timed
WHERE window_end <= closed_at_last AND (closed_on_arrival IS NULL OR window_end > closed_on_arrival)
GROUP BY ALL"""

USER_TOTALS_AFTER_CRASHES = f"""{with_ctes(SALES_CTE)}
SELECT user_id, count(*) AS n_sales, {_REVENUE}, max(sale_ts) AS last_sale_ts
FROM sales WHERE user_id IS NOT NULL GROUP BY user_id"""

VISITS = f"""{with_ctes(SALES_CTE)},
marked AS (
    SELECT user_id, sale_ts, price,
        sale_ts > lag(sale_ts) OVER (PARTITION BY user_id ORDER BY sale_ts) + INTERVAL 30 MINUTES AS opens
    FROM sales WHERE user_id IS NOT NULL AND sale_ts IS NOT NULL),
numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY user_id ORDER BY sale_ts) AS visit FROM marked)
SELECT user_id, min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts, count(*) AS n_sales, {_REVENUE}
FROM numbered GROUP BY user_id, visit"""

COUNTRY_REVENUE = f"""{with_ctes(SALES_CTE, USER_FILES_CTE, CURRENT_USERS_CTE)}
SELECT sale_ts::DATE AS sale_date, id IS NOT NULL AS user_found, country, count(*) AS n_sales,
    count(DISTINCT user_id) AS n_buyers, {_REVENUE}
FROM sales LEFT JOIN users ON id = user_id WHERE sale_ts IS NOT NULL GROUP BY ALL"""

EARLY_SALES = f"""{with_ctes(SALES_CTE, REGISTRATIONS_CTE, SIGNUPS_CTE)}
SELECT msg_partition, msg_offset, user_id, sale_ts, price, registration_ts, country
FROM sales JOIN signups
    ON id = user_id AND sale_ts BETWEEN registration_ts AND registration_ts + INTERVAL 24 HOURS"""

PARKED_SALE_OUTCOMES = f"""{with_ctes(SALES_CTE, REGISTRATIONS_CTE, USER_FILES_CTE)},
known AS (
    SELECT id, min(seen) AS known_at
    FROM (SELECT id, file_mtime AS seen FROM files UNION ALL SELECT id, msg_ts FROM registrations)
    GROUP BY id),
parked AS (
    SELECT *, msg_ts + INTERVAL 24 HOURS AS deadline FROM sales LEFT JOIN known ON id = user_id
    WHERE user_id IS NOT NULL AND (known_at IS NULL OR known_at > msg_ts))
SELECT msg_partition, msg_offset, user_id, price,
    CASE WHEN known_at <= deadline THEN 'resolved' WHEN deadline < TIMESTAMP '2024-01-31' THEN 'expired'
        ELSE 'waiting' END AS outcome,
    CASE WHEN known_at <= deadline THEN known_at END AS resolved_at
FROM parked"""

UNKNOWN_BUYERS = f"""{with_ctes(SALES_CTE)}
SELECT user_id, count(*) AS n_sales, {_REVENUE}, min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM sales ANTI JOIN user_files ON id = user_id WHERE readable GROUP BY user_id"""

SALES_WITH_USER_AS_OF = f"""{with_ctes(SALES_CTE, CHANGE_FEED_CTE, EFFECTIVE_CHANGES_CTE)},
matched AS (
    SELECT *, coalesce(change_type <> 'delete', false) AS user_found
    FROM sales LEFT JOIN deciding ON id = user_id AND commit_ts <= sale_ts WHERE readable
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, msg_offset ORDER BY commit_version DESC, change_type DESC) = 1)
SELECT msg_partition, msg_offset, user_id, sale_ts, price, user_found,
    if(user_found, commit_version, NULL) AS commit_version, if(user_found, country, NULL) AS country,
    if(user_found, title, NULL) AS title, if(user_found, salary, NULL) AS salary
FROM matched"""

TOP_BUYERS = f"""{with_ctes(SALES_CTE, USER_FILES_CTE, CURRENT_USERS_CTE)},
buyers AS (SELECT user_id, count(*) AS n_sales, {_REVENUE} FROM sales WHERE price IS NOT NULL GROUP BY ALL)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, user_id))::INTEGER AS rank_no,
    user_id, email, n_sales, revenue
FROM buyers JOIN users ON id = user_id QUALIFY rank_no <= 10"""

COHORT_SALES = f"""{with_ctes(SALES_CTE, REGISTRATIONS_CTE, SIGNUPS_CTE)},
cohorts AS (SELECT registration_ts::DATE AS cohort_date, count(*) AS cohort_size FROM signups GROUP BY ALL),
bought AS (
    SELECT registration_ts::DATE AS cohort_date, (sale_ts::DATE - cohort_date)::INTEGER AS day_no,
        user_id, price
    FROM sales JOIN signups ON id = user_id AND sale_ts >= registration_ts
    UNION ALL SELECT cohort_date, 0, NULL, NULL FROM cohorts)
SELECT cohort_date, day_no, cohort_size, count(DISTINCT user_id) AS n_buyers, {_REVENUE},
    n_buyers / cohort_size AS buyer_share
FROM bought JOIN cohorts USING (cohort_date) GROUP BY cohort_date, day_no, cohort_size"""

TRAILING_SPEND = f"""{with_ctes(SALES_CTE)}
SELECT msg_partition, msg_offset, user_id, sale_ts, count(*) OVER last_day AS sales_24h,
    coalesce(sum(price) OVER last_day, 0)::BIGINT AS spend_24h
FROM sales WHERE user_id IS NOT NULL AND sale_ts IS NOT NULL
WINDOW last_day AS (
    PARTITION BY user_id ORDER BY sale_ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)"""

RESTATED_REVENUE = f"""{with_ctes(SALES_CTE, CHANGE_FEED_CTE, EFFECTIVE_CHANGES_CTE)},
present AS (
    SELECT id, country FROM deciding
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_version DESC, change_type DESC) = 1
        AND change_type <> 'delete')
SELECT id IS NOT NULL AS user_found, country, count(*) AS n_sales, count(DISTINCT user_id) AS n_buyers,
    sum(coalesce(price, 0))::BIGINT AS revenue
FROM sales LEFT JOIN present ON user_id = id WHERE readable GROUP BY ALL"""
