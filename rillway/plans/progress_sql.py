"""The results of :mod:`rillway.plans.progress`, stated in DuckDB's SQL."""

from rillway.plans.recording_sql import PROGRESS_EVENTS_CTE, with_ctes

_EVENT_ORDER = "trigger_ts, batch_id, run_id"


def _sum_over_operators(field: str) -> str:
    return f"coalesce(list_sum(list_transform(state_operators, lambda operator: operator.{field})), 0)"


HOURLY_HEALTH = f"""{with_ctes(PROGRESS_EVENTS_CTE)}
SELECT query_id, date_trunc('hour', trigger_ts) AS hour_start, count(*) AS n_events,
    sum(num_input_rows)::BIGINT AS input_rows, count(*) FILTER (duration > 10000) AS n_overruns,
    max(duration) AS max_duration_ms
FROM logged GROUP BY ALL"""

SUMMARY = f"""{with_ctes(PROGRESS_EVENTS_CTE)}
SELECT query_id, last(query_name ORDER BY {_EVENT_ORDER}) AS query_name, count(*) AS n_events,
    count(DISTINCT run_id) AS n_runs, sum(num_input_rows)::BIGINT AS input_rows,
    avg(duration) AS mean_duration_ms, max(duration) AS max_duration_ms,
    max({_sum_over_operators("num_rows_total")})::BIGINT AS peak_state_rows,
    sum({_sum_over_operators("num_rows_dropped_by_watermark")})::BIGINT AS late_rows
FROM logged GROUP BY query_id"""

SLOW_SPELLS = f"""{with_ctes(PROGRESS_EVENTS_CTE)},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY query_id, run_id ORDER BY trigger_ts, batch_id) AS place
    FROM logged WHERE duration IS NOT NULL),
slow AS (
    SELECT *, place - row_number() OVER (PARTITION BY query_id, run_id ORDER BY place) AS spell
    FROM placed WHERE duration > 10000)
SELECT query_id, run_id, (rank() OVER (PARTITION BY query_id, run_id ORDER BY spell))::INTEGER AS spell_no,
    min(trigger_ts) AS first_ts, max(trigger_ts) AS last_ts, count(*) AS n_events,
    sum(num_input_rows)::BIGINT AS input_rows, sum(duration - 10000)::BIGINT AS overrun_ms
FROM slow GROUP BY query_id, run_id, spell"""

RESTARTS = f"""{with_ctes(PROGRESS_EVENTS_CTE)},
runs AS (
    SELECT query_id, run_id, (row_number() OVER in_order)::INTEGER AS run_no,
        min(trigger_ts) AS first_ts, max(trigger_ts) AS last_ts,
        min(batch_id) AS first_batch, max(batch_id) AS last_batch,
        floor((epoch_us(first_ts) - epoch_us(lag(max(trigger_ts)) OVER in_order)) / 1000)::BIGINT AS silent_ms
    FROM logged GROUP BY query_id, run_id
    WINDOW in_order AS (PARTITION BY query_id ORDER BY min(trigger_ts), run_id)),
batches AS (
    SELECT runs.*, batch_id, min(run_no) OVER (PARTITION BY query_id, batch_id) AS first_run
    FROM runs JOIN logged USING (query_id, run_id))
SELECT * EXCLUDE (batch_id, first_run), count(DISTINCT batch_id) FILTER (first_run < run_no) AS n_repeated,
    max(batch_id) - min(batch_id) + 1 - count(DISTINCT batch_id) AS n_unreported
FROM batches GROUP BY ALL"""


def _partition_offsets_sql(column: str) -> str:
    return f"""(
    SELECT query_id, {_EVENT_ORDER}, place, topics.key AS topic, parts.key AS partition_name,
        TRY_CAST(parts.value AS BIGINT) AS {column}
    FROM reads, json_each(if(json_valid(source.{column}), source.{column}, NULL)) AS topics,
        json_each(topics.value) AS parts
    WHERE starts_with(ltrim(source.{column}), '{{') AND topics.type = 'OBJECT'
        AND parts.type IN ('BIGINT', 'UBIGINT'))"""


CONSUMER_LAG = f"""{with_ctes(PROGRESS_EVENTS_CTE)},
reads AS (
    SELECT query_id, {_EVENT_ORDER}, unnest(sources) AS source, generate_subscripts(sources, 1) AS place
    FROM logged),
readings AS (
    SELECT *, greatest(latest_offset - end_offset, 0) AS behind
    FROM {_partition_offsets_sql("end_offset")} NATURAL JOIN {_partition_offsets_sql("latest_offset")})
SELECT query_id, topic, partition_name, date_trunc('hour', trigger_ts) AS hour_start, count(*) AS n_readings,
    max(behind) AS max_lag, last(behind ORDER BY {_EVENT_ORDER}, place) AS last_lag
FROM readings GROUP BY ALL"""

STATE_GROWTH = f"""{with_ctes(PROGRESS_EVENTS_CTE)},
operators AS (
    SELECT query_id, {_EVENT_ORDER}, unnest(state_operators) AS operator,
        (generate_subscripts(state_operators, 1) - 1)::INTEGER AS operator_no
    FROM logged),
readings AS (
    SELECT *, operator.num_rows_total AS size,
        lag(operator.num_rows_total) OVER (PARTITION BY query_id, operator_no ORDER BY {_EVENT_ORDER}) AS was
    FROM operators WHERE operator.num_rows_total IS NOT NULL)
SELECT query_id, operator_no, last(operator.operator_name ORDER BY {_EVENT_ORDER}) AS operator_name,
    first(size ORDER BY {_EVENT_ORDER}) AS first_rows, last(size ORDER BY {_EVENT_ORDER}) AS last_rows,
    max(size) AS peak_rows, count(*) FILTER (size < was) AS n_falls,
    (last_rows - first_rows) / (nullif(epoch_us(max(trigger_ts)) - epoch_us(min(trigger_ts)), 0) / 3.6e9)
        AS rows_per_hour,
    n_falls = 0 AND last_rows > first_rows AS only_grows
FROM readings GROUP BY query_id, operator_no"""

BATCH_COSTS = f"""{with_ctes(PROGRESS_EVENTS_CTE)}
SELECT query_id, count(*) AS n_events,
    if(count(DISTINCT num_input_rows) > 1, regr_intercept(duration, num_input_rows), NULL) AS fixed_ms,
    if(count(DISTINCT num_input_rows) > 1, regr_slope(duration, num_input_rows), NULL) AS ms_per_row,
    if(ms_per_row > 0, (10000 - fixed_ms) / ms_per_row, NULL) AS rows_per_trigger
FROM logged WHERE num_input_rows > 0 AND duration IS NOT NULL GROUP BY query_id"""
