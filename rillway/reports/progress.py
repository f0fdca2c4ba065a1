"""Reports on the streaming progress logs returned by :func:`rillway.streaming.monitoring.read_progress_log`.

Events may be duplicated, missing or out of order. A log may also be heavily skewed towards one query, so
these reports avoid sorting an entire query or run in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType, MapType, StringType

from rillway.functions.strict_json import parse_json_map
from rillway.functions.times import HOUR, to_micros, period_start
from rillway.operators.joins import enrich
from rillway.operators.ordered import with_preceding_aggregates
from rillway.operators.regression import fit_linear_regression
from rillway.operators.rows import count_by
from rillway.storage import materialize

TRIGGER_INTERVAL_MS = 10_000

_RUN_KEYS = ("query_id", "run_id")
# Sort order for a query's events. Together with query_id, these columns uniquely identify an event.
_EVENT_ORDER = ("trigger_ts", "batch_id", "run_id")
_OFFSET_BY_PARTITION = MapType(StringType(), LongType())


def get_nonempty_batches(log_df: DataFrame) -> DataFrame:
    """Return input rows, state size and duration for non-empty batches, numbered from 0 per query."""
    state_rows = _sum_over_operators("num_rows_total").alias("state_rows")
    events_df = _deduplicate_events(
        log_df.where(col("num_input_rows") > 0),
        "num_input_rows",
        state_rows,
        _trigger_duration(),
    )
    numbered_df = with_preceding_aggregates(
        events_df, ["query_id"], _EVENT_ORDER, sums={"batch_no": lit(1)}
    )
    duration = col("duration").alias("duration_ms")
    return numbered_df.select(
        "query_id", "batch_no", "num_input_rows", "state_rows", duration
    )


def summarize_queries(log_df: DataFrame) -> DataFrame:
    """Summarize each query's latest name, events, runs, input, durations, peak state and dropped late rows."""
    events_df = _deduplicate_events(
        log_df,
        "query_name",
        "num_input_rows",
        _trigger_duration(),
        _sum_over_operators("num_rows_total").alias("state_rows"),
        _sum_over_operators("num_rows_dropped_by_watermark").alias("late_rows"),
    )
    return events_df.groupBy("query_id").agg(
        max_by("query_name", struct(*_EVENT_ORDER)).alias("query_name"),
        count("*").alias("n_events"),
        count_distinct("run_id").alias("n_runs"),
        F.sum("num_input_rows").alias("input_rows"),
        avg("duration").alias("mean_duration_ms"),
        F.max("duration").alias("max_duration_ms"),
        F.max("state_rows").alias("peak_state_rows"),
        F.sum("late_rows").alias("late_rows"),
    )


def find_slow_periods(
    log_df: DataFrame, interval_ms: int = TRIGGER_INTERVAL_MS
) -> DataFrame:
    """Find periods of consecutive events that exceeded the trigger interval, numbered per run.

    Uses gaps-and-islands grouping: slow events preceded by the same number of on-time events form one period.
    """
    is_slow = col("duration") > interval_ms
    events_df = materialize(
        _deduplicate_events(log_df, "num_input_rows", _trigger_duration()).where(
            col("duration").isNotNull()
        )
    )
    tagged_df = with_preceding_aggregates(
        events_df,
        _RUN_KEYS,
        ["trigger_ts", "batch_id"],
        sums={"quick": (~is_slow).cast("int")},
    )
    slow_periods_df = materialize(
        tagged_df.where(is_slow)
        .groupBy(*_RUN_KEYS, "quick")
        .agg(
            F.min("trigger_ts").alias("first_ts"),
            F.max("trigger_ts").alias("last_ts"),
            count("*").alias("n_events"),
            F.sum("num_input_rows").alias("input_rows"),
            F.sum(col("duration") - interval_ms).alias("overrun_ms"),
        )
    )
    numbered_df = with_preceding_aggregates(
        slow_periods_df, _RUN_KEYS, ["quick"], sums={"earlier": lit(1)}
    )
    period_no = (col("earlier") + 1).cast("int").alias("spell_no")
    return numbered_df.select(
        *_RUN_KEYS,
        period_no,
        "first_ts",
        "last_ts",
        "n_events",
        "input_rows",
        "overrun_ms",
    )


def restarts(log_df: DataFrame) -> DataFrame:
    """Return each run's time and batch ranges, preceding downtime, and reprocessed and unreported batch counts."""
    batches_df = materialize(
        log_df.groupBy(*_RUN_KEYS, "batch_id").agg(
            F.min("trigger_ts").alias("first_ts"), F.max("trigger_ts").alias("last_ts")
        )
    )
    runs_df = materialize(
        batches_df.groupBy(*_RUN_KEYS).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
            count("*").alias("n_batches"),
        )
    )
    run_order = ["first_ts", "run_id"]
    first_runs_df = (
        enrich(
            batches_df.select(*_RUN_KEYS, "batch_id"),
            runs_df.select(*_RUN_KEYS, "first_ts"),
            _RUN_KEYS,
        )
        .groupBy("query_id", "batch_id")
        .agg(min_by("run_id", struct(*run_order)).alias("run_id"))
    )
    run_struct = struct(*run_order, "last_ts")
    numbered_df = with_preceding_aggregates(
        runs_df, ["query_id"], run_order, {"earlier": lit(1)}, {"previous": run_struct}
    )
    downtime_micros = unix_micros("first_ts") - unix_micros("previous.last_ts")
    return numbered_df.join(
        count_by(first_runs_df, _RUN_KEYS, "n_first"), list(_RUN_KEYS), "left"
    ).select(
        *_RUN_KEYS,
        (col("earlier") + 1).cast("int").alias("run_no"),
        "first_ts",
        "last_ts",
        "first_batch",
        "last_batch",
        floor(downtime_micros.cast("decimal(20)") / 1000)
        .cast("bigint")
        .alias("silent_ms"),
        (col("n_batches") - zeroifnull("n_first")).alias("n_repeated"),
        (col("last_batch") - col("first_batch") + 1 - col("n_batches")).alias(
            "n_unreported"
        ),
    )


def compute_consumer_lag(log_df: DataFrame) -> DataFrame:
    """Compute the maximum and latest consumer lag, in offsets, per query, topic partition and hour.

    Sources are skipped unless their offsets are JSON objects of the form ``{topic: {partition: integer}}``.
    """
    offsets = arrays_zip("sources.end_offset", "sources.latest_offset").alias("offsets")
    sources_df = _deduplicate_events(log_df, offsets).select(
        "*", posexplode("offsets").alias("position", "source")
    )
    partitions_df = (
        sources_df.withColumn(
            "latest", parse_json_map(col("source.latest_offset"), _OFFSET_BY_PARTITION)
        )
        .select(
            "*", explode(parse_json_map(col("source.end_offset"), _OFFSET_BY_PARTITION))
        )
        .withColumnRenamed("key", "topic")
        .select("*", explode("value").alias("partition_name", "end"))
    )
    raw_lag = try_element_at(try_element_at("latest", "topic"), "partition_name") - col(
        "end"
    )
    lag = when(col("behind") < 0, 0).otherwise(col("behind"))
    return (
        partitions_df.withColumn("behind", raw_lag)
        .groupBy(
            "query_id",
            "topic",
            "partition_name",
            period_start("trigger_ts", HOUR).alias("hour_start"),
        )
        .agg(
            count(lag).alias("n_readings"),
            F.max(lag).alias("max_lag"),
            max_by(lag, when(lag.isNotNull(), struct(*_EVENT_ORDER, "position"))).alias(
                "last_lag"
            ),
        )
        .where(col("n_readings") > 0)
    )


def compute_state_growth(log_df: DataFrame) -> DataFrame:
    """Compute state growth per query and stateful operator across restarts, and flag monotonic growth."""
    operators = arrays_zip(
        "state_operators.operator_name", "state_operators.num_rows_total"
    )
    state_sizes_df = materialize(
        _deduplicate_events(log_df, operators.alias("operators"))
        .select(
            "query_id",
            *_EVENT_ORDER,
            posexplode("operators").alias("operator_no", "operator"),
        )
        .select("query_id", "operator_no", *_EVENT_ORDER, "operator.*")
        .where(col("num_rows_total").isNotNull())
    )
    keys = ["query_id", "operator_no"]
    measurement = struct(*_EVENT_ORDER, "num_rows_total", "operator_name")
    operator_stats_df = (
        with_preceding_aggregates(
            state_sizes_df, keys, _EVENT_ORDER, maxima={"previous": measurement}
        )
        .groupBy(*keys)
        .agg(
            F.min(measurement).alias("first"),
            F.max(measurement).alias("last"),
            F.max("num_rows_total").alias("peak_rows"),
            count_if(col("num_rows_total") < col("previous.num_rows_total")).alias(
                "n_falls"
            ),
        )
    )
    growth = col("last.num_rows_total") - col("first.num_rows_total")
    elapsed_hours = (
        unix_micros("last.trigger_ts") - unix_micros("first.trigger_ts")
    ) / to_micros(HOUR)
    return operator_stats_df.select(
        *keys,
        "last.operator_name",
        col("first.num_rows_total").alias("first_rows"),
        col("last.num_rows_total").alias("last_rows"),
        "peak_rows",
        "n_falls",
        try_divide(growth, elapsed_hours).alias("rows_per_hour"),
        ((col("n_falls") == 0) & (growth > 0)).alias("only_grows"),
    )


def estimate_batch_costs(
    log_df: DataFrame, interval_ms: int = TRIGGER_INTERVAL_MS
) -> DataFrame:
    """Estimate each query's fixed batch overhead, per-row cost and row capacity per trigger interval."""
    events_df = _deduplicate_events(log_df, "num_input_rows", _trigger_duration())
    nonempty_batches_df = events_df.where(
        (col("num_input_rows") > 0) & col("duration").isNotNull()
    )
    coefficients_df = fit_linear_regression(
        nonempty_batches_df, ["query_id"], "num_input_rows", "duration"
    )
    costs_df = coefficients_df.toDF("query_id", "n_events", "fixed_ms", "ms_per_row")
    capacity = (interval_ms - col("fixed_ms")) / col("ms_per_row")
    return costs_df.withColumn(
        "rows_per_trigger", when(col("ms_per_row") > 0, capacity)
    )


def _deduplicate_events(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate events, selecting only the event key and ``columns`` first to reduce shuffle size."""
    return log_df.select("query_id", *_EVENT_ORDER, *columns).distinct()


def _trigger_duration() -> Column:
    return col("duration_ms.trigger_execution").alias("duration")


def _sum_over_operators(field: str) -> Column:
    """Sum ``field`` across an event's stateful operators, treating nulls as 0."""
    values = col("state_operators")[field]
    zero = lit(0).cast("bigint")
    return zeroifnull(
        aggregate(values, zero, lambda total, value: total + zeroifnull(value))
    )
