"""Plans that export and analyse the progress of streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillway.jobs import query_health
from rillway.jobs.registration_streams import publish_new_ids
from rillway.plans.recording import IN_ORDER, DAILY, Backfill, ReplaySchedule, table
from rillway.reports import progress
from rillway.schemas import PROGRESS_EVENT
from rillway.session import session_settings
from rillway.sources.files import stream_table
from rillway.streaming.monitoring import (
    LOG_PATH_SETTING,
    exporting_progress,
    read_progress_log,
)
from rillway.streaming.runner import query_id


def exported_batches(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = DAILY
) -> DataFrame:
    """Monitor a query that deduplicates registered ids, and report its batches from the exported log.

    The log is written to ``spark.rillway.progress.path`` or, if that is unset, next to the query's output.
    """
    run = Backfill(spark, data_dir, pace)
    messages_df = run.messages("user_topic")
    log_dir = spark.conf.get(LOG_PATH_SETTING, run.path("progress"))
    with session_settings(spark, {LOG_PATH_SETTING: log_dir}), exporting_progress(
        spark
    ):
        run.play(lambda: publish_new_ids(messages_df, run.output, run.checkpoint))
    log_df = read_progress_log(spark, log_dir).where(
        col("query_id") == query_id(spark, run.checkpoint)
    )
    return progress.get_nonempty_batches(log_df).drop("query_id")


def hourly_health(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Stream the progress log into a table of trigger, row and overrun counts per query and hour."""
    run = Backfill(spark, data_dir, pace)
    events_df = stream_table(
        spark, run.paced("progress_log", "trigger_ts"), PROGRESS_EVENT
    )
    run.play(
        lambda: query_health.watch_progress(
            events_df, run.output, run.path("late"), run.checkpoint
        )
    )
    return query_health.health_table(spark, run.output).read()


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize input rows, durations, state size and dropped late rows per streaming query."""
    return progress.summarize_queries(table(spark, data_dir, "progress_log"))


def slow_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a query's batches overran its 10-second trigger interval."""
    return progress.find_slow_periods(table(spark, data_dir, "progress_log"))


def restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each query run's time since the previous run, and its reprocessed and unreported batches."""
    return progress.restarts(table(spark, data_dir, "progress_log"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly consumer lag per query and topic partition."""
    return progress.compute_consumer_lag(table(spark, data_dir, "progress_log"))


def state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state growth per stateful operator and flag operators whose state only grows."""
    return progress.compute_state_growth(table(spark, data_dir, "progress_log"))


def batch_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's fixed and per-row cost, and its row capacity per 10-second trigger."""
    return progress.estimate_batch_costs(table(spark, data_dir, "progress_log"))
