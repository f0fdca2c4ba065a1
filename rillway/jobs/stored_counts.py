"""Batch jobs that repair a stored Parquet table of registration counts per day and country."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from rillway import events
from rillway.functions.times import DAY, timestamp_literal, period_start
from rillway.operators.merge import merge_max
from rillway.schemas import COUNT_COLUMN, DAILY_COUNTS
from rillway.sinks.plain_table import PlainTable


def recount_all_days(user_rows: DataFrame, table: str) -> None:
    """Overwrite the table with counts recomputed from the user files. Later reads see none of the old rows."""
    PlainTable(user_rows.sparkSession, table).replace(
        _count_daily_distinct_ids(user_rows, "registration_dttm")
    )


def backfill_days(archived: DataFrame, table: str, since: datetime) -> None:
    """Recompute counts from archived messages, starting with the day that contains ``since``.

    Only the recomputed partitions are overwritten. The table must be partitioned by ``window_start``.
    """
    first_day = period_start(timestamp_literal(since), DAY)
    recent = events.parse_timestamped_registrations(archived).where(
        col("registration_ts") >= first_day
    )
    daily_table = PlainTable(archived.sparkSession, table, ["window_start"])
    daily_table.overwrite_partitions(
        _count_daily_distinct_ids(recent, "registration_ts")
    )


def fold_in_totals(archived: DataFrame, table: str) -> None:
    """Merge counts from archived messages into the stored totals, keeping the maximum. This is idempotent."""
    daily_table = PlainTable(archived.sparkSession, table)
    stored_totals = daily_table.read(DAILY_COUNTS) if daily_table.exists() else None
    archived_totals = _count_daily_distinct_ids(
        events.parse_timestamped_registrations(archived), "registration_ts"
    )
    daily_table.replace(
        merge_max(
            stored_totals, archived_totals, ["window_start", "country"], COUNT_COLUMN
        )
    )


def _count_daily_distinct_ids(registrations: DataFrame, time_column: str) -> DataFrame:
    """Count distinct ids per UTC day and country. An id that appears in several groups counts in each."""
    return (
        registrations.dropna(subset=["id", time_column])
        .groupBy(period_start(time_column, DAY).alias("window_start"), "country")
        .agg(count_distinct("id").alias(COUNT_COLUMN))
    )
