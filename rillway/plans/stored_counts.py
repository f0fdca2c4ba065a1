"""Plans that audit and repair the daily counts written by an earlier deployment. Repairs work on a copy."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rillway.functions.text import LATIN_1, UTF_8
from rillway.jobs import stored_counts
from rillway.jobs.registration_counts import count_daily
from rillway.operators.merge import merge_max
from rillway.plans.recording import DAILY, Backfill, ReplaySchedule, table
from rillway.reports.users import reconcile_counts
from rillway.schemas import COUNT_COLUMN, DAILY_COUNTS
from rillway.sinks.append_table import AppendTable
from rillway.sinks.files import read_partitioned, write_partitioned
from rillway.sources.files import read_table
from rillway.sources.topics import Subscription
from rillway.storage import cached, new_work_folder

BACKFILL_FROM = datetime(2024, 1, 24, tzinfo=UTC)


def recounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table with counts recomputed from the user files while the old version is cached."""
    path = _copy_stored_counts(spark, data_dir)
    with cached(read_table(spark, path, DAILY_COUNTS)):
        stored_counts.recount_all_days(table(spark, data_dir, "user_files"), path)
        return read_table(spark, path, DAILY_COUNTS)


def backfilled(
    spark: SparkSession, data_dir: str, since: datetime = BACKFILL_FROM
) -> DataFrame:
    """Backfill daily partitions from the topic starting at ``since``, leaving other partitions unchanged."""
    path = new_work_folder(spark, "counts")
    write_partitioned(table(spark, data_dir, "stored_counts"), path, ["window_start"])
    stored_counts.backfill_days(table(spark, data_dir, "user_topic"), path, since)
    return read_partitioned(spark, path, DAILY_COUNTS)


def greatest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's totals into the table, keeping the maximum count per day and country."""
    path = _copy_stored_counts(spark, data_dir)
    stored_counts.fold_in_totals(table(spark, data_dir, "user_topic"), path)
    return read_table(spark, path, DAILY_COUNTS)


def served_tables(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = DAILY
) -> DataFrame:
    """Run the daily job on the existing table and return the snapshot an external reader sees after each batch.

    Payloads that are not valid UTF-8 are decoded as ISO-8859-1.
    """
    run = Backfill(spark, data_dir, pace)
    initial_counts = merge_max(
        None,
        table(spark, data_dir, "stored_counts"),
        ["window_start", "country"],
        COUNT_COLUMN,
    )
    write_partitioned(initial_counts, run.output, ["window_start"])
    messages = run.messages("user_topic", Subscription(charsets=[UTF_8, LATIN_1]))
    snapshots = AppendTable(spark, run.path("sightings"))
    run.play(
        lambda: count_daily(messages, run.output, run.checkpoint),
        after_step=lambda: snapshots.append(
            read_partitioned(spark, run.output, DAILY_COUNTS)
        ),
    )
    return snapshots.read(numbered=True)


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table against the user files, flagging duplicate, missing and incorrect totals."""
    return reconcile_counts(
        table(spark, data_dir, "stored_counts"), table(spark, data_dir, "user_files")
    )


def _copy_stored_counts(spark: SparkSession, data_dir: str) -> str:
    path = f"{new_work_folder(spark, 'repair')}/counts"
    table(spark, data_dir, "stored_counts").write.parquet(path)
    return path
