"""Plans over the change data feed (CDC) of a user table that another team owns."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rillway.jobs import change_feeds
from rillway.jobs.registration_counts import country_table
from rillway.operators import changes
from rillway.plans.recording import (
    IN_ORDER,
    Backfill,
    ReplaySchedule,
    table,
    table_path,
)
from rillway.schemas import USER_CHANGE
from rillway.sinks.keyed_table import KeyedTable
from rillway.sources.change_feeds import ChangeFeed
from rillway.storage import new_work_folder

MIDWEEK = datetime(2024, 1, 27, tzinfo=UTC)

_KEYS = ["id"]
_ROW = ["id", "email", "country", "salary", "title"]


def changes_from_midway(
    spark: SparkSession, data_dir: str, version: int = 168
) -> DataFrame:
    """Consume the feed from ``version``: an initial snapshot as inserts, then all subsequent changes."""
    run = Backfill(spark, data_dir, IN_ORDER)
    feed = _build_change_feed(spark, run)
    run.play(
        lambda: change_feeds.join_feed(
            feed, _KEYS, run.checkpoint, run.output, version, show_rows=0
        )
    )
    return run.appended().drop("commit_ts")


def replica(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Replicate the table by applying its change feed, including deletes."""
    run = Backfill(spark, data_dir, pace)
    feed = _build_change_feed(spark, run)
    run.play(lambda: change_feeds.replicate(feed, _KEYS, run.output, run.checkpoint))
    return (
        KeyedTable(spark, run.output, _KEYS)
        .read()
        .select(*_ROW, "last_version", "last_commit_ts")
    )


def country_counts(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Count users per country from the feed alone, retracting counts when users move or are deleted."""
    run = Backfill(spark, data_dir, pace)
    feed = _build_change_feed(spark, run)
    run.play(
        lambda: change_feeds.count_users_from_changes(feed, run.output, run.checkpoint)
    )
    return country_table(spark, run.output).read()


def past_table(
    spark: SparkSession, data_dir: str, moment: datetime = MIDWEEK
) -> DataFrame:
    """Return the table snapshot as of ``moment``, with the version that last wrote each row."""
    changes_df = table(spark, data_dir, "user_changes")
    snapshot_df = changes.get_snapshot_as_of(
        changes_df.dropna(subset=_KEYS),
        _KEYS,
        changes.get_version_as_of(changes_df, moment),
    )
    return snapshot_df.select(*_ROW, col("commit_version").alias("last_version"))


def net_changes(
    spark: SparkSession, data_dir: str, old: int = 48, new: int = 288
) -> DataFrame:
    """Return the net changes between two versions, so a consumer can catch up in one step."""
    return changes.net_changes(
        table(spark, data_dir, "user_changes").dropna(subset=_KEYS), _KEYS, old, new
    )


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history table with one row per user and validity period."""
    feed = ChangeFeed(spark, table_path(data_dir, "user_changes"), USER_CHANGE)
    return change_feeds.write_history(feed, _KEYS, new_work_folder(spark, "history"))


def consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate change records against earlier commits and summarize them by change type and verdict."""
    validated_df = changes.with_consistency_verdict(
        table(spark, data_dir, "user_changes").dropna(subset=_KEYS), _KEYS
    )
    return validated_df.groupBy("change_type", "verdict").agg(
        count("*").alias("n_rows"),
        F.min("commit_version").alias("first_version"),
        F.max("commit_version").alias("last_version"),
    )


def commit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each commit's changes and the table's resulting row count."""
    return changes.summarize_commits(table(spark, data_dir, "user_changes"), "id")


def _build_change_feed(spark: SparkSession, run: Backfill) -> ChangeFeed:
    return ChangeFeed(spark, run.paced("user_changes", "commit_ts"), USER_CHANGE)
