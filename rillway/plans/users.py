"""Plans for the user source files and the keyed user table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from rillway import events
from rillway.functions.times import to_epoch_micros
from rillway.jobs import change_feeds, user_folder, user_table
from rillway.operators.profile import profile_columns
from rillway.operators.rows import preview, union_with_labels
from rillway.plans.recording import (
    DAILY,
    IN_ANY_ORDER,
    IN_ORDER,
    Backfill,
    ReplaySchedule,
    table,
    table_path,
)
from rillway.reports import models, users
from rillway.schemas import USER, USER_FIELDS
from rillway.sinks.files import export_json, read_json_export
from rillway.sources.change_feeds import ChangeFeed
from rillway.sources.replay import list_source_files, restore_files
from rillway.storage import new_work_folder

# Users who registered at or after this time form the salary model's test set.
SALARY_TEST_FROM = datetime(2024, 1, 24, tzinfo=UTC)
FOLLOW_FROM = datetime(2024, 1, 27, tzinfo=UTC)


def explored_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the user files, export them as JSON Lines, and return a single-row profile."""
    export_dir = new_work_folder(spark, "export")
    return user_folder.explore_users(
        spark, table_path(data_dir, "user_files"), export_dir
    )


def exported_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all user rows as JSON Lines and read them back without loss of precision."""
    export_dir = new_work_folder(spark, "export")
    export_json(table(spark, data_dir, "user_files").select(*USER_FIELDS), export_dir)
    return read_json_export(spark, export_dir, USER)


def first_users(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Return a deterministic preview of the first ``size`` user rows, ordered by id."""
    users_df = table(spark, data_dir, "user_files").drop("file_mtime")
    return preview(users_df, [asc_nulls_last("id"), "file_id", "file_row"], size)


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user column, including its null, empty and distinct value counts."""
    return profile_columns(table(spark, data_dir, "user_files").select(*USER_FIELDS))


def country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and profile the stored users by country, with a grand total."""
    return users.profile_users_by_country(table(spark, data_dir, "user_files"))


def salary_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split user rows into two tables by whether salary is null, and return each row's destination."""
    output_dir = new_work_folder(spark, "split")
    routed_df = user_folder.split_on_missing(
        spark, table_path(data_dir, "user_files"), output_dir
    )
    return routed_df.select(
        "output_name", "file_id", "file_row", "id", "country", "salary"
    )


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each id in the user files, with its row count before deduplication."""
    users_df = table(spark, data_dir, "user_files")
    return users.get_current_users(
        users_df, ["file_id", "file_row", *USER_FIELDS], count("*").alias("n_copies")
    )


def all_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the user files, corrections and parseable registrations, keeping duplicates."""
    sources = {
        "user_files": table(spark, data_dir, "user_files"),
        "user_updates": table(spark, data_dir, "user_updates"),
        "user_topic": events.registrations(table(spark, data_dir, "user_topic")).where(
            "readable"
        ),
    }
    return union_with_labels(
        {name: df.select(*USER_FIELDS) for name, df in sources.items()}
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user identities by grouping accounts linked by shared emails or credit cards."""
    return users.linked_accounts(table(spark, data_dir, "user_files"))


def estimated_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's salary from title, country and age, holding out recent users as a test set."""
    return models.estimate_salaries(
        table(spark, data_dir, "user_files"), SALARY_TEST_FROM
    )


def replayed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one user file per micro-batch, newest first, and return each row with its batch number."""
    backfill = Backfill(spark, data_dir, IN_ORDER)
    source_dir = restore_files(table(spark, data_dir, "user_files"))
    backfill.play(
        lambda: user_folder.replay_user_files(
            spark, source_dir, backfill.checkpoint, backfill.output
        )
    )
    return backfill.appended(numbered=True)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the oldest user file, restart once the others have landed, and return per-file load statistics."""
    backfill = Backfill(spark, data_dir, ReplaySchedule(restart=True))
    users_df = table(spark, data_dir, "user_files")
    oldest_file_id = (
        list_source_files(users_df)
        .agg(min_by("file_id", struct("modified", "file_id")))
        .first()[0]
    )
    source_dir = backfill.in_steps(
        users_df, (col("file_id") != lit(oldest_file_id)).cast("int")
    )
    backfill.play(
        lambda: user_folder.load_user_files(
            spark,
            source_dir,
            backfill.output,
            backfill.path("log"),
            backfill.checkpoint,
        )
    )
    return backfill.appended("log")


def corrected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all corrections in one commit and return the user table with each row's merge action."""
    users_df = table(spark, data_dir, "user_files")
    updates_df = table(spark, data_dir, "user_updates")
    work_dir = new_work_folder(spark, "merge")
    return user_table.merge_corrections(
        users_df, updates_df, f"{work_dir}/users", f"{work_dir}/set_aside"
    )


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into the user table one batch at a time and return the row-level changes."""
    users_df = table(spark, data_dir, "user_files")
    updates_df = table(spark, data_dir, "user_updates")
    return user_table.merge_deliveries(
        users_df, updates_df, new_work_folder(spark, "users")
    ).drop("commit_ts")


def upserted_users(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Seed the user table from the user files, upsert the registration stream, and return the table."""
    backfill = Backfill(spark, data_dir, pace)
    messages_df = backfill.messages("user_topic")
    users_df = table(spark, data_dir, "user_files")
    backfill.play(
        lambda: user_table.upsert_registrations(
            messages_df, users_df, backfill.output, backfill.checkpoint
        )
    )
    return user_table.user_table(spark, backfill.output).read()


def followed_users(
    spark: SparkSession,
    data_dir: str,
    pace: ReplaySchedule = DAILY,
    joins_at: datetime = FOLLOW_FROM,
) -> DataFrame:
    """Subscribe to the user change feed at ``joins_at`` and return the initial snapshot plus later changes."""
    backfill = Backfill(spark, data_dir, pace)
    messages_df = backfill.messages("user_topic")
    users_path = backfill.path("users")
    n_earlier_commits = sum(
        step < to_epoch_micros(joins_at) for step in backfill.steps()
    )

    def start_consumer_if_due() -> StreamingQuery | None:
        feed = ChangeFeed.open(spark, users_path)
        is_due = feed.current_version() + 1 >= n_earlier_commits
        return (
            change_feeds.join_feed(feed, ["id"], backfill.checkpoint, backfill.output)
            if is_due
            else None
        )

    backfill.play(
        lambda: user_table.keep_registered_users(
            messages_df, users_path, backfill.path("writer")
        ),
        start_consumer_if_due,
    )
    return backfill.appended().drop("commit_ts")
