"""Maintain a keyed user table: initialize it from the source folder, then upsert corrections and registrations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, when
from pyspark.sql.streaming import StreamingQuery

from rillway import events
from rillway.operators.dedup import last_by
from rillway.operators.rows import split
from rillway.reports.users import get_current_users
from rillway.schemas import ARRIVAL_ORDER, INSERT, USER_FIELDS
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.keyed_table import KeyedTable
from rillway.streaming.runner import BACK_TO_BACK, for_each_batch


def user_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the user table, keyed by ``id``, that the jobs in this module write to."""
    return KeyedTable(spark, path, ["id"])


def merge_corrections(
    user_rows: DataFrame, updates: DataFrame, table: str, set_aside: str
) -> DataFrame:
    """Upsert the latest correction per id into the user table in a single commit, and return the table.

    If the table does not exist, it is initialized from ``user_rows``. Corrections with a null id are quarantined
    in the ``set_aside`` table. The ``merge_action`` column says whether this merge inserted, updated or kept a row.
    """
    spark = updates.sparkSession
    users = user_table(spark, table)
    users.create(get_current_users(user_rows, USER_FIELDS))
    null_id_updates, valid_updates = split(updates, col("id").isNull())
    AppendTable(spark, set_aside).append(
        null_id_updates.withColumnRenamed("batch_no", "delivery_no")
    )
    version = users.merge(_get_latest_corrections(valid_updates), record_equal=True)
    action = (
        when(col("commit_version") != version, "kept")
        .when(col("change_type") == INSERT, "inserted")
        .otherwise("updated")
    )
    return users.read_with_commits(version).select(
        *USER_FIELDS, action.alias("merge_action")
    )


def merge_deliveries(user_rows: DataFrame, updates: DataFrame, table: str) -> DataFrame:
    """Upsert corrections with one commit per batch (``batch_no``), and return the change feed for those commits.

    The batch number is used as the commit version, so a rerun skips batches that are already merged. If the
    table does not exist, it is initialized from ``user_rows`` at the version preceding the first batch.
    """
    users = user_table(updates.sparkSession, table)
    batch_nos = sorted(updates.agg(collect_set("batch_no")).first()[0])
    users.create(
        get_current_users(user_rows, USER_FIELDS), version=min(batch_nos, default=1) - 1
    )
    versioned_updates = updates.where(col("id").isNotNull()).withColumnRenamed(
        "batch_no", "commit_version"
    )
    users.merge_in_order(
        _get_latest_corrections(versioned_updates, "commit_version"), batch_nos
    )
    return users.changes().where(col("commit_version").isin(batch_nos))


def upsert_registrations(
    messages: DataFrame,
    user_rows: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Stream registrations into the user table, overwriting the whole row with the latest message per id.

    If the table does not exist, it is initialized from ``user_rows``. ``updated_at`` is the arrival time of the
    message that wrote the row. The change feed records the pre-image and post-image of every update.
    """
    users = user_table(messages.sparkSession, table)
    null_timestamp = lit(None).cast("timestamp")
    users.create(
        get_current_users(user_rows, USER_FIELDS).withColumn(
            "updated_at", null_timestamp
        )
    )
    columns = [*USER_FIELDS, col("msg_ts").alias("updated_at")]
    return _upsert_latest_messages(
        messages, columns, users, "upsert_registrations", checkpoint, trigger
    )


def keep_registered_users(
    messages: DataFrame, table: str, checkpoint: str, trigger: str = BACK_TO_BACK
) -> StreamingQuery:
    """Upsert the user fields of the latest message per id. Redelivered messages add no change feed rows."""
    users = user_table(messages.sparkSession, table)
    return _upsert_latest_messages(
        messages, USER_FIELDS, users, "keep_registered_users", checkpoint, trigger
    )


def _upsert_latest_messages(
    messages: DataFrame,
    columns: Sequence[Column | str],
    users: KeyedTable,
    query_name: str,
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Upsert the latest message per id. Spark tracks it in streaming state, so batches may arrive out of order."""

    def upsert_batch(latest: DataFrame, batch: Batch) -> None:
        users.merge(latest, batch, check_keys=False)

    latest = last_by(
        events.parse_registrations_with_id(messages), users.keys, ARRIVAL_ORDER
    ).select(*columns)
    return for_each_batch(
        latest, upsert_batch, query_name, checkpoint, trigger, mode="update"
    )


def _get_latest_corrections(updates: DataFrame, *extra_keys: str) -> DataFrame:
    candidates = updates.select("update_id", *extra_keys, *USER_FIELDS)
    return last_by(candidates, ["id", *extra_keys], ["update_id"]).drop("update_id")
