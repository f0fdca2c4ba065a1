"""Jobs that consume the change feed of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.streaming import StreamingQuery

from rillway.jobs.registration_counts import country_table
from rillway.operators.changes import (
    history,
    is_delete,
    get_latest_changes,
    row_count_delta,
    get_snapshot_as_of,
)
from rillway.operators.rows import union_all
from rillway.schemas import COUNT_COLUMN, INSERT
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.console import PREVIEW_ROWS, show
from rillway.sinks.files import write_table
from rillway.sinks.keyed_table import KeyedTable
from rillway.sources.change_feeds import ChangeFeed
from rillway.storage import StoragePath, staged
from rillway.streaming.runner import (
    BACK_TO_BACK,
    start_append_query,
    for_each_batch,
    for_each_update,
)


def follow_changes(
    feed: ChangeFeed,
    checkpoint: str,
    output: str | None = None,
    from_version: int = 0,
    trigger: str = BACK_TO_BACK,
    show_rows: int | None = None,
) -> StreamingQuery:
    """Stream changes to the console starting at ``from_version``, and optionally append them to ``output``."""
    changes_df = feed.stream().where(col("commit_version") >= from_version)
    return start_append_query(
        changes_df, output, "follow_changes", checkpoint, trigger, show_rows
    )


def join_feed(
    feed: ChangeFeed,
    keys: Sequence[str],
    checkpoint: str,
    output: str | None = None,
    version: int | None = None,
    trigger: str = BACK_TO_BACK,
    show_rows: int | None = None,
) -> StreamingQuery:
    """Show an initial snapshot as inserts, then incremental changes, and optionally append both to ``output``.

    The snapshot is taken at ``version``, which must already be committed and defaults to the current version on
    the first run. It is part of the first batch, so it is delivered exactly once. Rows with a null key are dropped.
    """
    output_table = AppendTable(feed.spark, output) if output else None
    version_path = StoragePath(feed.spark, checkpoint) / "starting_version"
    if not version_path.exists():
        with staged(version_path) as staging_path:
            staging_path.write_text(
                str(feed.current_version() if version is None else version)
            )
    version = int(version_path.read_text())

    def process_batch(changes_df: DataFrame, batch: Batch) -> None:
        if batch.batch_id == 0:
            insert_metadata = {
                "commit_version": lit(version).cast("bigint"),
                "change_type": lit(INSERT),
            }
            snapshot_df = get_snapshot_as_of(
                feed.read().dropna(subset=list(keys)), keys, version
            )
            changes_df = union_all(snapshot_df.withColumns(insert_metadata), changes_df)
        # Sorting by the keys as well lets a large commit span several files.
        sort_columns = ["commit_version", *keys, desc("change_type")]
        if output_table is not None:
            changes_df = output_table.append(changes_df.orderBy(*sort_columns), batch)
        show(
            changes_df.orderBy(*sort_columns),
            f"changes, batch {batch.batch_id}",
            show_rows,
        )

    stream = (
        feed.stream().dropna(subset=list(keys)).where(col("commit_version") > version)
    )
    return for_each_batch(
        stream, process_batch, "join_feed", checkpoint, trigger, read_once=True
    )


def replicate(
    feed: ChangeFeed,
    keys: Sequence[str],
    table: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Replicate the feed's source table by applying upserts and deletes. Rows with a null key are dropped.

    ``last_version`` and ``last_commit_ts`` identify the source commit that last wrote each row.
    """
    replica_table = KeyedTable(feed.spark, table, keys)

    def process_batch(changes_df: DataFrame, batch: Batch) -> None:
        latest_df = (
            get_latest_changes(changes_df, keys)
            .withColumn("is_deletion", is_delete())
            .withColumnsRenamed(
                {"commit_version": "last_version", "commit_ts": "last_commit_ts"}
            )
            .drop("change_type")
        )
        replica_table.put(latest_df, batch, delete_flag="is_deletion")

    stream = feed.stream().dropna(subset=list(keys))
    return for_each_batch(
        stream, process_batch, "replicate", checkpoint, trigger, read_once=True
    )


def count_users_from_changes(
    feed: ChangeFeed, table: str, checkpoint: str, trigger: str = BACK_TO_BACK
) -> StreamingQuery:
    """Maintain per-country counts of all users and users with a salary, using only the user table's change feed.

    A pre-image retracts the row's previous contribution. A country whose counts drop to 0 is deleted.
    """
    feed.require_old_images()
    counts_table = country_table(feed.spark, table)
    changes_df = feed.stream()
    counts_df = changes_df.groupBy("country").agg(
        F.sum(row_count_delta()).alias(COUNT_COLUMN),
        F.sum(when(col("salary").isNotNull(), row_count_delta()).otherwise(0)).alias(
            "count_with_salary"
        ),
    )

    def process_batch(updates_df: DataFrame, batch: Batch) -> None:
        is_empty = (col(COUNT_COLUMN) == 0) & (col("count_with_salary") == 0)
        counts_table.put(
            updates_df.withColumn("is_empty", is_empty), batch, delete_flag="is_empty"
        )

    return for_each_update(
        counts_df, process_batch, "count_users_from_changes", checkpoint, trigger
    )


def write_history(feed: ChangeFeed, keys: Sequence[str], output: str) -> DataFrame:
    """Write and return a new SCD Type 2 history table, with one row per key and validity interval."""
    return write_table(history(feed.read().dropna(subset=list(keys)), keys), output)


def dump_table(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    output: str | None = None,
    version: int | None = None,
    show_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Show a keyed table as of ``version`` (default: latest), and optionally export it to a new Parquet folder."""
    snapshot_df = KeyedTable(spark, table, keys).read(version)
    if output is not None:
        snapshot_df = write_table(snapshot_df, output)
    show(snapshot_df, table, show_rows)
    return snapshot_df
