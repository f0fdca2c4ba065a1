"""Enrich the sales stream from the user folder. Every message counts as a sale, even if it cannot be parsed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rillway import events
from rillway.operators.dedup import last_by
from rillway.operators.joins import enrich, semi_join_null_safe
from rillway.operators.rows import union_all
from rillway.operators.sketches import build_bloom_filter, filter_definitely_absent
from rillway.schemas import FILE_ORDER, POSITION_COLUMNS, USER, USER_FIELDS
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.console import PREVIEW_ROWS, show
from rillway.sinks.keyed_table import KeyedTable
from rillway.sources.files import read_files, read_folder, read_table
from rillway.storage import TempPath, StoragePath, cached
from rillway.streaming.dimension import StaticDimension
from rillway.streaming.runner import BACK_TO_BACK, for_each_batch


def enrich_sales(
    messages: DataFrame,
    user_folder: str,
    output: str,
    unknown: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
    show_rows: int = PREVIEW_ROWS,
    show_unknown: int | None = None,
) -> StreamingQuery:
    """Left join sales to users, appending all rows to ``output`` and unmatched sales to ``unknown`` as well.

    The user folder is snapshotted at startup. A sale appears once per matching user row. Each batch is
    previewed, and all of its unmatched sales are shown unless ``show_unknown`` sets a limit.
    """
    spark = messages.sparkSession
    sale_fields = ["sale_dt", "price", "user_id", "sale_ts"]
    users_df = read_folder(spark, user_folder, USER).select(
        col("id").alias("user_id"), "file_id", "file_row", *USER_FIELDS
    )
    enriched_table = AppendTable(spark, output)
    unknown_table = AppendTable(spark, unknown)
    user_dim = StaticDimension(users_df, "user_id", f"{checkpoint}/users")

    def process_batch(sales_df: DataFrame, batch: Batch) -> None:
        enriched_df = enriched_table.append(
            user_dim.enrich(sales_df, found="user_found"), batch
        )
        unmatched_df = enriched_df.where(~col("user_found")).select(
            *POSITION_COLUMNS, *sale_fields
        )
        unmatched_df = unknown_table.append(unmatched_df.hint("rebalance"), batch)
        show(enriched_df, f"enriched sales, batch {batch.batch_id}", show_rows)
        show(
            unmatched_df,
            f"sales of unknown users, batch {batch.batch_id}",
            show_unknown,
        )

    stream = events.sales(messages, sale_fields, keep=POSITION_COLUMNS).drop("readable")
    return for_each_batch(
        stream,
        process_batch,
        "enrich_sales",
        checkpoint,
        trigger,
        read_once=user_dim.is_small,
    )


def enrich_from_growing_folder(
    messages: DataFrame,
    user_folder: str,
    output: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Append each sale to ``output`` once, enriched with the latest user record available at processing time."""
    spark = messages.sparkSession
    user_cache = _UserSnapshotCache(
        spark, user_folder, ["id", "file_id", "email", "country", "title"], checkpoint
    )
    enriched_table = AppendTable(spark, output)

    def process_batch(sales_df: DataFrame, batch: Batch) -> None:
        users_df = user_cache.current().withColumnRenamed("id", "user_id")
        enriched_table.append(
            enrich(sales_df, users_df, ["user_id"], found="user_found"), batch
        )

    stream = events.sales(messages, ["user_id", "price"], keep=POSITION_COLUMNS).drop(
        "readable"
    )
    return for_each_batch(
        stream, process_batch, "enrich_from_growing_folder", checkpoint, trigger
    )


def summarize_known_ids(user_rows: DataFrame, summary: str) -> None:
    """Write a Bloom filter of the user ids (about three bytes per id) to the new path ``summary``."""
    build_bloom_filter(user_rows, "id").write.parquet(summary)


def screen_unknown_users(
    messages: DataFrame,
    summary: str,
    output: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Append sales to ``output`` if their user id is definitely absent from the Bloom filter at ``summary``.

    A known user is never flagged. About 1 in 4,000 unknown ids is a false positive in the filter, so none of
    its sales are flagged.
    """
    spark = messages.sparkSession
    bloom_filter_df = read_table(spark, summary)
    flagged_table = AppendTable(spark, output)

    def process_batch(sales_df: DataFrame, batch: Batch) -> None:
        with cached(
            filter_definitely_absent(
                sales_df.select("user_id").distinct(), "user_id", bloom_filter_df
            )
        ) as unknown_ids_df:
            joined_df = enrich(
                sales_df, unknown_ids_df, ["user_id"], found="is_unknown"
            )
            flagged_table.append(
                joined_df.where("is_unknown").drop("is_unknown"), batch
            )

    stream = events.sales(
        messages, ["user_id", "price"], keep=POSITION_COLUMNS, required=["user_id"]
    )
    return for_each_batch(
        stream.drop("readable"),
        process_batch,
        "screen_unknown_users",
        checkpoint,
        trigger,
    )


class _UserSnapshotCache:
    """Cache of the latest record per user in a folder.

    New files are upserted incrementally; only a file deletion triggers a full rebuild.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str], checkpoint: str
    ):
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self._copy = TempPath(StoragePath(spark, checkpoint), "users")
        self._files: set[str] = set()
        self._users: KeyedTable | None = None

    def current(self) -> DataFrame:
        users_df = read_folder(self._spark, self._folder, USER)
        current_files = set(users_df.inputFiles())
        if self._users is None or self._files - current_files:
            self._copy.remove()
            self._users = KeyedTable(self._spark, self._copy.uri, ["id"])
            self._users.create(self._newest(users_df))
        elif current_files != self._files:
            with cached(
                self._newest(read_files(self._spark, current_files - self._files, USER))
            ) as updates_df:
                self._users.put(
                    self._newest(
                        union_all(
                            updates_df,
                            semi_join_null_safe(self._users.read(), updates_df, ["id"]),
                        )
                    )
                )
        self._files = current_files
        return self._users.read().select(*self._columns)

    def _newest(self, users_df: DataFrame) -> DataFrame:
        required_columns = dict.fromkeys([*self._columns, *FILE_ORDER])
        return last_by(
            users_df.select(*required_columns).dropna(subset="id"), ["id"], FILE_ORDER
        )
