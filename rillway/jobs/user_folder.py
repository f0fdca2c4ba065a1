"""Jobs that explore, export, split, replay and load the folder of user files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    row_number,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from rillway.operators.joins import enrich
from rillway.operators.rows import count_by
from rillway.reports.users import profile_users
from rillway.schemas import USER
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.console import PREVIEW_ROWS, show
from rillway.sinks.files import export_json, write_routes
from rillway.sources.files import read_folder, read_table, stream_folder
from rillway.storage import cached
from rillway.streaming.dedup import emit_new_keys
from rillway.streaming.runner import (
    BACK_TO_BACK,
    start_append_query,
    for_each_multiplexed_batch,
)
from rillway.streaming.state import ValueState


def explore_users(
    spark: SparkSession,
    folder: str,
    export: str,
    files: int | None = None,
    show_rows: int = 50,
) -> DataFrame:
    """Preview the user folder, export it as JSON Lines to a new path, and show and return its profile."""
    users = read_table(spark, folder, USER)
    show(users, "users", show_rows)
    export_json(users, export, files)
    profile = profile_users(users)
    show(profile, "profile", show_rows)
    return profile


def split_on_missing(
    spark: SparkSession, folder: str, output: str, field: str = "salary"
) -> DataFrame:
    """Split users into two tables by whether ``field`` is null, and read both back as one DataFrame.

    The tables are ``output_name=missing`` and ``output_name=present`` under ``output``.
    """
    route = when(col(field).isNull(), "missing").otherwise("present")
    return write_routes(read_folder(spark, folder, USER), output, route, "output_name")


def replay_user_files(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str | None = None,
    files_per_batch: int | None = 1,
    newest_first: bool = True,
    trigger: str = BACK_TO_BACK,
    show_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Stream the user files in micro-batches, showing each batch and optionally appending it to ``output``."""
    users = stream_folder(spark, folder, USER, files_per_batch, newest_first).drop(
        "file_mtime"
    )
    return start_append_query(
        users, output, "replay_user_files", checkpoint, trigger, show_rows
    )


def load_user_files(
    spark: SparkSession,
    folder: str,
    table: str,
    log: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Append each user file to ``table`` once, as it lands, and write its load statistics to ``log``.

    The log has one row per file: its load sequence number, row count, null id count, and how many of its
    distinct ids are new or were already seen in an earlier file.
    """
    output_table = AppendTable(spark, table)
    log_table = AppendTable(spark, log)
    file_count_state = ValueState(spark, checkpoint, "n_files", initial=0)

    def process_batch(batch: Batch, rows: DataFrame, new_ids: DataFrame) -> None:
        loaded_rows = output_table.append(rows, batch)
        first_load_no = file_count_state.received(batch)
        with cached(_assign_load_numbers(loaded_rows, first_load_no)) as files:
            first_loads = _get_first_load_per_id(loaded_rows, files).join(
                new_ids, "id", "left_semi"
            )
            log_table.append(_build_load_log_entries(files, first_loads), batch)
            file_count_state.hand_on(first_load_no + files.count(), batch)

    users = stream_folder(spark, folder, USER, files_per_batch)
    streams = {"rows": users, "new_ids": emit_new_keys(users, ["id"])}
    return for_each_multiplexed_batch(
        streams, process_batch, "load_user_files", checkpoint, trigger
    )


def _assign_load_numbers(loaded_rows: DataFrame, first_load_no: int) -> DataFrame:
    """Return statistics and a ``load_no`` per file. The result is no larger than Spark's file listing for the batch."""
    files = loaded_rows.groupBy("file_id").agg(
        F.max("file_mtime").alias("file_mtime"),
        count("*").alias("n_rows"),
        count_if(col("id").isNull()).alias("n_null_ids"),
        count_distinct("id").alias("n_ids"),
    )
    file_rank = (
        row_number().over(Window.orderBy("file_mtime", "file_id")).cast("bigint")
    )
    return files.withColumn("load_no", file_rank + (first_load_no - 1))


def _get_first_load_per_id(loaded_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return each id in a batch with the ``load_no`` of the batch's first file that contains it."""
    ids = loaded_rows.select("file_id", "file_row", "id").dropna()
    ids_with_load_no = enrich(ids, files.select("file_id", "load_no"), ["file_id"])
    return ids_with_load_no.groupBy("id").agg(F.min("load_no").alias("load_no"))


def _build_load_log_entries(files: DataFrame, new_ids: DataFrame) -> DataFrame:
    n_new_ids = zeroifnull("n_new_ids")
    return files.join(
        count_by(new_ids, ["load_no"], "n_new_ids"), "load_no", "left"
    ).select(
        "file_id",
        "load_no",
        "n_rows",
        "n_null_ids",
        n_new_ids.alias("n_new_ids"),
        (col("n_ids") - n_new_ids).alias("n_known_ids"),
    )
