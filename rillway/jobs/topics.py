"""Jobs that process messages as key-value pairs, regardless of payload schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from rillway.functions.times import utc_date
from rillway.operators.dedup import last_by
from rillway.operators.payloads import decode_key_value
from rillway.schemas import ARRIVAL_ORDER
from rillway.sinks.append_table import Batch
from rillway.sinks.keyed_table import KeyedTable
from rillway.streaming.runner import (
    BACK_TO_BACK,
    start_append_query,
    for_each_batch,
    for_each_update,
    start_query,
)


def tail_topic(
    messages: DataFrame,
    checkpoint: str,
    output: str | None = None,
    trigger: str = BACK_TO_BACK,
    show_rows: int | None = None,
) -> StreamingQuery:
    """Show messages as text as they arrive, and optionally append them to the ``output`` table."""
    decoded = decode_key_value(
        messages, keep=["topic", "msg_partition", "msg_offset", "msg_ts"]
    )
    return start_append_query(
        decoded, output, "tail_topic", checkpoint, trigger, show_rows
    )


def archive_topics(
    messages: DataFrame, archive: str, checkpoint: str, trigger: str = BACK_TO_BACK
) -> StreamingQuery:
    """Copy messages byte for byte into a replayable archive, partitioned by topic and UTC arrival date.

    Each task reads an offset range of one topic partition, which spans few dates, so no shuffle is needed.
    """
    dated_messages = messages.withColumn("msg_date", utc_date("msg_ts"))
    writer = (
        dated_messages.writeStream.format("parquet")
        .partitionBy("topic", "msg_date")
        .option("path", archive)
    )
    return start_query(
        messages.sparkSession, writer, "archive_topics", checkpoint, trigger
    )


def latest_values_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by :func:`keep_latest_values`."""
    return KeyedTable(spark, path, ["topic", "key_text"])


def keep_latest_values(
    messages: DataFrame, table: str, checkpoint: str, trigger: str = BACK_TO_BACK
) -> StreamingQuery:
    """Maintain a table of the latest value per topic and key. A null value (tombstone) deletes its key.

    Spark's state store holds each key's latest message, including tombstones, so batches may arrive in any order.
    """
    output_table = latest_values_table(messages.sparkSession, table)
    flagged_messages = messages.withColumn("is_deletion", col("msg_value").isNull())
    keyed_messages = decode_key_value(
        flagged_messages, ["topic", *ARRIVAL_ORDER, "is_deletion"]
    ).where(col("key_text").isNotNull())

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        output_table.put(rows, batch, delete_flag="is_deletion")

    return for_each_update(
        last_by(keyed_messages, output_table.keys, ARRIVAL_ORDER),
        process_batch,
        "keep_latest_values",
        checkpoint,
        trigger,
    )


def positions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by :func:`track_positions`."""
    return KeyedTable(spark, path, ["topic", "msg_partition"])


def track_positions(
    messages: DataFrame, table: str, checkpoint: str, trigger: str = BACK_TO_BACK
) -> StreamingQuery:
    """Maintain a table of each partition's message count and the offset a consumer should resume from."""
    output_table = positions_table(messages.sparkSession, table)
    partition_stats = messages.groupBy(*output_table.keys).agg(
        count("*").alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("next_offset"),
        F.max("msg_ts").alias("last_msg_ts"),
    )
    return for_each_batch(
        partition_stats,
        output_table.replace,
        "track_positions",
        checkpoint,
        trigger,
        "complete",
    )
