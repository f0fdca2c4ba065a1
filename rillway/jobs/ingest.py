"""Ingest JSON topics into typed tables. Invalid messages are quarantined, never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from rillway import events
from rillway.functions.times import utc_date
from rillway.operators.rows import split
from rillway.reports.topics import build_json_topics, rejects
from rillway.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, USER_FIELDS
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.files import write_table
from rillway.sources.topics import read_archive
from rillway.streaming.runner import BACK_TO_BACK, for_each_batch

_RAW_COLUMNS = ("topic", *ARRIVAL_ORDER, "msg_key", "msg_value")


def ingest_registrations(
    messages: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Append registrations with an id and a timestamp to ``table``, and all other messages to ``quarantine``."""
    fields = [*USER_FIELDS, "registration_ts"]
    parsed_df = events.registrations(messages, fields, keep=_RAW_COLUMNS)
    is_valid = col("id").isNotNull() & col("registration_dttm").isNotNull()
    output_table = AppendTable(messages.sparkSession, table)
    return _write_with_quarantine(
        parsed_df,
        is_valid,
        fields,
        output_table,
        quarantine,
        "ingest_registrations",
        checkpoint,
        trigger,
    )


def ingest_sales(
    messages: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Append sales with a timestamp and a price to the date-partitioned ``table``, and the rest to ``quarantine``."""
    fields = ["sale_ts", "sale_date", "price", "user_id"]
    parsed_df = events.sales(messages, keep=_RAW_COLUMNS).withColumn(
        "sale_date", utc_date("sale_ts")
    )
    is_valid = col("sale_ts").isNotNull() & col("price").isNotNull()
    output_table = AppendTable(messages.sparkSession, table, partition_by=["sale_date"])
    return _write_with_quarantine(
        parsed_df,
        is_valid,
        fields,
        output_table,
        quarantine,
        "ingest_sales",
        checkpoint,
        trigger,
    )


def store_rejects(
    spark: SparkSession, user_archive: str, sale_archive: str, output: str
) -> DataFrame:
    """Write and return a new table of messages that fail schema validation, with raw bytes and rejection reason."""
    topics = build_json_topics(
        read_archive(spark, user_archive), read_archive(spark, sale_archive)
    )
    return write_table(rejects(topics).hint("rebalance"), output)


def _write_with_quarantine(
    parsed_df: DataFrame,
    is_valid: Column,
    fields: Sequence[str],
    output_table: AppendTable,
    quarantine: str,
    query_name: str,
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    quarantine_table = AppendTable(parsed_df.sparkSession, quarantine)
    # Keep raw bytes in the cached batch only for rejected messages.
    stream = parsed_df.select(
        *POSITION_COLUMNS,
        *fields,
        when(~is_valid, struct(*_RAW_COLUMNS)).alias("rejected"),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        valid_df, invalid_df = split(batch_df, col("rejected").isNull())
        output_table.append(valid_df.drop("rejected"), batch)
        quarantine_table.append(
            invalid_df.select("rejected.*").hint("rebalance"), batch
        )

    return for_each_batch(stream, process_batch, query_name, checkpoint, trigger)
