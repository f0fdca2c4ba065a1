"""Watermark helpers for dropping late rows and finalizing windows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_millis

from rillway.functions.times import (
    EPOCH,
    SECOND,
    timestamp_literal,
    to_micros,
    period_start,
    shift_timestamp,
)
from rillway.storage import StoragePath

# Filter late rows using the watermark from all previous batches. By default Spark uses a watermark that
# lags by one more batch, so results depend on whether a no-data batch ran in between.
SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
# Skip no-data batches, for queries that emit nothing when only the watermark advances.
DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}


def interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def get_batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> Column:
    """Return a batch's watermark. With :data:`SINGLE_WATERMARK_CONF`, Spark drops rows at or before it."""
    offset_log = (
        StoragePath(spark, checkpoint) / "offsets" / str(batch_id)
    ).read_text()
    return timestamp_millis(
        lit(json.loads(offset_log.splitlines()[1])["batchWatermarkMs"])
    )


def drop_late(
    stream_df: DataFrame, time_column: str, delay: timedelta, dedup_keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``time_column`` is at least ``delay`` behind the maximum from previous batches.

    Only stateful operators enforce a watermark, so this deduplicates on event time and ``dedup_keys``, which
    must uniquely identify a row. The state is evenly partitioned and is evicted as the watermark advances.
    Start the query with :data:`SINGLE_WATERMARK_CONF`.
    """
    watermarked_df = _with_watermark(stream_df, time_column, delay)
    return watermarked_df.dropDuplicates([*dedup_keys, "_event_time"]).drop(
        "_event_time"
    )


def aggregate_tumbling_windows(
    stream_df: DataFrame,
    time_column: str,
    size: timedelta,
    delay: timedelta,
    keys: Sequence[str],
    *aggs: Column,
) -> DataFrame:
    """Aggregate by key and tumbling window, bounded by ``window_start`` and ``window_end``. Use append mode.

    A window is emitted and evicted from state once its end is ``delay`` behind the maximum event time. Rows
    that arrive for it afterwards are dropped. Start the query with :data:`SINGLE_WATERMARK_CONF`.
    """
    window = F.window("_event_time", interval(size))
    start = period_start(time_column, size)
    bounds = start.alias("window_start"), shift_timestamp(start, size).alias(
        "window_end"
    )
    return (
        _with_watermark(stream_df, time_column, delay)
        .groupBy(window, *bounds, *keys)
        .agg(*aggs)
        .drop("window")
    )


def _with_watermark(
    stream_df: DataFrame, time_column: str, delay: timedelta
) -> DataFrame:
    # Spark's watermark starts at the epoch, which would make older rows late even in the first batch.
    event_time = greatest(time_column, timestamp_literal(EPOCH + SECOND))
    events_df = stream_df.where(col(time_column).isNotNull()).withColumn(
        "_event_time", event_time
    )
    return events_df.withWatermark("_event_time", interval(delay))
