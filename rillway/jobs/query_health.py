"""Monitor the progress events of other streaming queries as they are logged."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from rillway.functions.times import DAY, HOUR
from rillway.reports.progress import TRIGGER_INTERVAL_MS
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.keyed_table import KeyedTable
from rillway.streaming.dedup import drop_exact_duplicates
from rillway.streaming.runner import BACK_TO_BACK, for_each_multiplexed_batch
from rillway.streaming.watermarks import (
    DISABLE_NO_DATA_BATCHES_CONF,
    SINGLE_WATERMARK_CONF,
    interval,
    get_batch_watermark,
)


def health_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the hourly metrics table that :func:`watch_progress` writes."""
    return KeyedTable(spark, path, ["query_id", "hour_start"])


def watch_progress(
    progress_events: DataFrame,
    table: str,
    late: str,
    checkpoint: str,
    lateness: timedelta = DAY,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Maintain hourly metrics per query: trigger count, input rows, overruns and maximum trigger duration.

    Duplicate events count once. Deduplication and window state is evicted by a watermark that trails the
    latest event by ``lateness``, so the job can run indefinitely. Events that arrive later than the watermark
    allows are appended to the ``late`` table instead.
    """
    spark = progress_events.sparkSession
    metrics_table = health_table(spark, table)
    duration = col("duration")
    dedup_keys = ["query_id", "run_id", "batch_id", "trigger_ts"]
    events_df = progress_events.select(
        *dedup_keys,
        "num_input_rows",
        col("duration_ms.trigger_execution").alias("duration"),
    )
    hourly_df = (
        drop_exact_duplicates(events_df, dedup_keys, "trigger_ts", lateness)
        .groupBy("query_id", window("trigger_ts", interval(HOUR)))
        .agg(
            count("*").alias("n_events"),
            F.sum("num_input_rows").alias("input_rows"),
            count_if(duration > TRIGGER_INTERVAL_MS).alias("n_overruns"),
            F.max(duration).alias("max_duration_ms"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "hour_start")
    )
    late_events_table = AppendTable(spark, late)

    def process_batch(batch: Batch, hours: DataFrame, arrived: DataFrame) -> None:
        is_late = col("trigger_ts") <= get_batch_watermark(
            spark, checkpoint, batch.batch_id
        )
        late_events_table.append(arrived.where(is_late), batch)
        metrics_table.put(hours, batch)

    streams = {"hours": hourly_df, "arrived": progress_events}
    spark_conf = SINGLE_WATERMARK_CONF | DISABLE_NO_DATA_BATCHES_CONF
    return for_each_multiplexed_batch(
        streams, process_batch, "watch_progress", checkpoint, trigger, spark_conf
    )
