"""Export streaming query progress events to a log, and read that log as a DataFrame."""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from rillway.schemas import PROGRESS_EVENT
from rillway.storage import StoragePath, staged

LOG_PATH_SETTING = "spark.rillway.progress.path"
LOG_TYPE_SETTING = "spark.rillway.progress.logType"
DEFAULT_LOG_TYPE = "streaming_progress"

_logger = logging.getLogger(__name__)

# The subset of Spark's progress JSON used by the reports.
_LOG_SCHEMA = """
    log_type string,
    progress struct<
        id: string, runId: string, name: string, batchId: bigint, timestamp: timestamp,
        eventTime: struct<watermark: timestamp>,
        durationMs: struct<
            triggerExecution: bigint, addBatch: bigint, queryPlanning: bigint, walCommit: bigint>,
        stateOperators: array<struct<
            operatorName: string, numRowsTotal: bigint, numRowsUpdated: bigint,
            memoryUsedBytes: bigint, numRowsDroppedByWatermark: bigint>>,
        sources: array<struct<
            description: string, startOffset: string, endOffset: string, latestOffset: string,
            numInputRows: bigint>>,
        sink: struct<description: string>>
"""


class ProgressExporter(StreamingQueryListener):
    """Writes each progress event, tagged with ``log_type``, to a separate JSON file in ``folder``.

    Failed exports are logged and counted in ``failures``; they do not affect the query.
    """

    def __init__(
        self, spark: SparkSession, folder: str, log_type: str = DEFAULT_LOG_TYPE
    ):
        self.failures = 0
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._log_type = log_type
        self._open_runs: set[str] = set()
        self._run_ended = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        with self._run_ended:
            self._open_runs.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        file_name = f"{progress.runId}-{progress.batchId}-{uuid.uuid4().hex}.json"
        try:
            line = json.dumps(
                {"log_type": self._log_type, "progress": json.loads(progress.json)}
            )
            with staged(self._folder / file_name) as staging_path:
                staging_path.write_text(line + "\n")
        except Exception:
            self.failures += 1
            _logger.exception(
                "could not export batch %s of query %s", progress.batchId, progress.id
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._run_ended:
            self._open_runs.discard(str(event.runId))
            self._run_ended.notify_all()

    def flush(self, timeout_seconds: float = 120) -> None:
        """Wait for the final events of stopped queries, which Spark delivers asynchronously."""
        active_runs = {str(query.runId) for query in self._spark.streams.active}
        with self._run_ended:
            if not self._run_ended.wait_for(
                lambda: self._open_runs <= active_runs, timeout_seconds
            ):
                raise TimeoutError(
                    f"the last events of the runs {self._open_runs - active_runs} did not arrive"
                )


@contextmanager
def exporting_progress(spark: SparkSession) -> Iterator[ProgressExporter | None]:
    """Export progress events for all queries within the context, if the session configures a log path."""
    log_dir = spark.conf.get(LOG_PATH_SETTING, None)
    if log_dir is None:
        yield None
        return
    exporter = ProgressExporter(
        spark, log_dir, spark.conf.get(LOG_TYPE_SETTING, DEFAULT_LOG_TYPE)
    )
    spark.streams.addListener(exporter)
    try:
        yield exporter
    finally:
        try:
            exporter.flush()
        finally:
            spark.streams.removeListener(exporter)


def read_progress_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported events, one per row, with the ``schemas.PROGRESS_EVENT`` columns and ``log_type``."""
    return _parse_progress_events(spark.read.schema(_LOG_SCHEMA).json(folder))


def stream_progress_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the exported events, with the same columns as :func:`read_progress_log`."""
    return _parse_progress_events(spark.readStream.schema(_LOG_SCHEMA).json(folder))


def _parse_progress_events(log_df: DataFrame) -> DataFrame:
    events = log_df.select("log_type", "progress.*")
    num_input_rows = aggregate(
        "sources.numInputRows", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return events.select(
        col("id").alias("query_id"),
        col("runId").alias("run_id"),
        col("name").alias("query_name"),
        col("batchId").alias("batch_id"),
        col("timestamp").alias("trigger_ts"),
        num_input_rows.alias("num_input_rows"),
        col("eventTime.watermark").alias("watermark_ts"),
        _rename_struct_fields("durationMs", "duration_ms"),
        _rename_struct_fields("stateOperators", "state_operators"),
        _rename_struct_fields("sources", "sources"),
        col("sink.description").alias("sink_name"),
        "log_type",
    )


def _rename_struct_fields(source_col: str, target_col: str) -> Column:
    """Rename nested struct fields by position, by casting to the ``PROGRESS_EVENT`` type of ``target_col``."""
    return col(source_col).cast(PROGRESS_EVENT[target_col].dataType).alias(target_col)
