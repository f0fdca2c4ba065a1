"""Start streaming queries with a checkpoint, a trigger and sensible state store defaults."""

from __future__ import annotations

import json
import threading
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rillway.session import session_settings, get_shuffle_partitions
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.console import show
from rillway.storage import StoragePath, cached

# A trigger is a processing-time interval, such as "10 seconds", or one of these constants.
BACK_TO_BACK = "0 seconds"
AVAILABLE_NOW = "available-now"

BatchHandler = Callable[[DataFrame, Batch], object]

_STREAMING = "org.apache.spark.sql.execution.streaming"
_ADAPTIVE = "spark.sql.adaptive.enabled"
# RocksDB keeps state on local disk instead of the heap; changelog checkpointing uploads only each batch's changes.
_LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, Spark's default checkpoint file manager spawns several processes per rename.
_MOUNTED_FOLDER = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# A query copies the session config at startup, so queries must start one at a time.
_STARTING = threading.Lock()


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start ``writer`` with ``settings``, applying defaults for config keys not set in the session.

    The first run fixes the number of state partitions for the lifetime of the checkpoint.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        **_LARGE_STATE,
    }
    if StoragePath(spark, checkpoint).is_mounted():
        defaults |= _MOUNTED_FOLDER
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    # Query names must be unique within a session and should be stable across restarts.
    writer = writer.queryName(f"{name}-{zlib.crc32(checkpoint.encode()):08x}")
    with _STARTING, session_settings(spark, {**missing_settings, **(settings or {})}):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs)
            .start()
        )


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    name: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
    mode: str = "append",
    read_once: bool = False,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch. A batch may be reprocessed after a failure.

    Each batch is fully computed and cached first, so it can feed multiple sinks and every partition's state
    is committed even if ``handler`` only shows a few rows. Set ``read_once`` to skip caching when ``handler``
    reads each batch only once and, for streaming aggregations, consumes it fully.
    """
    spark = stream.sparkSession
    # Spark disables adaptive query execution for stateful queries, but the batch handler can still use it.
    batch_settings = {_ADAPTIVE: spark.conf.get(_ADAPTIVE)}
    # The first batch after a restart may be skipped as a replay, but its aggregation state must still be committed.
    must_compute = (
        mode != "append" and (StoragePath(spark, checkpoint) / "offsets").exists()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal must_compute
        batch = Batch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        cache_context = (
            _cached_batch(batch_df)
            if must_compute or not read_once
            else nullcontext(batch_df)
        )
        must_compute = False
        with session_settings(
            batch_df.sparkSession, batch_settings
        ), cache_context as prepared_df:
            handler(prepared_df, batch)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start_query(spark, writer, name, checkpoint, trigger, settings)


def for_each_update(
    aggregates: DataFrame,
    handler: BatchHandler,
    name: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's updated groups to ``handler``, which must consume them fully in a single pass."""
    return for_each_batch(
        aggregates,
        handler,
        name,
        checkpoint,
        trigger,
        mode="update",
        read_once=True,
        settings=settings,
    )


def for_each_multiplexed_batch(
    streams: Mapping[str, DataFrame],
    handler: Callable[..., object],
    name: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Run multiple streams as one query, calling ``handler(batch, **dfs)`` with one DataFrame per stream.

    An aggregated stream emits only the groups updated by the batch. Paired with raw rows from the same
    source, it acts as a state store lookup whose cost scales with the batch size rather than the full history.
    """
    labeled_streams = [
        stream.select(struct(*stream.columns).alias(label))
        for label, stream in streams.items()
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_streams
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        handler(
            batch,
            **{
                label: batch_df.where(isnotnull(label)).select(f"{label}.*")
                for label in streams
            },
        )

    return for_each_batch(
        union_df,
        process_batch,
        name,
        checkpoint,
        trigger,
        mode="update",
        settings=settings,
    )


def start_append_query(
    stream: DataFrame,
    output: str | None,
    name: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
    show_rows: int | None = 0,
) -> StreamingQuery:
    """Append each micro-batch of a stateless stream to the ``output`` table, if set, and show it on the console."""
    table = AppendTable(stream.sparkSession, output) if output else None

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if table is not None:
            batch_df = table.append(batch_df, batch)
        show(batch_df, f"{name}, batch {batch.batch_id}", show_rows)

    return for_each_batch(
        stream, process_batch, name, checkpoint, trigger, read_once=True
    )


def drain(query: StreamingQuery) -> None:
    """Wait until ``query`` has processed all available input, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stop_after(query: StreamingQuery, n_batches: int) -> None:
    """Wait for a query with unbounded input to complete ``n_batches``, then stop it."""
    try:
        while len(query.recentProgress) < n_batches and not query.awaitTermination(0.1):
            pass
    finally:
        query.stop()


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the query ID stored in ``checkpoint``, which is stable across restarts."""
    return json.loads((StoragePath(spark, checkpoint) / "metadata").read_text())["id"]


@contextmanager
def _cached_batch(batch_rows: DataFrame) -> Iterator[DataFrame]:
    # Spark 4.1 fails to cache an unprojected micro-batch that is sorted by a source column. Work around this
    # by caching a projection of it.
    with cached(batch_rows.withColumn("_projected", lit(True))) as cached_df:
        yield cached_df.drop("_projected")
