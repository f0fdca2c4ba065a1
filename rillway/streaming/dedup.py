"""Streaming deduplication that tracks seen keys in Spark's state store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct

from rillway.operators.dedup import first_by
from rillway.streaming.watermarks import interval


def keep_first_arrivals(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Emit each key's first row by ``order_cols`` in the batch where the key first appears. Use update mode.

    ``dropDuplicates`` would keep an arbitrary row from that batch and send all duplicates of a hot key to one
    task. An aggregation instead reduces duplicates map-side, before the shuffle. Update mode emits every key
    updated by a batch; a key is new if no earlier batch contained it. The first row is kept in the state
    store, so keep rows narrow. For a batch DataFrame, this delegates to :func:`first_by`.
    """
    if not df.isStreaming:
        return first_by(df, keys, order_cols)
    # In a stream, current_timestamp() is the batch timestamp. It is checkpointed, so replays are deterministic.
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    updates_df = timestamped_df.groupBy(*keys).agg(
        F.min(struct(*order_cols, *value_cols)).alias("_first"),
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
    )
    return updates_df.where("_is_new").select(*keys, "_first.*").select(*df.columns)


def emit_new_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each null-free key once, in the batch where it first appears. Keeps only key columns. Use update mode."""
    timestamped_df = stream.select(
        *keys, current_timestamp().alias("_batch_time")
    ).dropna()
    updates_df = timestamped_df.groupBy(*keys).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return updates_df.where("_is_new").drop("_is_new")


def drop_exact_duplicates(
    stream: DataFrame,
    keys: Sequence[str],
    event_time_col: str | None = None,
    watermark_delay: timedelta | None = None,
) -> DataFrame:
    """Keep one arbitrary row per key, in any output mode.

    Intended for infrequent exact duplicates, since all rows for a key are shuffled to one task.

    With ``event_time_col`` and ``watermark_delay``, keys are evicted from state as the watermark advances.
    This bounds the state size, but a duplicate that arrives much later is emitted again.
    """
    if watermark_delay is None:
        return stream.dropDuplicates(list(keys))
    return stream.withWatermark(
        event_time_col, interval(watermark_delay)
    ).dropDuplicatesWithinWatermark(list(keys))
