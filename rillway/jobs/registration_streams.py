"""Jobs that remove duplicates and late events from the registration topic for downstream consumers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rillway import events
from rillway.functions.times import DAY, timestamp_literal, shift_timestamp
from rillway.operators.dedup import first_by, throttle_by_key
from rillway.operators.rows import split, union_all
from rillway.schemas import ARRIVAL_ORDER
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sources.topics import require_arrival_order
from rillway.storage import scratch_folder
from rillway.streaming.dedup import keep_first_arrivals, emit_new_keys
from rillway.streaming.runner import (
    BACK_TO_BACK,
    for_each_batch,
    for_each_multiplexed_batch,
    for_each_update,
)
from rillway.streaming.state import MaxTimestampState, DataFrameState, latest_time


def publish_first_registrations(
    messages: DataFrame, output: str, checkpoint: str, trigger: str = BACK_TO_BACK
) -> StreamingQuery:
    """Append each id's first message to ``output``, with all user fields.

    Duplicates are dropped however late they arrive. Only the ids are kept in Spark's state store.
    """
    require_arrival_order(messages)
    output_table = AppendTable(messages.sparkSession, output)

    def process_batch(batch: Batch, rows: DataFrame, new_ids: DataFrame) -> None:
        output_table.append(
            first_by(rows, ["id"], ARRIVAL_ORDER).join(new_ids, "id", "left_semi")[
                rows.columns
            ],
            batch,
        )

    streams = {
        "rows": events.parse_registrations_with_id(messages),
        "new_ids": emit_new_keys(
            events.parse_registrations_with_id(messages, ["id"]), ["id"]
        ),
    }
    return for_each_multiplexed_batch(
        streams, process_batch, "publish_first_registrations", checkpoint, trigger
    )


def publish_new_ids(
    messages: DataFrame, output: str, checkpoint: str, trigger: str = BACK_TO_BACK
) -> StreamingQuery:
    """Append each id to ``output`` once, with the position of its first message."""
    require_arrival_order(messages)
    output_table = AppendTable(messages.sparkSession, output)
    deduplicated = keep_first_arrivals(
        events.parse_registrations_with_id(messages, ["id"]), ["id"], ARRIVAL_ORDER
    )
    return for_each_update(
        deduplicated, output_table.append, "publish_new_ids", checkpoint, trigger
    )


def publish_once_per_period(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    period: timedelta = DAY,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Deduplicate with bounded state: after emitting an id, suppress it for ``period``, then evict it.

    The period is measured in arrival time and is exact. A watermark would delay expiry to a later batch boundary.
    """
    require_arrival_order(messages)
    spark = messages.sparkSession
    output_table = AppendTable(spark, output)
    blocked_state = DataFrameState(spark, checkpoint, "blocked_ids")

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        previously_blocked = blocked_state.received(batch)
        with scratch_folder(spark) as temp_dir:
            emitted = throttle_by_key(
                rows, "id", ARRIVAL_ORDER, period, previously_blocked, temp_dir
            )
            output_table.append(emitted.drop("blocked_until"), batch)
            all_blocked = union_all(
                emitted.select("id", "blocked_until"), previously_blocked
            )
            _, still_blocked = split(
                all_blocked,
                col("blocked_until") <= timestamp_literal(latest_time(rows, "msg_ts")),
            )
            blocked_state.hand_on(still_blocked, batch)

    stream = events.parse_registrations_with_id(
        messages, ["id", "registration_ts", "country"]
    )
    return for_each_batch(
        stream, process_batch, "publish_once_per_period", checkpoint, trigger
    )


def divert_late(
    messages: DataFrame,
    on_time: str,
    late: str,
    checkpoint: str,
    lateness: timedelta = DAY,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Write registrations to the ``on_time`` table, routing late ones to ``late`` instead of dropping them.

    A registration is late at or before ``watermark_ts``: the maximum registration time of all previous
    batches, minus ``lateness``. Spark's built-in watermark can only drop rows, so the job tracks its own.
    """
    spark = messages.sparkSession
    on_time_table = AppendTable(spark, on_time)
    late_table = AppendTable(spark, late)
    max_ts_state = MaxTimestampState(spark, checkpoint)
    time_column = "registration_ts"

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        previous_max_ts, _ = max_ts_state.advance(latest_time(rows, time_column), batch)
        watermark = shift_timestamp(timestamp_literal(previous_max_ts), -lateness)
        late_rows, on_time_rows = split(rows, col(time_column) <= watermark)
        on_time_table.append(on_time_rows, batch)
        late_table.append(late_rows.withColumn("watermark_ts", watermark), batch)

    return for_each_batch(
        events.parse_timestamped_registrations(messages),
        process_batch,
        "divert_late",
        checkpoint,
        trigger,
    )
