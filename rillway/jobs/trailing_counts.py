"""Trailing 24-hour counts per country that decrease as registrations expire.

A streaming aggregation never retracts a row. These jobs store each registration until it expires, so their
state is bounded by the period, and each batch recounts only the ids that arrived or expired in it.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    current_timestamp,
    desc,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rillway import events
from rillway.functions.times import (
    DAY,
    EPOCH,
    HALF_DAY,
    from_epoch_micros,
    timestamp_literal,
    is_recent,
    period_end,
    shift_timestamp,
)
from rillway.jobs.registration_counts import country_table
from rillway.operators.joins import fits_broadcast, prefilter_by_keys
from rillway.operators.rows import union_all
from rillway.schemas import ARRIVAL_ORDER, COUNT_COLUMN
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.console import show
from rillway.storage import cached
from rillway.streaming.runner import BACK_TO_BACK, BatchHandler, for_each_batch
from rillway.streaming.state import MaxTimestampState, ExpiringRowState, RunningTotals


def publish_trailing_counts(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    period: timedelta = DAY,
    tick: timedelta = HALF_DAY,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """After each batch, append counts for the trailing ``period`` to ``output``, with an ``as_of`` timestamp.

    ``as_of`` is the end of the ``tick`` interval in which the batch's last message arrived.
    """
    output_table = AppendTable(messages.sparkSession, output)
    stream = _parse_arrivals(messages).withColumn("clock", period_end("msg_ts", tick))
    return _start_trailing_count_query(
        stream,
        output_table.append,
        "publish_trailing_counts",
        checkpoint,
        period,
        trigger,
    )


def maintain_trailing_table(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    period: timedelta = DAY,
    tick: timedelta = HALF_DAY,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Maintain a keyed table of trailing ``period`` counts, whose change feed includes decreases and deletes."""
    output_table = country_table(messages.sparkSession, table)

    def publish_counts(counts: DataFrame, batch: Batch) -> None:
        output_table.replace(counts.drop("as_of"), batch)

    stream = _parse_arrivals(messages).withColumn("clock", period_end("msg_ts", tick))
    return _start_trailing_count_query(
        stream, publish_counts, "maintain_trailing_table", checkpoint, period, trigger
    )


def count_by_wall_clock(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    period: timedelta = DAY,
    trigger: str = "10 seconds",
    show_rows: int | None = None,
    set_back: timedelta = timedelta(0),
) -> StreamingQuery:
    """Maintain a keyed table of trailing ``period`` counts by wall-clock time, even while the topic is idle.

    The table is shown at every trigger, and is empty once everything has expired. Spark runs no batch without
    input, so a heartbeat source adds one empty row per trigger. Use ``set_back`` to rewind the clock for replays.
    """
    spark = messages.sparkSession
    output_table = country_table(spark, table)

    def publish_counts(counts: DataFrame, batch: Batch) -> None:
        output_table.replace(counts.drop("as_of"), batch)
        show(
            counts.orderBy(desc(COUNT_COLUMN), "country"),
            f"trailing counts, batch {batch.batch_id}",
            show_rows,
        )

    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    stream = _parse_arrivals(messages).unionByName(
        heartbeat.select("value"), allowMissingColumns=True
    )
    stream_with_clock = stream.drop("value").withColumn(
        "clock", shift_timestamp(current_timestamp(), -set_back)
    )
    return _start_trailing_count_query(
        stream_with_clock,
        publish_counts,
        "count_by_wall_clock",
        checkpoint,
        period,
        trigger,
    )


def _parse_arrivals(messages: DataFrame) -> DataFrame:
    """Parse all messages, keeping malformed ones because they also advance the clock."""
    return events.registrations(messages, ["id", "registration_ts", "country"]).drop(
        "readable"
    )


def _start_trailing_count_query(
    stream: DataFrame,
    publish_counts: BatchHandler,
    query_name: str,
    checkpoint: str,
    period: timedelta,
    trigger: str,
) -> StreamingQuery:
    spark = stream.sparkSession
    clock_state = MaxTimestampState(spark, checkpoint)
    totals = RunningTotals(spark, checkpoint)
    registration_state = ExpiringRowState(
        spark, checkpoint, "live_registrations", "registration_ts"
    )

    def is_active(as_of: datetime | None) -> Column:
        return is_recent("registration_ts", period, timestamp_literal(as_of))

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        max_ts_exprs = [
            unix_micros(F.max(time_column))
            for time_column in ("clock", "registration_ts")
        ]
        n_rows, max_clock_micros, max_event_micros = rows.agg(
            count("id"), *max_ts_exprs
        ).first()
        previous_clock, now = clock_state.advance(
            from_epoch_micros(max_clock_micros), batch
        )
        # Keep duplicates: when an id's first message expires, one with a later timestamp is counted instead.
        new_rows = rows.where(col("id").isNotNull() & is_active(now)).drop("clock")
        registration_state.add(
            new_rows,
            n_rows,
            from_epoch_micros(max_event_micros),
            (now or EPOCH) - period,
            batch,
        )
        previous_rows = registration_state.received(batch)
        previous_rows = (
            new_rows.limit(0)
            if previous_rows is None
            else previous_rows.where(is_active(previous_clock))
        )

        affected_ids = union_all(new_rows, previous_rows.where(~is_active(now))).select(
            "id"
        )
        with nullcontext() if fits_broadcast(previous_rows) else cached(affected_ids):
            totals.add(
                _compute_count_deltas(
                    prefilter_by_keys(previous_rows, affected_ids, ["id"]),
                    new_rows,
                    is_active(now),
                ),
                ["country"],
                batch,
            )
        publish_counts(
            totals.read()
            .where(col(COUNT_COLUMN) > 0)
            .select(timestamp_literal(now).alias("as_of"), "*"),
            batch,
        )

    return for_each_batch(stream, process_batch, query_name, checkpoint, trigger)


def _compute_count_deltas(
    previous_rows: DataFrame, new_rows: DataFrame, is_active: Column
) -> DataFrame:
    """For each id, emit -1 for the country of its first previous row and +1 for that of its first active row."""
    message = struct(*ARRIVAL_ORDER, "country")
    rows = union_all(
        previous_rows.withColumn("was_live", lit(True)),
        new_rows.withColumn("was_live", lit(False)),
    )
    previous_first = F.min(when(col("was_live"), message))
    current_first = F.min(when(is_active, message))
    first_messages = rows.groupBy("id").agg(
        create_map(lit(-1), previous_first, lit(1), current_first).alias("firsts")
    )
    return (
        first_messages.select(explode("firsts").alias(COUNT_COLUMN, "first"))
        .dropna()
        .select("first.country", COUNT_COLUMN)
    )
