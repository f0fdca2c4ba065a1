"""Running registration counts per country, from a topic with at-least-once delivery.

The exact-count jobs share one pattern: deduplicate ids in Spark's state store, count the new ids, and add
those counts to running totals. The cost of a batch is therefore proportional to its own size.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    date_from_unix_date,
    desc,
    hll_sketch_estimate,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillway import events
from rillway.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    is_recent,
    period_start,
)
from rillway.operators.merge import merge_max
from rillway.operators.sketches import distinct_sketch
from rillway.operators.windows import count_by_window
from rillway.schemas import ARRIVAL_ORDER, COUNT_COLUMN, WINDOW_COUNTS, select_fields
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.console import show
from rillway.sinks.keyed_table import KeyedTable
from rillway.sinks.plain_table import PlainTable
from rillway.sources.topics import require_arrival_order
from rillway.streaming.dedup import keep_first_arrivals
from rillway.streaming.runner import BACK_TO_BACK, BatchHandler, for_each_update
from rillway.streaming.state import RunningTotals
from rillway.streaming.watermarks import (
    DISABLE_NO_DATA_BATCHES_CONF,
    SINGLE_WATERMARK_CONF,
    drop_late,
)

_COUNTRY_KEYS = ["country"]
_WINDOW_COUNTRY_KEYS = ["window_start", "window_end", "country"]
# Matches Spark's partition directory names for timestamp and null values.
_TIME_PARTITION_PATTERN = re.compile(
    r"window_start=(\S+ \d\d%3A\d\d%3A\d\d(\.\d*[1-9])?|__HIVE_DEFAULT_PARTITION__)"
)


def country_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of counts keyed by country."""
    return KeyedTable(spark, path, _COUNTRY_KEYS)


def window_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table of counts keyed by window and country."""
    return KeyedTable(spark, path, ["window_start", "country"])


def daily_counts_table(spark: SparkSession, path: str) -> PlainTable:
    """Return the table written by :func:`count_daily`."""
    return PlainTable(spark, path, ["window_start"])


def read_current_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read all current totals of the counting job that uses ``checkpoint``."""
    return RunningTotals(spark, checkpoint).read()


def count_recent(
    messages: DataFrame,
    checkpoint: str,
    clock: datetime | None = None,
    period: timedelta = DAY,
    trigger: str = BACK_TO_BACK,
    show_rows: int | None = None,
) -> StreamingQuery:
    """Count users per country who registered within ``period`` of ``clock``, and show the result.

    Each id counts once, under the country of its first recent message. Without a fixed ``clock``, a message
    is compared with wall-clock time on arrival and then stays counted. For counts that decrease as
    registrations expire, see :mod:`rillway.jobs.trailing_counts`.
    """
    totals = RunningTotals(messages.sparkSession, checkpoint)

    def process_batch(new_registrations: DataFrame, batch: Batch) -> None:
        totals.add(
            new_registrations.withColumn(COUNT_COLUMN, lit(1)), _COUNTRY_KEYS, batch
        )
        ranking = totals.read().orderBy(desc(COUNT_COLUMN), "country")
        show(ranking, f"registrations by country, batch {batch.batch_id}", show_rows)

    recent = _get_recent_registrations(
        messages, period, None if clock is None else timestamp_literal(clock)
    )
    return _start_deduplicated_query(
        recent, process_batch, "count_recent", checkpoint, trigger
    )


def maintain_country_table(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    period: timedelta = DAY,
    trigger: str = "10 seconds",
    show_rows: int = 0,
) -> StreamingQuery:
    """Maintain a keyed table of registrations per country, upserting the totals changed by each batch.

    A message counts if it was at most ``period`` old when it reached the broker, so a backfill matches a
    live run. Each batch is one commit, whose changes downstream jobs can consume.
    """
    spark = messages.sparkSession
    totals = RunningTotals(spark, checkpoint)
    output_table = country_table(spark, table)

    def process_batch(new_registrations: DataFrame, batch: Batch) -> None:
        updated_totals = totals.add(
            new_registrations.withColumn(COUNT_COLUMN, lit(1)), _COUNTRY_KEYS, batch
        )
        version = output_table.merge(updated_totals, batch, check_keys=False)
        if show_rows:
            show(updated_totals, f"changed totals, version {version}", show_rows)
            show(output_table.read(), f"country table, version {version}", show_rows)

    recent = _get_recent_registrations(messages, period, col("msg_ts"))
    return _start_deduplicated_query(
        recent, process_batch, "maintain_country_table", checkpoint, trigger
    )


def count_daily(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    lateness: timedelta = DAY,
    trigger: str = BACK_TO_BACK,
    show_rows: int | None = None,
) -> StreamingQuery:
    """Maintain a Parquet table of registrations per UTC day and country, excluding duplicates and late events.

    New and stored totals are merged by taking the maximum, so a stored total never decreases. The table is
    partitioned by ``window_start``, and each batch reads and overwrites only the affected partitions.
    An externally created table keeps its columns, and is first rewritten with this partitioning if needed.
    """
    spark = messages.sparkSession
    totals = RunningTotals(spark, checkpoint)
    daily_table = daily_counts_table(spark, table)
    schema = _adopt_existing_table(spark, daily_table, table)
    keys = [name for name in schema.names if name != COUNT_COLUMN]

    def process_batch(new_registrations: DataFrame, batch: Batch) -> None:
        counts = count_by_window(
            new_registrations, "registration_ts", _COUNTRY_KEYS, COUNT_COLUMN, DAY
        )
        updated_totals = totals.add(counts, _WINDOW_COUNTRY_KEYS, batch)
        show(updated_totals, f"new daily totals, batch {batch.batch_id}", show_rows)
        stored = daily_table.read_partitions(
            updated_totals.agg(collect_set(_day_partition_name())).first()[0], schema
        )
        daily_table.overwrite_partitions(
            merge_max(stored, updated_totals.select(*schema.names), keys, COUNT_COLUMN)
        )

    on_time = drop_late(
        events.parse_timestamped_registrations(messages),
        "registration_ts",
        lateness,
        ARRIVAL_ORDER,
    )
    spark_conf = SINGLE_WATERMARK_CONF | DISABLE_NO_DATA_BATCHES_CONF
    return _start_deduplicated_query(
        on_time, process_batch, "count_daily", checkpoint, trigger, spark_conf
    )


def count_sliding(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    period: timedelta = DAY,
    slide: timedelta = HOUR,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Maintain registration counts per country over sliding windows of ``period`` that start every ``slide``."""
    spark = messages.sparkSession
    totals = RunningTotals(spark, checkpoint)
    output_table = window_counts_table(spark, table)

    def process_batch(new_registrations: DataFrame, batch: Batch) -> None:
        counts = count_by_window(
            new_registrations,
            "registration_ts",
            _COUNTRY_KEYS,
            COUNT_COLUMN,
            period,
            slide,
        )
        output_table.put(totals.add(counts, _WINDOW_COUNTRY_KEYS, batch), batch)

    registrations = events.parse_timestamped_registrations(messages)
    return _start_deduplicated_query(
        registrations, process_batch, "count_sliding", checkpoint, trigger
    )


def serve_counts(
    messages: DataFrame,
    complete: str,
    update: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Count distinct ids per country, writing both complete and update output in one pass over the topic.

    Each batch appends all totals to the ``complete`` table and the changed totals to the ``update`` table.
    """
    spark = messages.sparkSession
    totals = RunningTotals(spark, checkpoint)
    complete_table = AppendTable(spark, complete)
    update_table = AppendTable(spark, update)

    def process_batch(new_registrations: DataFrame, batch: Batch) -> None:
        update_table.append(
            totals.add(
                new_registrations.withColumn(COUNT_COLUMN, lit(1)), _COUNTRY_KEYS, batch
            ),
            batch,
        )
        complete_table.append(totals.read(), batch)

    registrations = events.parse_registrations_with_id(messages, ["id", "country"])
    deduplicated = keep_first_arrivals(
        registrations, ["id", "country"], ARRIVAL_ORDER
    ).select("country")
    return for_each_update(
        deduplicated, process_batch, "serve_counts", checkpoint, trigger
    )


def estimate_daily(
    messages: DataFrame, table: str, checkpoint: str, trigger: str = BACK_TO_BACK
) -> StreamingQuery:
    """Maintain a table of message counts and approximate distinct id counts per UTC day and country.

    The state is one bounded-size HyperLogLog sketch per day and country, instead of one row per id.
    """
    daily_table = window_counts_table(messages.sparkSession, table)
    approx_ids = hll_sketch_estimate(distinct_sketch("id"))
    estimates = (
        events.parse_timestamped_registrations(messages)
        .groupBy(period_start("registration_ts", DAY).alias("window_start"), "country")
        .agg(count("*").alias("n_messages"), approx_ids.alias("approx_ids"))
    )
    return for_each_update(
        estimates, daily_table.put, "estimate_daily", checkpoint, trigger
    )


def _adopt_existing_table(
    spark: SparkSession, daily_table: PlainTable, path: str
) -> StructType:
    if not daily_table.exists() or not daily_table.read(WINDOW_COUNTS).inputFiles():
        return WINDOW_COUNTS
    columns = spark.read.parquet(path).columns
    if {*columns, "window_end"} != set(WINDOW_COUNTS.names):
        raise ValueError(
            f"{path} has the columns {columns}, and not those of daily counts"
        )
    schema = select_fields(
        WINDOW_COUNTS, [name for name in WINDOW_COUNTS.names if name in columns]
    )
    partitions = daily_table.partitions()
    if not partitions or not all(map(_TIME_PARTITION_PATTERN.fullmatch, partitions)):
        daily_table.replace(
            merge_max(None, daily_table.read(schema), schema.names[:-1], COUNT_COLUMN)
        )
    return schema


def _day_partition_name() -> Column:
    day = date_from_unix_date(
        (unix_seconds("window_start") / DAY.total_seconds()).cast("int")
    )
    return concat(lit("window_start="), day.cast("string"), lit(" 00%3A00%3A00"))


def _get_recent_registrations(
    messages: DataFrame, period: timedelta, clock: Column | None
) -> DataFrame:
    recent = events.parse_timestamped_registrations(messages).where(
        is_recent("registration_ts", period, clock)
    )
    return recent.drop("registration_ts")


def _start_deduplicated_query(
    registrations: DataFrame,
    batch_handler: BatchHandler,
    query_name: str,
    checkpoint: str,
    trigger: str,
    spark_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    require_arrival_order(registrations)
    deduplicated = keep_first_arrivals(registrations, ["id"], ARRIVAL_ORDER).drop(
        "id", *ARRIVAL_ORDER
    )
    return for_each_update(
        deduplicated, batch_handler, query_name, checkpoint, trigger, spark_conf
    )
