"""Jobs that join the sales and registration topics.

Either topic may lag the other, and no event is dropped as late. Registrations are looked up in Spark's state
store, and unresolved sales are buffered in tables under the checkpoint directory.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from rillway import events
from rillway.functions.times import DAY, timestamp_literal, shift_timestamp
from rillway.operators.joins import enrich, prefilter_by_keys
from rillway.operators.rows import split, union_all
from rillway.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.keyed_table import KeyedTable
from rillway.sources.topics import require_arrival_order
from rillway.storage import cached, materialize
from rillway.streaming.runner import BACK_TO_BACK, for_each_multiplexed_batch
from rillway.streaming.state import MaxTimestampState, DataFrameState, latest_time

RESOLVED = "resolved"
EXPIRED = "expired"
WAITING = "waiting"


def match_early_sales(
    sale_messages: DataFrame,
    user_messages: DataFrame,
    output: str,
    checkpoint: str,
    period: timedelta = DAY,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Append to ``output`` the sales made within ``period`` of their buyer's first registration."""
    require_arrival_order(user_messages)
    spark = sale_messages.sparkSession
    output_table = AppendTable(spark, output)
    pending_table = pending_sales_table(spark, checkpoint)
    registration_ts = col("registration_ts")
    is_early = col("sale_ts").between(
        registration_ts, shift_timestamp(registration_ts, period)
    )
    pending_status_changed = registration_ts.isNotNull() == col("has_waited")

    def process_batch(batch: Batch, sales: DataFrame, signups: DataFrame) -> None:
        sales = sales.withColumn("has_waited", lit(False))
        if pending_table.exists():
            pending_sales = prefilter_by_keys(
                pending_table.read(), signups, ["user_id"]
            )
            sales = union_all(sales, pending_sales.withColumn("has_waited", lit(True)))
        with cached(
            enrich(sales, signups, ["user_id"]).where(is_early | pending_status_changed)
        ) as enriched:
            output_table.append(enriched.where(is_early).drop("has_waited"), batch)
            pending_table.put(
                enriched.where(pending_status_changed)[sales.columns],
                batch,
                delete_flag="has_waited",
            )

    sales = events.sales(
        sale_messages, keep=POSITION_COLUMNS, required=["user_id", "sale_ts"]
    ).drop("readable")
    first_signup = F.min(
        when(
            registration_ts.isNotNull(),
            struct(*ARRIVAL_ORDER, "registration_ts", "country"),
        )
    )
    signups = _aggregate_buyer_registrations(
        sales,
        events.parse_timestamped_registrations(user_messages),
        first_signup.alias("first"),
    )
    streams = {
        "sales": sales,
        "signups": signups.select("user_id", "first.registration_ts", "first.country"),
    }
    return for_each_multiplexed_batch(
        streams, process_batch, "match_early_sales", checkpoint, trigger
    )


def pending_sales_table(spark: SparkSession, checkpoint: str) -> KeyedTable:
    """Return the table where :func:`match_early_sales` buffers sales whose buyer has not registered yet."""
    return KeyedTable(
        spark,
        f"{checkpoint}/tables/sales_ahead_of_signup",
        ["user_id", *POSITION_COLUMNS],
    )


def retry_unknown_users(
    sale_messages: DataFrame,
    user_messages: DataFrame,
    user_rows: DataFrame,
    resolved: str,
    expired: str,
    checkpoint: str,
    patience: timedelta = DAY,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Buffer sales from unknown users until the user appears or the sale times out.

    A user is known from their first registration message or user file. A pending sale goes to the ``resolved``
    table if that happens within ``patience`` of its arrival, and otherwise to ``expired``. The job's clock
    follows the progress of the registration topic, so consumer lag cannot expire a sale prematurely.
    """
    require_arrival_order(user_messages)
    spark = sale_messages.sparkSession
    output_tables = {
        RESOLVED: AppendTable(spark, resolved),
        EXPIRED: AppendTable(spark, expired),
    }
    clock_state = MaxTimestampState(spark, checkpoint)
    pending_state = _pending_sales_state(spark, checkpoint)
    file_users = user_rows.groupBy(col("id").alias("user_id")).agg(
        F.min("file_mtime").alias("first_seen")
    )
    file_users = materialize(file_users.dropna(), f"{checkpoint}/users")
    known_at = col("known_at")
    deadline = col("deadline")

    def process_batch(batch: Batch, sales: DataFrame, announced: DataFrame) -> None:
        clock = timestamp_literal(
            clock_state.advance(latest_time(announced, "last_seen"), batch)[1]
        )
        new_sales = sales.withColumns(
            {
                "deadline": shift_timestamp("msg_ts", patience),
                "known_at": timestamp_literal(None),
            }
        )
        previous_sales = pending_state.received(batch)
        unresolved = union_all(
            new_sales,
            None if previous_sales is None else _filter_unresolved(previous_sales),
        )
        user_records = union_all(
            announced.drop("last_seen"),
            prefilter_by_keys(file_users, unresolved, ["user_id"]),
        )
        known_users = user_records.groupBy("user_id").agg(
            F.min("first_seen").alias("first_seen")
        )
        unresolved = enrich(unresolved, known_users, ["user_id"]).withColumn(
            "known_at", least(known_at, "first_seen")
        )
        _, pending_sales = split(
            unresolved.drop("first_seen"), known_at <= col("msg_ts")
        )
        # A file timestamp ahead of the clock is not final: a message with an earlier timestamp may still arrive.
        is_final = (deadline < clock) | ((known_at <= clock) & (known_at <= deadline))
        # Persist decisions before writing output, so a replayed batch reuses them even if new files have landed.
        decisions = pending_state.hand_on(
            pending_sales.withColumn("is_final", coalesce(is_final, lit(False))), batch
        )
        finalized = _with_outcome(decisions.where("is_final"), clock)
        for outcome, table in output_tables.items():
            table.append(finalized.where(col("outcome") == outcome), batch)

    sales = events.sales(
        sale_messages, ["user_id", "price"], required=["user_id"]
    ).drop("readable")
    aggregates = F.min("msg_ts").alias("first_seen"), F.max("msg_ts").alias("last_seen")
    registered_users = _aggregate_buyer_registrations(
        sales, events.parse_registrations_with_id(user_messages, ["id"]), *aggregates
    )
    streams = {"sales": sales, "announced": registered_users}
    return for_each_multiplexed_batch(
        streams, process_batch, "retry_unknown_users", checkpoint, trigger
    )


def parked_sales(spark: SparkSession, checkpoint: str, as_of: datetime) -> DataFrame:
    """Return the sales pending in :func:`retry_unknown_users`, with their outcome if no more data arrives."""
    return _with_outcome(
        _filter_unresolved(_pending_sales_state(spark, checkpoint).latest()),
        timestamp_literal(as_of),
    )


def _pending_sales_state(spark: SparkSession, checkpoint: str) -> DataFrameState:
    return DataFrameState(spark, checkpoint, "parked_sales")


def _filter_unresolved(decisions: DataFrame) -> DataFrame:
    return decisions.where(~col("is_final")).drop("is_final")


def _with_outcome(sales: DataFrame, clock: Column) -> DataFrame:
    is_within_deadline = col("known_at") <= col("deadline")
    outcome = (
        when(is_within_deadline, RESOLVED)
        .when(col("deadline") < clock, EXPIRED)
        .otherwise(WAITING)
    )
    resolved_at = when(is_within_deadline, col("known_at"))
    return sales.select(
        *POSITION_COLUMNS,
        "user_id",
        "price",
        outcome.alias("outcome"),
        resolved_at.alias("resolved_at"),
    )


def _aggregate_buyer_registrations(
    sales: DataFrame, registrations: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate all registrations so far for each registered user who buys or registers in a batch.

    Partial aggregation reduces a buyer's sales to one row per task before the shuffle, so hot keys cause no skew.
    """
    combined = sales.select("user_id").unionByName(
        registrations.withColumnRenamed("id", "user_id"), True
    )
    return combined.groupBy("user_id").agg(*aggregates).dropna()
