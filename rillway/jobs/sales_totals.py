"""Running totals of the sales stream: per user, per hour, per visit and per country."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from rillway import events
from rillway.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    shift_timestamp,
    utc_date,
)
from rillway.operators.changes import PRECEDENCE, drop_preimages, row_count_delta
from rillway.operators.joins import semi_join_null_safe, prefilter_by_keys
from rillway.operators.rows import union_all
from rillway.operators.windows import merge_sessions, build_partial_sessions
from rillway.reports.sales import build_hourly_buyer_sketches
from rillway.reports.users import get_current_users
from rillway.schemas import DELETE
from rillway.sinks.append_table import Batch
from rillway.sinks.files import write_table
from rillway.sinks.keyed_table import KeyedTable
from rillway.sources.change_feeds import ChangeFeed
from rillway.storage import cached, materialize
from rillway.streaming.dedup import emit_new_keys
from rillway.streaming.runner import (
    BACK_TO_BACK,
    for_each_batch,
    for_each_multiplexed_batch,
    for_each_update,
    start_query,
)
from rillway.streaming.state import RunningTotals, earliest_time
from rillway.streaming.watermarks import (
    SINGLE_WATERMARK_CONF,
    aggregate_tumbling_windows,
)

VISIT_GAP = timedelta(minutes=30)

_MEASURES = ("n_sales", "n_buyers", "revenue")


def user_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by :func:`keep_user_totals`."""
    return KeyedTable(spark, path, ["user_id"])


def compute_user_totals(messages: DataFrame) -> DataFrame:
    """Compute ``n_sales``, ``revenue`` and ``last_sale_ts`` per user. On a stream, use update mode."""
    sales = events.sales(messages, keep=[], required=["user_id"])
    return sales.groupBy("user_id").agg(
        *events.sales_aggregates(), F.max("sale_ts").alias("last_sale_ts")
    )


def keep_user_totals(
    messages: DataFrame, table: str, checkpoint: str, trigger: str = BACK_TO_BACK
) -> StreamingQuery:
    """Maintain a table of sales totals per user, with exactly-once results across failures."""
    output_table = user_totals_table(messages.sparkSession, table)
    user_totals = compute_user_totals(messages)
    return for_each_update(
        user_totals, output_table.put, "keep_user_totals", checkpoint, trigger
    )


def publish_closed_hours(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    lateness: timedelta = DAY,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Append each hour's sales totals to Parquet at ``output`` once, when the ``lateness`` watermark passes it."""
    sales = events.sales(messages, ["sale_ts", "price"], keep=[])
    hourly_totals = aggregate_tumbling_windows(
        sales, "sale_ts", HOUR, lateness, [], *events.sales_aggregates()
    )
    writer = (
        hourly_totals.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
    )
    spark = messages.sparkSession
    return start_query(
        spark,
        writer,
        "publish_closed_hours",
        checkpoint,
        trigger,
        SINGLE_WATERMARK_CONF,
    )


def visits_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by :func:`keep_visits`."""
    return KeyedTable(spark, path, ["user_id", "first_sale_ts"])


def keep_visits(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    gap: timedelta = VISIT_GAP,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Maintain a table of visits: sessions in which a user's consecutive sales are at most ``gap`` apart.

    No sale is dropped as late. Each batch recomputes its users' sessions, so a late sale can merge two sessions.
    """
    output_table = visits_table(messages.sparkSession, table)

    def process_batch(sales: DataFrame, batch: Batch) -> None:
        with cached(
            build_partial_sessions(
                sales, "user_id", "sale_ts", gap, *events.sales_aggregates()
            )
        ) as partial_sessions:
            stored_sessions = None
            if output_table.exists():
                is_merge_candidate = col("last_sale_ts") >= shift_timestamp(
                    timestamp_literal(earliest_time(partial_sessions, "first_sale_ts")),
                    -gap,
                )
                stored_sessions = semi_join_null_safe(
                    output_table.read().where(is_merge_candidate),
                    partial_sessions,
                    ["user_id"],
                )
            merged_sessions = merge_sessions(
                union_all(partial_sessions, stored_sessions), "user_id", "sale_ts", gap
            )
            output_table.replace(merged_sessions, batch, instead_of=stored_sessions)

    stream = events.sales(messages, keep=[], required=["user_id", "sale_ts"])
    return for_each_batch(
        stream, process_batch, "keep_visits", checkpoint, trigger, read_once=True
    )


def revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by :func:`keep_revenue_by_country`."""
    return KeyedTable(spark, path, ["sale_date", "user_found", "country"])


def keep_revenue_by_country(
    messages: DataFrame,
    user_rows: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Maintain a table of sales, distinct buyers and revenue per UTC date and buyer country.

    Sales are pre-aggregated per buyer and date before the join with users, to avoid skew from hot keys. Users
    are snapshotted at the start, and the buyers already counted for each date are kept in Spark's state store.
    """
    spark = messages.sparkSession
    output_table = revenue_table(spark, table)
    totals = RunningTotals(spark, checkpoint)
    user_countries = materialize(
        get_current_users(user_rows, ["id", "country"]), f"{checkpoint}/users"
    )
    user_countries = user_countries.withColumnRenamed("id", "user_id").withColumn(
        "user_found", lit(True)
    )
    buyer_date_keys = ["user_id", "sale_date"]

    def process_batch(batch: Batch, sales: DataFrame, first_seen: DataFrame) -> None:
        buyer_totals = sales.groupBy(*buyer_date_keys).agg(*events.sales_aggregates())
        increments = (
            buyer_totals.unionByName(
                first_seen.withColumn("n_buyers", lit(1)), allowMissingColumns=True
            )
            .join(
                prefilter_by_keys(user_countries, sales, ["user_id"]), "user_id", "left"
            )
            .fillna({"user_found": False, **dict.fromkeys(_MEASURES, 0)})
            .select(*output_table.keys, *_MEASURES)
        )
        output_table.put(totals.add(increments, output_table.keys, batch), batch)

    sales = events.sales(messages, keep=[], required=["sale_ts"])
    sales = sales.select("user_id", utc_date("sale_ts").alias("sale_date"), "price")
    streams = {"sales": sales, "first_seen": emit_new_keys(sales, buyer_date_keys)}
    return for_each_multiplexed_batch(
        streams, process_batch, "keep_revenue_by_country", checkpoint, trigger
    )


def restated_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table written by :func:`restate_revenue`."""
    return KeyedTable(spark, path, ["user_found", "country"])


def restate_revenue(
    messages: DataFrame,
    feed: ChangeFeed,
    table: str,
    checkpoint: str,
    trigger: str = BACK_TO_BACK,
) -> StreamingQuery:
    """Maintain a table of sales, buyers and revenue by each buyer's current country in the user change ``feed``.

    When a user is inserted, deleted or changes country, all their sales are reattributed. Spark's state store
    holds each user's totals and latest change, so no input is read twice and either stream may lag the other.
    """
    spark = messages.sparkSession
    output_table = restated_revenue_table(spark, table)
    totals = RunningTotals(spark, checkpoint)
    buyers_table = KeyedTable(spark, f"{checkpoint}/tables/counted_buyers", ["user_id"])

    def process_batch(buyers: DataFrame, batch: Batch) -> None:
        buyer_changes = buyers_table.changes(
            buyers_table.merge(buyers, batch, check_keys=False)
        )
        increments = buyer_changes.select(
            *output_table.keys,
            *[(row_count_delta() * col(m)).alias(m) for m in _MEASURES],
        )
        updated_totals = totals.add(increments, output_table.keys, batch).withColumn(
            "is_empty", col("n_sales") == 0
        )
        output_table.put(updated_totals, batch, delete_flag="is_empty")

    sales = events.sales(messages, ["user_id", "price"], keep=[]).where("readable")
    user_changes = drop_preimages(feed.stream()).dropna(subset="id")
    user_changes = user_changes.select(
        col("id").alias("user_id"), struct(*PRECEDENCE, "country").alias("change")
    )
    user_found = coalesce(F.max("change")["change_type"] != DELETE, lit(False))
    users = sales.unionByName(user_changes, allowMissingColumns=True).groupBy("user_id")
    users = users.agg(
        user_found.alias("user_found"),
        when(user_found, F.max("change")["country"]).alias("country"),
        count("readable").alias("n_sales"),
        F.sum(zeroifnull("price")).alias("revenue"),
    )
    buyers = users.where("n_sales > 0").withColumn(
        "n_buyers", isnotnull("user_id").cast("bigint")
    )
    return for_each_batch(
        buyers, process_batch, "restate_revenue", checkpoint, trigger, mode="update"
    )


def summarize_buyers(archived: DataFrame, output: str) -> DataFrame:
    """Write a new table with one compact buyer sketch per hour, and return it.

    :func:`rillway.reports.sales.estimate_trailing_buyers` needs only these sketches as input.
    """
    return write_table(build_hourly_buyer_sketches(archived), output)
