"""Plans over the sales topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillway.functions.times import DAY
from rillway.jobs import enrichment, ingest, sales_and_signups, sales_totals
from rillway.operators.rows import union_all
from rillway.plans.recording import (
    DAILY,
    IN_ANY_ORDER,
    IN_ORDER,
    RECORDING_END,
    Backfill,
    ReplaySchedule,
    table,
    table_path,
)
from rillway.reports import models, sales
from rillway.schemas import POSITION_COLUMNS, USER_CHANGE
from rillway.sources.change_feeds import ChangeFeed
from rillway.sources.files import read_table
from rillway.storage import new_work_folder
from rillway.streaming.drills import FaultInjector
from rillway.streaming.runner import for_each_update


def ingested_sales(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Ingest the topic into a typed table partitioned by sale date, quarantining messages with no time or price."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("sale_topic")
    run.play(
        lambda: ingest.ingest_sales(
            messages, run.output, run.path("quarantine"), run.checkpoint
        )
    )
    return run.appended()


def enriched_sales(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Left-join sales to all matching user file rows, also writing unmatched sales to a side output."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("sale_topic")
    users_path = table_path(data_dir, "user_files")
    run.play(
        lambda: enrichment.enrich_sales(
            messages, users_path, run.output, run.path("unknown"), run.checkpoint
        )
    )
    return run.appended()


def sales_with_landed_users(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = DAILY
) -> DataFrame:
    """Enrich each sale from the user files that had landed by the end of the sale's arrival date."""
    run = Backfill(spark, data_dir, pace)
    # Inputs are replayed in the order they were opened, so each day's files land before its sales.
    users_path = run.paced("user_files", "file_mtime")
    messages = run.messages("sale_topic")
    run.play(
        lambda: enrichment.enrich_from_growing_folder(
            messages, users_path, run.output, run.checkpoint
        )
    )
    user_columns = ["user_found", "file_id", "email", "country", "title"]
    return run.appended().select(*POSITION_COLUMNS, "user_id", "price", *user_columns)


def screened_sales(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Find sales by unknown users by testing membership against a sketch of the known user ids."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("sale_topic")
    sketch_path = run.path("known_ids")
    enrichment.summarize_known_ids(table(spark, data_dir, "user_files"), sketch_path)
    run.play(
        lambda: enrichment.screen_unknown_users(
            messages, sketch_path, run.output, run.checkpoint
        )
    )
    return run.appended()


def closed_hours(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = DAILY
) -> DataFrame:
    """Return sales totals for hourly windows finalized by the 24-hour watermark, each emitted once."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("sale_topic")
    run.play(
        lambda: sales_totals.publish_closed_hours(messages, run.output, run.checkpoint)
    )
    return read_table(spark, run.output)


def user_totals_after_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales totals per user, recovering from failures injected before one write and after another.

    The job catches up on a backlog, then fails and restarts on each of the recording's last two days.
    """
    run = Backfill(
        spark,
        data_dir,
        ReplaySchedule(DAY, restart=True, backlog_until=RECORDING_END - 2 * DAY),
    )
    updates = sales_totals.compute_user_totals(run.messages("sale_topic"))
    totals_table = sales_totals.user_totals_table(spark, run.output)
    last_batch_id = len(run.steps()) - 1
    injector = FaultInjector(
        before_write=[max(last_batch_id - 1, 0)], after_write=[last_batch_id]
    )

    def start_query() -> StreamingQuery:
        return for_each_update(
            updates, injector.sabotage(totals_table.put), "crash_drill", run.checkpoint
        )

    run.play(lambda: injector.outlast(start_query))
    return totals_table.read()


def visits(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Sessionize each user's sales, starting a new visit after more than 30 minutes of inactivity."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("sale_topic")
    run.play(lambda: sales_totals.keep_visits(messages, run.output, run.checkpoint))
    return sales_totals.visits_table(spark, run.output).read()


def country_revenue(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Build the keyed table of sales, buyers and revenue per date and buyer country."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("sale_topic")
    users = table(spark, data_dir, "user_files")
    run.play(
        lambda: sales_totals.keep_revenue_by_country(
            messages, users, run.output, run.checkpoint
        )
    )
    return sales_totals.revenue_table(spark, run.output).read()


def restated_revenue(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = ReplaySchedule(3 * DAY)
) -> DataFrame:
    """Aggregate sales, buyers and revenue by current buyer country, restating totals from the user change feed."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("sale_topic", columns=["msg_ts", "msg_value"])
    feed = ChangeFeed(spark, run.paced("user_changes", "commit_ts"), USER_CHANGE)
    run.play(
        lambda: sales_totals.restate_revenue(messages, feed, run.output, run.checkpoint)
    )
    return sales_totals.restated_revenue_table(spark, run.output).read()


def early_sales(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Find purchases made within 24 hours of registration using a stream-stream join."""
    run = Backfill(spark, data_dir, pace)
    sale_messages = run.messages("sale_topic")
    user_messages = run.messages("user_topic")
    run.play(
        lambda: sales_and_signups.match_early_sales(
            sale_messages, user_messages, run.output, run.checkpoint
        )
    )
    return run.appended()


def parked_sale_outcomes(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Return the outcome of each sale that arrived before its user record: resolved, expired or waiting."""
    run = Backfill(spark, data_dir, pace)
    inputs = (
        run.messages("sale_topic"),
        run.messages("user_topic"),
        table(spark, data_dir, "user_files"),
    )
    outputs = run.path("resolved"), run.path("expired"), run.checkpoint
    run.play(lambda: sales_and_signups.retry_unknown_users(*inputs, *outputs))
    buffered_sales = sales_and_signups.parked_sales(
        spark, run.checkpoint, RECORDING_END
    )
    return union_all(run.appended("resolved"), run.appended("expired"), buffered_sales)


def unknown_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales with no matching user record by user id."""
    return sales.unknown_buyers(
        table(spark, data_dir, "sale_topic"), table(spark, data_dir, "user_files")
    )


def sales_with_user_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its user's attributes as of the sale time (point-in-time join)."""
    messages = table(spark, data_dir, "sale_topic")
    changes = table(spark, data_dir, "user_changes")
    return sales.sales_with_user_as_of(messages, changes)


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by revenue in each country."""
    return sales.top_buyers(
        table(spark, data_dir, "sale_topic"), table(spark, data_dir, "user_files")
    )


def cohort_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers in each daily registration cohort by days since registration."""
    return sales.cohort_sales(
        table(spark, data_dir, "user_topic"), table(spark, data_dir, "sale_topic")
    )


def trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its user's trailing 24-hour sale count and spend."""
    return sales.trailing_spend(table(spark, data_dir, "sale_topic"))


def heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users with at least 0.1% of the topic's sales) and their estimated sale counts."""
    return sales.find_heavy_buyers(table(spark, data_dir, "sale_topic"))


def trailing_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over the trailing 24 hours at each hour, using stored hourly sketches."""
    messages = table(spark, data_dir, "sale_topic")
    sketch_path = new_work_folder(spark, "hourly-buyers")
    return sales.estimate_trailing_buyers(
        sales_totals.summarize_buyers(messages, sketch_path)
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by purchase frequency and spend."""
    return models.segment_buyers(table(spark, data_dir, "sale_topic"))
