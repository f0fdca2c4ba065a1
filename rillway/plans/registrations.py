"""Plans over the registration topic."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rillway.jobs import change_feeds, ingest, registration_streams, trailing_counts
from rillway.jobs import registration_counts as counts
from rillway.operators.rows import union_with_labels
from rillway.plans.recording import (
    DAILY,
    HALF_DAILY,
    IN_ANY_ORDER,
    IN_ORDER,
    RECORDING_END,
    Backfill,
    ReplaySchedule,
    table,
    table_path,
)
from rillway.reports import registrations
from rillway.schemas import POSITION_COLUMNS, WINDOW_COUNTS
from rillway.sources.change_feeds import ChangeFeed
from rillway.sources.topics import stream_topics
from rillway.streaming.runner import BACK_TO_BACK, stop_after


def ingested_registrations(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Ingest the topic into a typed table, quarantining messages without an id or timestamp."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    quarantine_path = run.path("quarantine")
    run.play(
        lambda: ingest.ingest_registrations(
            messages, run.output, quarantine_path, run.checkpoint
        )
    )
    return run.appended()


def recent_counts(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Count distinct users per country who registered in the last 24 hours of the recording."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(lambda: counts.count_recent(messages, run.checkpoint, RECORDING_END))
    return counts.read_current_counts(spark, run.checkpoint)


def daily_counts(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = DAILY
) -> DataFrame:
    """Store registration counts per day and country, dropping duplicates and events behind the 24-hour watermark."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(lambda: counts.count_daily(messages, run.output, run.checkpoint))
    return counts.daily_counts_table(spark, run.output).read(WINDOW_COUNTS)


def sliding_counts(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Count registrations per country in 24-hour windows that slide every hour."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(lambda: counts.count_sliding(messages, run.output, run.checkpoint))
    return counts.window_counts_table(spark, run.output).read()


def estimated_daily_ids(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Count messages and estimate distinct ids per day and country, without keeping every id in state."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(lambda: counts.estimate_daily(messages, run.output, run.checkpoint))
    return counts.window_counts_table(spark, run.output).read()


def country_table(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Build the keyed table of registration counts per country, excluding late arrivals."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(
        lambda: counts.maintain_country_table(
            messages, run.output, run.checkpoint, trigger=BACK_TO_BACK
        )
    )
    return counts.country_table(spark, run.output).read()


def country_changes(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = DAILY
) -> DataFrame:
    """Consume the country table's change feed in a second stream while the counting job writes to the table."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    counts_path = run.path("countries")
    run.play(
        lambda: counts.maintain_country_table(
            messages, counts_path, run.path("writer"), trigger=BACK_TO_BACK
        ),
        lambda: change_feeds.follow_changes(
            ChangeFeed.open(spark, counts_path), run.checkpoint, run.output
        ),
    )
    return run.appended().drop("commit_ts")


def served_counts(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = DAILY
) -> DataFrame:
    """Return each batch's running counts in complete mode (all totals) and update mode (changed totals only)."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(
        lambda: counts.serve_counts(
            messages, run.path("complete"), run.path("update"), run.checkpoint
        )
    )
    outputs_by_mode = {
        mode: run.appended(mode, numbered=True) for mode in ("complete", "update")
    }
    return union_with_labels(outputs_by_mode, "output_mode")


def published_trailing_counts(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = HALF_DAILY
) -> DataFrame:
    """Return the exact trailing 24-hour counts per country, as published every 12 hours."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(
        lambda: trailing_counts.publish_trailing_counts(
            messages, run.output, run.checkpoint
        )
    )
    return run.appended()


def trailing_count_changes(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = HALF_DAILY
) -> DataFrame:
    """Return the trailing 24-hour table's change feed, including decreased counts and deleted countries."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(
        lambda: trailing_counts.maintain_trailing_table(
            messages, run.output, run.checkpoint
        )
    )
    return counts.country_table(spark, run.output).changes().drop("commit_ts")


def wall_clock_counts(
    spark: SparkSession, data_dir: str, n_triggers: int = 2
) -> DataFrame:
    """Maintain trailing 24-hour counts per country on an idle topic, with a 10-second processing-time trigger.

    Every recorded registration has expired relative to the current time, so the clock is offset to start at the
    end of the recording.
    """
    run = Backfill(spark, data_dir, IN_ANY_ORDER)
    messages = stream_topics(spark, table_path(data_dir, "user_topic"))
    clock_offset = datetime.now(UTC) - RECORDING_END
    query = trailing_counts.count_by_wall_clock(
        messages, run.output, run.checkpoint, set_back=clock_offset
    )
    stop_after(query, n_triggers)
    return counts.country_table(spark, run.output).read()


def first_registrations(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Deduplicate the stream by id, keeping the first message for each."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(
        lambda: registration_streams.publish_first_registrations(
            messages, run.output, run.checkpoint
        )
    )
    return run.appended()


def once_a_day_registrations(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ORDER
) -> DataFrame:
    """Deduplicate the stream by id with a 24-hour state TTL."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(
        lambda: registration_streams.publish_once_per_period(
            messages, run.output, run.checkpoint
        )
    )
    return run.appended().select(
        *POSITION_COLUMNS, "msg_ts", "id", "registration_ts", "country"
    )


def late_registrations(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = DAILY
) -> DataFrame:
    """Return the side output of registrations that arrived behind the 24-hour watermark."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("user_topic")
    run.play(
        lambda: registration_streams.divert_late(
            messages, run.output, run.path("late"), run.checkpoint
        )
    )
    return run.appended("late").select(
        *POSITION_COLUMNS, "id", "country", "registration_ts", "watermark_ts"
    )


def salvaged_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover registrations encoded as ISO-8859-1, which the other jobs cannot decode."""
    return registrations.recover_latin1_registrations(
        table(spark, data_dir, "user_topic")
    )


def redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids, and whether their messages conflict, for upstream teams."""
    return registrations.find_redeliveries(table(spark, data_dir, "user_topic"))


def spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a country's registrations far exceed its hourly average over the previous 24 hours."""
    return registrations.spikes(table(spark, data_dir, "user_topic"))
