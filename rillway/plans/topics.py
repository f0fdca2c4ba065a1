"""Plans that read, archive and audit raw topics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, zeroifnull

from rillway.functions.times import DAY, utc_date
from rillway.jobs import topics as jobs
from rillway.jobs.compaction import compact_archive, get_file_stats_by_date
from rillway.jobs.ingest import store_rejects
from rillway.operators.payloads import decode_payloads
from rillway.operators.rows import union_all
from rillway.plans.recording import (
    CATCH_UP_AND_RESUME,
    IN_ANY_ORDER,
    RECORDING_END,
    Backfill,
    ReplaySchedule,
    table,
    table_path,
)
from rillway.reports import models
from rillway.reports import topics as reports
from rillway.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from rillway.sinks.files import read_partitioned, write_partitioned
from rillway.sources.replay import repartition_by_hour
from rillway.sources.topics import (
    BROKER_SCHEME,
    Subscription,
    read_archive,
    stream_topics,
)
from rillway.storage import materialize, new_work_folder
from rillway.streaming.runner import AVAILABLE_NOW

# If set to a broker list (host:port, ...), consumer_positions reads from those brokers.
BROKERS_SETTING = "spark.rillway.brokers"

LIVE_TOPICS = Subscription(
    ["user_data_topic", "sales_topic", "test_topic", "test_topic_retry", "meter_topic"]
)
TAILED_TOPIC = Subscription(["test_topic"])
TEST_TOPICS_LATELY = Subscription(
    pattern="test_.*", since=datetime(2024, 1, 28, tzinfo=UTC)
)

_ARCHIVES = ("user_topic", "sale_topic", "text_topics")


def tailed_text(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Read one key/value topic as text, starting from the earliest offset."""
    return _tail_topics(Backfill(spark, data_dir, pace), TAILED_TOPIC).drop(
        "topic", "msg_ts"
    )


def text_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topics matching a pattern as text, starting from a timestamp."""
    return _tail_topics(Backfill(spark, data_dir, IN_ANY_ORDER), TEST_TOPICS_LATELY)


def latest_values(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Materialize the latest value per key from the key/value topics, excluding deleted keys."""
    run = Backfill(spark, data_dir, pace)
    messages = run.messages("text_topics")
    run.play(lambda: jobs.keep_latest_values(messages, run.output, run.checkpoint))
    latest = jobs.latest_values_table(spark, run.output).read()
    return latest.select("topic", "key_text", "value_text", *ARRIVAL_ORDER)


def archive_inventory(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = IN_ANY_ORDER
) -> DataFrame:
    """Stream all topics into one archive and summarize its contents per topic and date."""
    run = Backfill(spark, data_dir, pace)
    messages = union_all(*map(run.messages, _ARCHIVES))
    run.play(lambda: jobs.archive_topics(messages, run.output, run.checkpoint))
    return reports.summarize_archive(read_archive(spark, run.output))


def consumer_positions(
    spark: SparkSession, data_dir: str, pace: ReplaySchedule = CATCH_UP_AND_RESUME
) -> DataFrame:
    """Consume all topics from the earliest offsets, stop, resume, and return the consumer position per partition.

    Reads ``LIVE_TOPICS`` from the brokers in ``spark.rillway.brokers``, or the recorded topics if that setting is
    unset.
    """
    run = Backfill(spark, data_dir, pace)
    brokers = spark.conf.get(BROKERS_SETTING, None)
    if brokers:
        messages = stream_topics(spark, BROKER_SCHEME + brokers, LIVE_TOPICS)
        for _ in "catch up", "resume":
            jobs.track_positions(
                messages, run.output, run.checkpoint, AVAILABLE_NOW
            ).awaitTermination()
    else:
        messages = union_all(
            *[
                run.messages(name, columns=["topic", *ARRIVAL_ORDER])
                for name in _ARCHIVES
            ]
        )
        run.play(lambda: jobs.track_positions(messages, run.output, run.checkpoint))
    return jobs.positions_table(spark, run.output).read()


def compacted_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive sales as one file per hour and partition, compact the archive, and return statistics per date."""
    archive_path = new_work_folder(spark, "archive")
    sales = table(spark, data_dir, "sale_topic")
    hourly_sales = repartition_by_hour(sales).withColumn("msg_date", utc_date("msg_ts"))
    write_partitioned(hourly_sales, archive_path, ["msg_date"], balance=False)

    def count_files(alias: str) -> DataFrame:
        return get_file_stats_by_date(spark, archive_path).select(
            "msg_date", col("n_files").alias(alias)
        )

    file_counts_before = materialize(count_files("files_before"))
    compact_archive(spark, archive_path)
    size_aggs = [
        F.sum(zeroifnull(octet_length(f"msg_{part}"))).alias(f"{part}_bytes")
        for part in ("key", "value")
    ]
    grouped_by_date = read_partitioned(
        spark, archive_path, hourly_sales.schema
    ).groupBy("msg_date")
    message_stats = grouped_by_date.agg(count("*").alias("n_messages"), *size_aggs)
    return message_stats.join(file_counts_before, "msg_date").join(
        count_files("files_after"), "msg_date"
    )


def decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode registration payloads, which producers send as either UTF-8 or ISO-8859-1."""
    return decode_payloads(table(spark, data_dir, "user_topic"))


def rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store messages that fail schema validation, including raw bytes, and list them with the rejection reason."""
    archive_paths = table_path(data_dir, "user_topic"), table_path(
        data_dir, "sale_topic"
    )
    rejected_messages = store_rejects(
        spark, *archive_paths, new_work_folder(spark, "rejects")
    )
    return rejected_messages.select("source", *POSITION_COLUMNS, "reason", "bad_fields")


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the observed fields, their JSON types and when each was first seen."""
    return reports.field_census(_load_json_topics(spark, data_dir))


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and partition skew in the archived topics."""
    return reports.audit_offsets(
        {name: table(spark, data_dir, name) for name in _ARCHIVES}
    )


def lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events that each candidate watermark delay could drop, to help choose one."""
    return reports.lateness(_load_json_topics(spark, data_dir))


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency from event time to arrival, per topic and day."""
    return reports.compute_delay_quantiles(_load_json_topics(spark, data_dir))


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly load for the recording's last day from the preceding days, alongside the actual load."""
    archives = {
        name: table(spark, data_dir, name) for name in ("user_topic", "sale_topic")
    }
    return models.forecast_load(archives, RECORDING_END - DAY)


def _tail_topics(run: Backfill, subscription: Subscription) -> DataFrame:
    messages = run.messages("text_topics", subscription)
    run.play(lambda: jobs.tail_topic(messages, run.checkpoint, run.output))
    return run.appended()


def _load_json_topics(
    spark: SparkSession, data_dir: str
) -> dict[str, reports.JsonTopic]:
    return reports.build_json_topics(
        table(spark, data_dir, "user_topic"), table(spark, data_dir, "sale_topic")
    )
