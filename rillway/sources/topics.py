"""Read topics from a Kafka broker or a Parquet archive. Both sources use the ``schemas.MESSAGE`` schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from rillway.functions.text import to_utf8
from rillway.functions.times import to_epoch_micros, timestamp_literal
from rillway.schemas import MESSAGE
from rillway.sources.files import read_table, stream_table
from rillway.storage import StoragePath, staged

BROKER_SCHEME = "kafka://"

_OUT_OF_ORDER = "rillway.batchesOutOfOrder"

# Maps MESSAGE column names to the column names of Spark's Kafka source.
_KAFKA_COLUMNS = {
    "msg_offset": "offset",
    "msg_partition": "partition",
    "topic": "topic",
    "msg_ts": "timestamp",
    "msg_ts_type": "timestampType",
    "msg_key": "key",
    "msg_value": "value",
}


@dataclass(frozen=True)
class Subscription:
    """Options for reading the listed ``topics``, the topics that match ``pattern``, or all topics.

    Reading starts at the earliest offsets or, if ``since`` is set, at each partition's lowest offset that
    arrived at or after that time. This applies only to the first run; a restart resumes from the checkpoint.

    Each micro-batch reads all available data unless limited by ``batch_size`` (messages for a broker, bytes
    for an archive). Limited batches do not preserve arrival order across partitions or files, so jobs with
    first-write-wins semantics per key reject them.

    If ``charsets`` is set, each value is decoded with the first valid charset and re-encoded as UTF-8.
    """

    topics: Sequence[str] = ()
    pattern: str | None = None
    since: datetime | None = None
    batch_size: int | None = None
    charsets: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.topics and self.pattern:
            raise ValueError("subscribe by names or by a pattern, not both")

    def includes(self, topic: Column) -> Column:
        if self.topics:
            return topic.isin(*self.topics)
        return (
            topic.rlike(rf"(?s)\A(?:{self.pattern})\z") if self.pattern else lit(True)
        )


ALL_TOPICS = Subscription()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages in an archive as a batch DataFrame."""
    # Partition directory names do not distinguish an empty string from null, and a topic is never null.
    return read_table(spark, path, MESSAGE).fillna({"topic": ""})


def stream_topics(
    spark: SparkSession,
    source: str,
    subscription: Subscription = ALL_TOPICS,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream messages from ``kafka://host:port[,host:port]`` or from an archive path.

    Reading from a broker requires Spark's Kafka connector on the classpath. Reading an archive from a
    timestamp requires the query's ``checkpoint``, where the starting offsets are stored.
    """
    if source.startswith(BROKER_SCHEME):
        options = build_kafka_options(source.removeprefix(BROKER_SCHEME), subscription)
        kafka_df = spark.readStream.format("kafka").options(**options).load()
        messages = kafka_df.select(
            *[
                col(kafka_name).alias(name)
                for name, kafka_name in _KAFKA_COLUMNS.items()
            ]
        )
    else:
        messages = _stream_archive(spark, source, subscription, checkpoint)
    if subscription.charsets:
        messages = messages.withColumn(
            "msg_value", to_utf8(col("msg_value"), subscription.charsets)
        )
    if subscription.batch_size is not None:
        messages = messages.withMetadata("msg_ts", {_OUT_OF_ORDER: True})
    return messages


def require_arrival_order(messages: DataFrame) -> None:
    """Raise ``ValueError`` if the stream may deliver messages out of order across micro-batches."""
    if messages.schema["msg_ts"].metadata.get(_OUT_OF_ORDER):
        raise ValueError(
            "this job needs its messages in order of arrival, which a batch size does not keep"
        )


def _stream_archive(
    spark: SparkSession, source: str, subscription: Subscription, checkpoint: str | None
) -> DataFrame:
    archive_df = stream_table(
        spark, source, MESSAGE, bytes_per_batch=subscription.batch_size
    )
    messages = archive_df.where(subscription.includes(col("topic")))
    if subscription.since is not None:
        if checkpoint is None:
            raise ValueError(
                "reading an archive from a point in time needs the query's checkpoint"
            )
        offsets_df = _resolve_starting_offsets(
            spark, source, subscription, StoragePath(spark, checkpoint)
        )
        # Fall back to a timestamp filter for partitions that had no starting offset on the first run.
        is_in_range = coalesce(
            col("msg_offset") >= col("starting_offset"),
            col("msg_ts") >= timestamp_literal(subscription.since),
        )
        messages = messages.join(offsets_df, ["topic", "msg_partition"], "left").where(
            is_in_range
        )
    return messages.select(*MESSAGE.names)


def build_kafka_options(
    bootstrap_servers: str, subscription: Subscription
) -> dict[str, str]:
    """Convert ``subscription`` to options for Spark's Kafka source."""
    options = {"kafka.bootstrap.servers": bootstrap_servers}
    if subscription.topics:
        options["subscribe"] = ",".join(subscription.topics)
    elif subscription.pattern:
        options["subscribePattern"] = subscription.pattern
    else:
        raise ValueError("reading from a broker needs topic names or a pattern")
    if subscription.since is None:
        options["startingOffsets"] = "earliest"
    else:
        options["startingTimestamp"] = str(to_epoch_micros(subscription.since) // 1000)
        options["startingOffsetsByTimestampStrategy"] = "latest"
    if subscription.batch_size is not None:
        options["maxOffsetsPerTrigger"] = str(subscription.batch_size)
    return options


def _resolve_starting_offsets(
    spark: SparkSession,
    archive_path: str,
    subscription: Subscription,
    checkpoint: StoragePath,
) -> DataFrame:
    offsets_path = checkpoint / "starting_offsets"
    if not offsets_path.exists():
        offsets_df = (
            read_archive(spark, archive_path)
            .where(
                subscription.includes(col("topic"))
                & (col("msg_ts") >= timestamp_literal(subscription.since))
            )
            .groupBy("topic", "msg_partition")
            .agg(F.min("msg_offset").alias("starting_offset"))
        )
        with staged(offsets_path) as staging_path:
            offsets_df.write.parquet(staging_path.uri)
    return read_table(spark, offsets_path.uri)
