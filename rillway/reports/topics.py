"""Data quality reports for archived topics: invalid payloads, schema drift, offset gaps and latency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    bit_count,
    bit_or,
    btrim,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    percentile_approx,
    shiftright,
    size,
    split,
    struct,
    transform,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from rillway.events import TIMESTAMPED_SALE
from rillway.functions.times import HOUR, SECOND, utc_date
from rillway.operators.ordered import with_preceding_aggregates
from rillway.operators.payloads import (
    find_invalid_payloads,
    parse_payloads,
    explode_payload_fields,
)
from rillway.operators.rows import union_with_labels
from rillway.schemas import ARRIVAL_ORDER, USER, select_fields
from rillway.storage import materialize

CANDIDATE_DELAY_HOURS = (1, 6, 12, 24, 48, 96)

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class JsonTopic:
    """A topic's ``messages``, with the expected payload ``schema`` and the name of the event-time field."""

    messages: DataFrame
    schema: StructType
    time_field: str

    def events(self) -> DataFrame:
        """Return the arrival columns and ``event_second`` (Unix time) of messages that have an event time."""
        parsed_df = parse_payloads(
            self.messages, select_fields(self.schema, [self.time_field])
        )
        return parsed_df.select(
            *ARRIVAL_ORDER, unix_seconds(self.time_field).alias("event_second")
        ).dropna()


def build_json_topics(
    user_messages: DataFrame, sale_messages: DataFrame
) -> dict[str, JsonTopic]:
    """Return the registration and sales topics, keyed by the ``source`` label used in the reports."""
    return {
        "user_topic": JsonTopic(user_messages, USER, "registration_dttm"),
        "sale_topic": JsonTopic(sale_messages, TIMESTAMPED_SALE, "sale_dt"),
    }


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Count messages, null values, and key and value bytes per topic and UTC arrival date."""
    return archive_df.groupBy("topic", utc_date("msg_ts").alias("msg_date")).agg(
        count("*").alias("n_messages"),
        count_if(col("msg_value").isNull()).alias("n_null_values"),
        zeroifnull(F.sum(octet_length("msg_key"))).alias("key_bytes"),
        zeroifnull(F.sum(octet_length("msg_value"))).alias("value_bytes"),
    )


def rejects(topics: Mapping[str, JsonTopic]) -> DataFrame:
    """Return each source's invalid messages in full, with the reason. String fields are not validated."""

    def find_invalid_messages(topic: JsonTopic) -> DataFrame:
        validation_schema = StructType(
            [field for field in topic.schema if field.dataType != StringType()]
        )
        return find_invalid_payloads(topic.messages, validation_schema)

    return union_with_labels(
        {source: find_invalid_messages(topic) for source, topic in topics.items()}
    )


def field_census(topics: Mapping[str, JsonTopic]) -> DataFrame:
    """Profile each observed field and JSON type: count, first and last seen, and whether it is in the schema."""

    def profile_fields(topic: JsonTopic) -> DataFrame:
        grouped = explode_payload_fields(topic.messages, keep=["msg_ts"]).groupBy(
            "field_name", "json_type"
        )
        return grouped.agg(
            count("*").alias("n_messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
            col("field_name").isin(topic.schema.names).alias("declared"),
        )

    return union_with_labels(
        {source: profile_fields(topic) for source, topic in topics.items()}
    )


def audit_offsets(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Report the offset range, offset gaps and share of topic messages per source, topic and partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. Gaps within a word are runs of zero bits;
    the gap before a word is computed from the last offset of the previous word.
    """
    partition_cols = ["source", "topic", "msg_partition"]
    offset = col("msg_offset")
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), offset.bitwiseAND(63).cast("int")
    )
    bitmaps_df = materialize(
        union_with_labels(archives)
        .groupBy(*partition_cols, shiftright(offset, 6).alias("word"))
        .agg(
            bit_or(bitmask).alias("bits"),
            count("*").alias("held"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
        )
    )
    lagged_df = with_preceding_aggregates(
        bitmaps_df,
        partition_cols,
        ["word"],
        maxima={"offset_before": col("last_offset")},
    )
    zero_runs = split(btrim(F.bin("bits"), lit("0")), "1+")
    gap_before = col("first_offset") - col("offset_before") - 1
    gap_lengths = array_append(
        transform(zero_runs, lambda run: F.length(run).cast("bigint")), gap_before
    )
    offset_span = F.max("last_offset") - F.min("first_offset") + 1
    audit_df = (
        lagged_df.withColumn("gaps", F.filter(gap_lengths, lambda length: length > 0))
        .groupBy(*partition_cols)
        .agg(
            F.sum("held").alias("n_messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum(size("gaps")).alias("n_gaps"),
            (offset_span - F.sum(bit_count("bits"))).alias("n_missing"),
            zeroifnull(F.max(array_max("gaps"))).alias("longest_gap"),
        )
    )
    topic_size = F.sum("n_messages").over(Window.partitionBy("source", "topic"))
    return audit_df.withColumn("topic_share", col("n_messages") / topic_size)


def lateness(
    topics: Mapping[str, JsonTopic], delay_hours: Sequence[int] = CANDIDATE_DELAY_HOURS
) -> DataFrame:
    """Count the events that could be dropped in the worst case, per source and candidate watermark delay.

    An event is late if it lags the maximum event time of all earlier arrivals by at least the delay.
    """

    def count_late_events(topic: JsonTopic) -> DataFrame:
        events_df = materialize(topic.events())
        running_max_df = with_preceding_aggregates(
            events_df, [], ARRIVAL_ORDER, maxima={"newest_before": col("event_second")}
        )
        lag_seconds = col("newest_before") - col("event_second")
        counts_by_delay = [
            struct(
                lit(hours).alias("delay_hours"),
                count("*").alias("n_events"),
                count_if(lag_seconds >= hours * (HOUR // SECOND)).alias("n_late"),
            )
            for hours in delay_hours
        ]
        return running_max_df.agg(array(*counts_by_delay).alias("limits")).select(
            inline("limits")
        )

    return union_with_labels(
        {source: count_late_events(topic) for source, topic in topics.items()}
    )


def compute_delay_quantiles(topics: Mapping[str, JsonTopic]) -> DataFrame:
    """Compute the min, max and quantiles of event-to-arrival delay in seconds, per source and UTC arrival date."""
    delay = unix_seconds("msg_ts") - col("event_second")
    daily_stats_df = (
        union_with_labels({source: topic.events() for source, topic in topics.items()})
        .groupBy("source", utc_date("msg_ts").alias("msg_date"))
        .agg(
            count("*").alias("n_messages"),
            F.min(delay).alias("min_delay"),
            F.max(delay).alias("max_delay"),
            percentile_approx(
                delay, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return daily_stats_df.withColumns(quantile_cols).drop("quantiles")
