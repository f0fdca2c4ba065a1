"""Reports on the archived registration topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    sha2,
    struct,
    unhex,
    unix_micros,
    zeroifnull,
)

from rillway import events
from rillway.functions.text import LATIN_1, detect_charset
from rillway.functions.times import DAY, HOUR, to_micros, period_start
from rillway.operators.dedup import first_by
from rillway.operators.payloads import parse_payloads
from rillway.operators.rows import count_by
from rillway.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, USER


def signups(messages_df: DataFrame) -> DataFrame:
    """Return ``id``, ``registration_ts`` and ``country`` from each id's first message with a registration time."""
    return first_by(
        events.parse_timestamped_registrations(messages_df), ["id"], ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def recover_latin1_registrations(messages_df: DataFrame) -> DataFrame:
    """Recover users from non-UTF-8 payloads that parse as ISO-8859-1. Also accepts quarantined messages."""
    latin1_df = messages_df.where(detect_charset(col("msg_value")) == LATIN_1)
    return (
        parse_payloads(latin1_df, USER, POSITION_COLUMNS, LATIN_1)
        .where("readable")
        .drop("readable")
    )


def find_redeliveries(messages_df: DataFrame) -> DataFrame:
    """Find ids delivered more than once, with their message count, time range and a conflict flag.

    Payloads are compared by SHA-256 digest to avoid shuffling them. Identical payloads are aggregated first,
    and a null country or registration time counts as a distinct value.
    """
    hashed_df = messages_df.withColumn("digest", unhex(sha2("msg_value", 256)))
    payloads_df = (
        events.registrations(
            hashed_df, ["id", "country", "registration_ts"], keep=["msg_ts", "digest"]
        )
        .where(col("id").isNotNull())
        .groupBy("id", "country", "registration_ts", "digest")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    return (
        payloads_df.groupBy("id")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.count("*").alias("n_payloads"),
            count_distinct(struct("country")).alias("n_countries"),
            count_distinct(struct("registration_ts")).alias("n_times"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(col("n_messages") > 1)
        .withColumn("conflicting", (col("n_countries") > 1) | (col("n_times") > 1))
    )


def spikes(messages_df: DataFrame, min_count: int = 5, factor: int = 4) -> DataFrame:
    """Find hours in which a country's signups reach ``min_count`` and exceed ``factor`` times its baseline.

    The baseline is the hourly mean of the previous 24 hours. The window runs over hourly counts, not user rows.
    """
    hour = period_start("registration_ts", HOUR).alias("hour_start")
    hourly_counts_df = count_by(
        signups(messages_df), ["country", hour], "n_registrations"
    )
    country_window = Window.partitionBy("country").orderBy(unix_micros("hour_start"))
    baseline_window = country_window.rangeBetween(-to_micros(DAY), -1)
    count = col("n_registrations")
    previous_24h_count = col("previous_24h")
    return hourly_counts_df.withColumn(
        "previous_24h", zeroifnull(F.sum(count).over(baseline_window))
    ).where(
        (count >= min_count) & (count * (DAY // HOUR) > previous_24h_count * factor)
    )
