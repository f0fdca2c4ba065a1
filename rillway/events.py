"""Parse registration and sale messages (batch or streaming) into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import TimestampType

from rillway.functions.times import SECOND, parse_timestamp, period_start
from rillway.operators.payloads import parse_payloads
from rillway.schemas import (
    ARRIVAL_ORDER,
    SALE,
    USER,
    USER_FIELDS,
    select_fields,
    build_schema,
)

# Sale schema with sale_dt as a timestamp instead of a raw string.
TIMESTAMPED_SALE = build_schema(
    sale_dt=TimestampType(),
    price=SALE["price"].dataType,
    user_id=SALE["user_id"].dataType,
)


def registrations(
    messages: DataFrame,
    fields: Sequence[str] = USER_FIELDS,
    keep: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Parse each message into a row with the ``keep`` columns, the selected ``fields`` and ``readable``.

    In addition to the user fields, ``fields`` accepts ``registration_ts``: the registration time truncated to seconds.
    """
    payload_fields = dict.fromkeys(
        "registration_dttm" if name == "registration_ts" else name for name in fields
    )
    parsed_df = parse_payloads(messages, select_fields(USER, payload_fields), keep)
    if "registration_ts" in fields:
        parsed_df = parsed_df.withColumn(
            "registration_ts", period_start("registration_dttm", SECOND)
        )
    return parsed_df.select(*keep, *fields, "readable")


def parse_registrations_with_id(
    messages: DataFrame, fields: Sequence[str] = USER_FIELDS
) -> DataFrame:
    """Return the arrival-order columns and selected ``fields`` of messages with a non-null id."""
    return registrations(messages, fields).where(col("id").isNotNull()).drop("readable")


def parse_timestamped_registrations(messages: DataFrame) -> DataFrame:
    """Return the arrival-order columns, ``id``, ``registration_ts`` and ``country`` of each registration.

    Rows with a null id or timestamp are dropped.
    """
    registrations_df = parse_registrations_with_id(
        messages, ["id", "registration_ts", "country"]
    )
    return registrations_df.where(col("registration_ts").isNotNull())


def sales(
    messages: DataFrame,
    fields: Sequence[str] = ("user_id", "sale_ts", "price"),
    keep: Sequence[str] = ARRIVAL_ORDER,
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse messages into rows with the ``keep`` columns, the selected ``fields`` and ``readable``.

    Rows with a null in any ``required`` field are dropped. In addition to the sale fields, ``fields`` accepts
    ``sale_ts``: ``sale_dt`` parsed as a timestamp and truncated to seconds.
    """
    payload_fields = dict.fromkeys(
        "sale_dt" if name == "sale_ts" else name for name in fields
    )
    keep_raw_dt = "sale_dt" in fields
    parsed_df = parse_payloads(
        messages,
        select_fields(SALE if keep_raw_dt else TIMESTAMPED_SALE, payload_fields),
        keep,
    )
    if "sale_ts" in fields:
        timestamp = parse_timestamp(col("sale_dt")) if keep_raw_dt else col("sale_dt")
        parsed_df = parsed_df.withColumn("sale_ts", period_start(timestamp, SECOND))
    for name in required:
        parsed_df = parsed_df.where(col(name).isNotNull())
    return parsed_df.select(*keep, *fields, "readable")


def sales_aggregates() -> list[Column]:
    """Return the ``n_sales`` and ``revenue`` aggregates. Refunds reduce revenue, and null prices count as 0."""
    return [
        count("*").alias("n_sales"),
        F.sum(coalesce("price", lit(0))).alias("revenue"),
    ]
