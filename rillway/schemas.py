"""Schemas of the records that the jobs read, and the ordering columns used for deduplication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_TIME = TimestampType()
_INT = IntegerType()
_LONG = LongType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


USER = build_schema(
    registration_dttm=_TIME,
    id=_LONG,
    first_name=_TEXT,
    last_name=_TEXT,
    email=_TEXT,
    gender=_TEXT,
    ip_address=_TEXT,
    cc=_TEXT,
    country=_TEXT,
    birthdate=_TEXT,
    salary=DoubleType(),
    title=_TEXT,
    comments=_TEXT,
)
USER_FIELDS = tuple(USER.names)

SALE = build_schema(sale_dt=_TEXT, price=_INT, user_id=_LONG)

# Source file metadata for each row. Rows that sort later by FILE_ORDER are newer.
FILE_METADATA = build_schema(file_id=_LONG, file_row=_LONG, file_mtime=_TIME)
FILE_ORDER = ("file_mtime", "file_id", "file_row")
USER_FILE_ROW = StructType([*FILE_METADATA, *USER])

# A full corrected user record. A higher update_id is newer; batch_no is the batch it arrived in.
USER_CORRECTION = StructType([*build_schema(update_id=_LONG, batch_no=_INT), *USER])

MESSAGE = build_schema(
    msg_offset=_LONG,
    msg_partition=_INT,
    topic=_TEXT,
    msg_ts=_TIME,
    msg_ts_type=_INT,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
# POSITION_COLUMNS identifies a message within its topic; ARRIVAL_ORDER sorts a topic's messages by arrival.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_ts", *POSITION_COLUMNS)

# The metadata columns that a change feed adds to its table's columns, and the values of change_type.
CHANGE_COLUMNS = ("commit_version", "commit_ts", "change_type")
INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
USER_CHANGE = StructType(
    [
        *build_schema(commit_version=_LONG, commit_ts=_TIME, change_type=_TEXT),
        *select_fields(USER, ["id", "email", "country", "salary", "title"]),
    ]
)

# The measure column shared by all tables of registration counts per country.
COUNT_COLUMN = "count_by_country"
DAILY_COUNTS = build_schema(window_start=_TIME, country=_TEXT, count_by_country=_LONG)
WINDOW_COUNTS = build_schema(
    window_start=_TIME, window_end=_TIME, country=_TEXT, count_by_country=_LONG
)

# Streaming query progress for one trigger. Offsets are JSON; for a topic, {"TOPIC": {"PARTITION": OFFSET}}.
_STATE_OPERATOR = build_schema(
    operator_name=_TEXT,
    num_rows_total=_LONG,
    num_rows_updated=_LONG,
    memory_used_bytes=_LONG,
    num_rows_dropped_by_watermark=_LONG,
)
_SOURCE = build_schema(
    description=_TEXT,
    start_offset=_TEXT,
    end_offset=_TEXT,
    latest_offset=_TEXT,
    num_input_rows=_LONG,
)
PROGRESS_EVENT = build_schema(
    query_id=_TEXT,
    run_id=_TEXT,
    query_name=_TEXT,
    batch_id=_LONG,
    trigger_ts=_TIME,
    num_input_rows=_LONG,
    watermark_ts=_TIME,
    duration_ms=build_schema(
        trigger_execution=_LONG, add_batch=_LONG, query_planning=_LONG, wal_commit=_LONG
    ),
    state_operators=ArrayType(_STATE_OPERATOR),
    sources=ArrayType(_SOURCE),
    sink_name=_TEXT,
)
