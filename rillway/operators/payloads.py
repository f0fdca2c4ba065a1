"""Deserialize binary message keys and values into columns. Supports batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    inline,
    is_valid_utf8,
    length,
    octet_length,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from rillway.functions import strict_json
from rillway.functions.text import (
    UTF_8,
    decode_with_detected_charset,
    decode_text,
    detect_charset,
)
from rillway.functions.times import parse_timestamp
from rillway.schemas import ARRIVAL_ORDER, POSITION_COLUMNS


def decode_key_value(
    messages: DataFrame, keep: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Return the ``keep`` columns plus ``key_text`` and ``value_text``, which are null for invalid UTF-8."""
    return messages.select(
        *keep,
        decode_text(col("msg_key")).alias("key_text"),
        decode_text(col("msg_value")).alias("value_text"),
    )


def decode_payloads(
    messages: DataFrame, keep: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Decode each value as UTF-8, falling back to ISO-8859-1, and report its charset and length."""
    value = col("msg_value")
    return messages.select(
        *keep,
        detect_charset(value).alias("charset"),
        decode_with_detected_charset(value).alias("payload"),
        octet_length(value).alias("n_bytes"),
    ).withColumn("n_chars", length("payload"))


def parse_payloads(
    messages: DataFrame,
    schema: StructType,
    keep: Sequence[str] = ARRIVAL_ORDER,
    charset: str = UTF_8,
) -> DataFrame:
    """Parse each message into a row with the ``keep`` columns, the ``schema`` fields and a ``readable`` flag.

    A payload is readable if it is valid ``charset`` text containing exactly one JSON object; otherwise all
    of its fields are null. Timestamp fields are parsed from ISO 8601 strings. Only the fields in ``schema``
    are converted, so include only those you need.
    """
    data = col("msg_value")
    parsed = col("_parsed")
    readable = col("readable")
    text = (
        data.cast("string") if charset.lower() == UTF_8 else decode_text(data, charset)
    )
    wire_schema = StructType(
        [
            StructField(f.name, StringType()) if _is_timestamp_field(f) else f
            for f in schema
        ]
    )

    def extract_field(field: StructField) -> Column:
        value = parsed[field.name]
        return when(
            readable, parse_timestamp(value) if _is_timestamp_field(field) else value
        ).alias(field.name)

    # The generator blocks predicate pushdown. With a plain projection, Spark would parse once per predicate.
    return (
        messages.withColumn("_parsed", strict_json.parse_fields(text, wire_schema))
        .withColumn(
            "readable",
            strict_json.is_single_json_object(text, parsed) & is_valid_utf8(text),
        )
        .select(*keep, inline(array(struct(*map(extract_field, schema), readable))))
    )


def find_invalid_payloads(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the messages whose payload violates ``schema``, with ``reason`` and ``bad_fields`` columns.

    ``reason`` is the first match among ``no_value``, ``bad_encoding``, ``bad_json`` and ``bad_field``.
    A field is invalid if its value has the wrong type; missing and null fields are allowed. ``bad_fields``
    is a comma-separated list of the invalid fields in alphabetical order.
    """
    value = col("msg_value")
    field_names = sorted(schema.names)
    has_null_field = reduce(or_, [col(name).isNull() for name in field_names])
    candidates = parse_payloads(messages, schema, keep=messages.columns).where(
        has_null_field
    )
    # Reparse only the candidates to inspect their raw values. The generator ensures this happens once per row.
    candidates = candidates.withColumn(
        "_sent", explode(array(strict_json.parse_json_object(decode_text(value))))
    )

    def name_if_invalid(name: str) -> Column:
        raw_type = schema_of_variant(strict_json.get_json_field(col("_sent"), name))
        return when(col(name).isNull() & (raw_type != "VOID"), name)

    reason = (
        when(value.isNull() | (octet_length(value) == 0), "no_value")
        .when(decode_text(value).isNull(), "bad_encoding")
        .when(~col("readable"), "bad_json")
        .otherwise("bad_field")
    )
    bad_fields = col("bad_fields")
    return (
        candidates.withColumn(
            "bad_fields", concat_ws(",", *map(name_if_invalid, field_names))
        )
        .where(~col("readable") | (bad_fields != ""))
        .select(*messages.columns, reason.alias("reason"), "bad_fields")
        .withColumn("bad_fields", when(bad_fields != "", bad_fields))
    )


def explode_payload_fields(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per top-level field of each readable payload, with ``field_name`` and ``json_type``."""
    document = strict_json.parse_json_object(decode_text(col("msg_value")))
    fields = messages.sparkSession.tvf.variant_explode(col("_document").outer())
    return (
        messages.select(*keep, document.alias("_document"))
        .lateralJoin(fields)
        .where(col("key") != strict_json.END_MARKER)
        .select(
            *keep,
            col("key").alias("field_name"),
            schema_of_variant("value").alias("json_type"),
        )
        .withColumn("json_type", strict_json.json_type(col("json_type")))
    )


def _is_timestamp_field(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)
