"""Strict parsing of text that should contain exactly one JSON object.

Spark's JSON functions stop after the first value and ignore trailing content. To detect it, these parsers
insert a marker field before the final brace. The marker appears at the top level of the result only if
that brace closes the first object.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    map_contains_key,
    substring,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# Randomized per process so that a payload cannot spoof the marker.
END_MARKER = f"_{secrets.token_hex(8)}"

_CORRUPT_RECORD_COLUMN = "_rillway_complaint"
_WHITESPACE = " \t\r\n"
_EMPTY_OBJECT_PATTERN = rf"\A[{_WHITESPACE}]*\{{[{_WHITESPACE}]*\}}[{_WHITESPACE}]*\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_fields(text: Column, schema: StructType) -> Column:
    """Parse the top-level fields of ``schema`` into a struct.

    A missing or mistyped field becomes null without affecting the others. The values are reliable only where
    :func:`is_single_json_object` is true, because malformed JSON may be partially parsed.
    """
    validation_fields = [
        StructField(END_MARKER, IntegerType()),
        StructField(_CORRUPT_RECORD_COLUMN, StringType()),
    ]
    return from_json(
        _append_end_marker(text, "0"),
        StructType([*schema.fields, *validation_fields]),
        _STRICT_JSON_OPTIONS,
    )


def is_single_json_object(text: Column, parsed: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, given its result from :func:`parse_fields`.

    Only the few records flagged by the first parse are reparsed, to distinguish type mismatches from syntax errors.
    """
    parsed_cleanly = (
        parsed[END_MARKER].isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()
    )
    is_well_formed = coalesce(
        text.rlike(_EMPTY_OBJECT_PATTERN) | parse_json_object(text).isNotNull(),
        lit(False),
    )
    return coalesce(when(parsed_cleanly, True), is_well_formed)


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` as a variant, or return null unless it is exactly one non-empty JSON object.

    The variant has one extra field, :data:`END_MARKER`.
    """
    parsed = try_parse_json(_append_end_marker(text, "0"))
    return when(get_json_field(parsed, END_MARKER).isNotNull(), parsed)


def parse_json_map(text: Column, value_type: DataType) -> Column:
    """Parse ``text`` as a map if it is one non-empty JSON object whose values are all null or of ``value_type``.

    Any other input returns null. The map has one extra key, :data:`END_MARKER`, with a null value.
    """
    parsed = from_json(
        _append_end_marker(text, "null"),
        MapType(StringType(), value_type),
        _STRICT_JSON_OPTIONS,
    )
    return when(map_contains_key(parsed, END_MARKER), parsed)


def get_json_field(document: Column, name: str) -> Column:
    """Return a top-level field of a variant, as a variant."""
    return try_variant_get(document, f'$["{name}"]', "variant")


def json_type(variant_type: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type: string, number, boolean, null, object or array."""
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _append_end_marker(text: Column, marker_value: str) -> Column:
    def strip_closing_brace(json_text: Column) -> Column:
        # Slicing by byte takes constant time, whereas slicing by character would scan the whole string.
        json_bytes = json_text.cast("binary")
        return when(
            json_text.endswith("}"),
            substring(json_bytes, 1, length(json_bytes) - 1).cast("string"),
        )

    body = coalesce(
        strip_closing_brace(text), strip_closing_brace(btrim(text, lit(_WHITESPACE)))
    )
    return concat(body, lit(f',"{END_MARKER}":{marker_value}}}'))
