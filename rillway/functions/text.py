"""Decode bytes to text without raising on invalid byte sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    decode,
    is_valid_utf8,
    translate,
    try_validate_utf8,
    when,
)

UTF_8, LATIN_1 = "utf-8", "iso-8859-1"


def decode_text(data: Column, charset: str = UTF_8) -> Column:
    """Decode ``data`` using ``charset``, with no normalization. For UTF-8, invalid input returns null."""
    if charset.lower() == UTF_8:
        return try_validate_utf8(data.cast("string"))
    return decode(data, charset)


def detect_charset(data: Column) -> Column:
    """Return UTF-8 if the bytes are valid UTF-8, otherwise ISO-8859-1, which accepts any byte sequence."""
    return when(is_valid_utf8(data.cast("string")), UTF_8).when(
        data.isNotNull(), LATIN_1
    )


def decode_with_detected_charset(data: Column) -> Column:
    """Decode ``data`` using the charset that :func:`detect_charset` reports."""
    return coalesce(decode_text(data), decode_text(data, LATIN_1))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def to_utf8(data: Column, charsets: Sequence[str]) -> Column:
    """Transcode ``data`` to UTF-8 from the first of ``charsets`` that decodes it, or else return it unchanged."""
    if not {charset.lower() for charset in charsets} <= {UTF_8, LATIN_1}:
        raise ValueError(
            f"the known charsets are {UTF_8} and {LATIN_1}, not {list(charsets)}"
        )
    return coalesce(
        *[decode_text(data, charset).cast("binary") for charset in charsets], data
    )
