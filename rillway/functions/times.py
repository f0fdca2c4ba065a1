"""Date and time expressions.

All calculations use epoch time, so day and hour boundaries are in UTC regardless of the
session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
HALF_DAY = timedelta(hours=12)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the epoch, treating naive datetimes as UTC."""
    return to_micros((dt if dt.tzinfo else dt.replace(tzinfo=UTC)) - EPOCH)


def from_epoch_micros(epoch_micros: int | None) -> datetime | None:
    return (
        None if epoch_micros is None else EPOCH + timedelta(microseconds=epoch_micros)
    )


def timestamp_literal(dt: datetime | None) -> Column:
    """Return a timestamp literal, or a null timestamp if ``dt`` is None."""
    return timestamp_micros(
        lit(None if dt is None else to_epoch_micros(dt)).cast("bigint")
    )


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is invalid.

    By default the text must be a full ISO 8601 date and time, separated by ``T`` or a space, with at most
    six fractional digits and an optional ``Z`` or offset (UTC if omitted). A Spark datetime ``pattern``
    overrides this format, in which case text without an offset is parsed in the session time zone.
    """
    if pattern is not None:
        return try_to_timestamp(text, lit(pattern))
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_zone = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp")
    )


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Add ``delta``, which may be negative, to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(delta))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Round ``timestamp`` down to a whole number of periods since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(period)))


def period_end(timestamp: Column | str, period: timedelta) -> Column:
    """Return the exclusive end of the period containing ``timestamp``."""
    return shift_timestamp(period_start(timestamp, period), period)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def is_recent(
    timestamp: Column | str, max_age: timedelta, as_of: Column | None = None
) -> Column:
    """Check whether ``timestamp`` is at most ``max_age`` before ``as_of``. Future timestamps count as recent.

    ``as_of`` defaults to the current timestamp, which is constant within a query or micro-batch.
    """
    now = current_timestamp() if as_of is None else as_of
    return unix_micros(timestamp) >= unix_micros(now) - to_micros(max_age)
