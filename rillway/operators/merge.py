"""Merge new rows into existing data. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rillway.operators.joins import join_null_safe
from rillway.operators.rows import count_by, union_all


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique appears in more than one row."""


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError`, reporting one offending key, if any key is duplicated."""
    duplicate = (
        count_by(df, keys, "_rows").where(col("_rows") > 1).select(*keys).first()
    )
    if duplicate is not None:
        raise DuplicateKeyError(f"more than one row for key {duplicate.asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing rows with matching keys and inserting the rest."""
    return union_all(
        join_null_safe(target, source.select(*keys), keys, "left_anti"), source
    )


def merge_max(
    existing: DataFrame | None, totals: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the maximum of ``column`` per key across both inputs. Safe to retry if totals never decrease."""
    return union_all(existing, totals).groupBy(*keys).agg(F.max(column).alias(column))
