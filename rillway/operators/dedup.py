"""Deduplicate and throttle rows by key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rillway.functions.times import shift_timestamp
from rillway.operators.joins import enrich
from rillway.operators.rows import union_all
from rillway.storage import materialize


def first_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with ``extra_aggs`` computed over all of the key's rows.

    Uses an aggregation rather than a window, so each task shuffles only one row for a hot key.
    """
    return _select_row_per_key("min_by", df, keys, order_by, extra_aggs)


def last_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Like :func:`first_by`, but return the last row per key."""
    return _select_row_per_key("max_by", df, keys, order_by, extra_aggs)


def _select_row_per_key(
    agg_name: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    def struct_sql(names: Sequence[str]) -> str:
        return f"struct({', '.join(f'`{name}`' for name in names)})"

    value_columns = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*keys).agg(
        expr(
            f"{agg_name}({struct_sql(value_columns)}, {struct_sql(order_by)}) AS _row"
        ),
        *extra_aggs,
    )
    names = [*df.columns, *deduped.columns[len(keys) + 1 :]]
    return deduped.selectExpr(
        *[f"_row.`{name}`" if name in value_columns else f"`{name}`" for name in names]
    )


def throttle_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    period: timedelta,
    blocked_keys: DataFrame | None = None,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Accept a row only if at least ``period`` has elapsed since the last accepted row for its key.

    The first column of ``order_by`` is the timestamp. The result adds ``blocked_until``, the earliest time
    the key can be accepted again. ``blocked_keys`` holds the key and that column for previously accepted rows.

    Acceptance depends on the previous accepted row, so this takes one iteration per period that the rows
    span. Each iteration materializes only the remaining candidate rows, under ``scratch_dir``.
    """
    time_column, columns = order_by[0], df.columns
    is_eligible = col(time_column) >= col("blocked_until")
    if blocked_keys is not None:
        df = (
            enrich(df, blocked_keys, [key])
            .where(col("blocked_until").isNull() | is_eligible)
            .select(*columns)
        )
    accepted = []
    while True:
        first_rows = first_by(
            df, [key], order_by, F.max(time_column).alias("_last_seen")
        )
        first_rows = materialize(
            first_rows.withColumn(
                "blocked_until", shift_timestamp(time_column, period)
            ),
            scratch_dir,
        )
        accepted.append(first_rows.drop("_last_seen"))
        pending_keys = first_rows.where(
            col("_last_seen") >= col("blocked_until")
        ).select(key, "blocked_until")
        if pending_keys.isEmpty():
            return union_all(*accepted)
        df = materialize(
            enrich(df, pending_keys, [key]).where(is_eligible).select(*columns),
            scratch_dir,
        )
