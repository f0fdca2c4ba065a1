"""Tumbling, sliding, trailing and session windows over event time."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from rillway.functions.times import to_micros, period_start, shift_timestamp
from rillway.operators.joins import enrich
from rillway.operators.rows import count_by, split, union_all
from rillway.operators.skew import HotKeys


def covering_windows(
    slot_start: Column | str, size: timedelta, slide: timedelta
) -> Column:
    """Return the start times of the sliding windows of ``size`` that cover a slot of length ``slide``."""
    if size % slide:
        raise ValueError(f"the window size {size} is no multiple of the slide {slide}")
    last_start = unix_micros(slot_start)
    starts = sequence(
        last_start - to_micros(size - slide), last_start, lit(to_micros(slide))
    )
    return transform(starts, lambda start: timestamp_micros(start))


def count_by_window(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    output_col: str,
    size: timedelta,
    slide: timedelta | None = None,
) -> DataFrame:
    """Count rows per key and window, from ``window_start`` (inclusive) to ``window_end`` (exclusive).

    Windows are aligned to the epoch and overlap if ``slide`` is shorter than ``size``. Rows are
    pre-aggregated per slide interval, so only the partial counts are exploded across windows.
    """
    slide = slide or size
    counts_df = count_by(
        df, [period_start(time_col, slide).alias("window_start"), *keys], output_col
    )
    if slide != size:
        exploded_df = counts_df.withColumn(
            "window_start", explode(covering_windows("window_start", size, slide))
        )
        counts_df = exploded_df.groupBy("window_start", *keys).agg(
            F.sum(output_col).alias(output_col)
        )
    return counts_df.select(
        "window_start",
        shift_timestamp("window_start", size).alias("window_end"),
        *keys,
        output_col,
    )


def with_trailing_sums(
    df: DataFrame,
    key: str,
    time_col: str,
    lookback: timedelta,
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add per-key integer sums over the ``lookback`` ending at each row's timestamp, both bounds inclusive.

    Keys and timestamps must not be null, and ``df`` should be cheap to read more than once. Non-skewed keys
    take one shuffle. Hot keys are pre-aggregated per timestamp and partitioned into time blocks of length
    ``lookback``, each of which also receives the preceding block, so a window partition holds at most two
    blocks of timestamps.
    """
    salter = HotKeys.of(df, [key])
    skewed_df, non_skewed_df = split(
        df.withColumns(sum_exprs), salter.piece_count([key]) > 1
    )
    block_start = period_start(time_col, lookback)
    blocks_df = (
        skewed_df.groupBy(key, time_col)
        .agg(*[F.sum(name).alias(name) for name in sum_exprs])
        .withColumn(
            "_block",
            explode(array(block_start, shift_timestamp(block_start, lookback))),
        )
    )
    timestamp_sums_df = _compute_trailing_sums(
        blocks_df, [key, "_block"], time_col, lookback, sum_exprs
    ).where(col("_block") == block_start)
    skewed_sums_df = (
        enrich(
            skewed_df.drop(*sum_exprs),
            timestamp_sums_df.drop("_block"),
            [key, time_col],
        )
        if salter.pieces
        else None
    )
    return union_all(
        _compute_trailing_sums(non_skewed_df, [key], time_col, lookback, sum_exprs),
        skewed_sums_df,
    )


def _compute_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    columns: Iterable[str],
) -> DataFrame:
    """Compute trailing sums as the difference of two running totals.

    This takes linear time, whereas a sliding frame would be re-aggregated for every row.
    """
    window_spec = Window.partitionBy(*keys).orderBy("_micros")
    cumulative_frame = window_spec.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_frame = window_spec.rangeBetween(
        Window.unboundedPreceding, -to_micros(lookback) - 1
    )
    totals = {
        name: zeroifnull(F.sum(name).over(cumulative_frame))
        - zeroifnull(F.sum(name).over(expired_frame))
        for name in columns
    }
    return (
        df.withColumn("_micros", unix_micros(time_col))
        .withColumns(totals)
        .drop("_micros")
    )


def build_partial_sessions(
    df: DataFrame, key: str, time_col: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate events into one partial session per key and time slot of length ``gap``.

    Each runs from ``first_<time_col>`` to ``last_<time_col>``. Events in a slot are never more than ``gap``
    apart, so they always belong to the same session.
    """
    bounds = F.min(time_col).alias(f"first_{time_col}"), F.max(time_col).alias(
        f"last_{time_col}"
    )
    return (
        df.groupBy(key, period_start(time_col, gap).alias("_slot"))
        .agg(*bounds, *aggregates)
        .drop("_slot")
    )


def merge_sessions(
    sessions_df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Merge a key's partial or full sessions that overlap or are at most ``gap`` apart, summing measures.

    The window function processes about one row per key and ``gap`` interval, regardless of event count.
    """
    start_col = f"first_{time_col}"
    end_col = f"last_{time_col}"
    measure_cols = [
        name for name in sessions_df.columns if name not in (key, start_col, end_col)
    ]
    window_spec = Window.partitionBy(key).orderBy(start_col, end_col)
    prev_expiry = shift_timestamp(
        F.max(end_col).over(window_spec.rowsBetween(Window.unboundedPreceding, -1)), gap
    )
    return (
        sessions_df.withColumn(
            "_opens_at",
            when(prev_expiry.isNull() | (col(start_col) > prev_expiry), col(start_col)),
        )
        .withColumn("_session", F.max("_opens_at").over(window_spec))
        .groupBy(key, col("_session").alias(start_col))
        .agg(
            F.max(end_col).alias(end_col),
            *[F.sum(name).alias(name) for name in measure_cols],
        )
    )
