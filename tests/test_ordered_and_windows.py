"""Test order-dependent operators against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from rillway.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    is_recent,
    period_start,
    utc_date,
)
from rillway.operators import ordered
from rillway.operators.dedup import first_by, throttle_by_key, last_by
from rillway.operators.rows import top_per_group
from rillway.operators.windows import (
    merge_sessions,
    build_partial_sessions,
    count_by_window,
    with_trailing_sums,
)
from tests.support import jan_ts, to_multiset, create_df

EPOCH = datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def events():
    """Return (key, time, row ID, value) rows, about half on one hot key, with tied timestamps spanning the epoch."""
    rng = Random(0)
    keys = ["hot", "hot", "hot", None, "", "é"]
    values = [None, -2, 1, 5]
    return [
        (
            rng.choice(keys),
            EPOCH + rng.randint(-40, 40) * HOUR,
            row_id,
            rng.choice(values),
        )
        for row_id in range(150)
    ]


@pytest.fixture
def rows(spark, events):
    return create_df(spark, "k string, t timestamp, n int, v int", events)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_span_chunk_boundaries(rows, events, keys):
    def get_preceding_values(key, time, row_id):
        return [
            v
            for k, t, n, v in events
            if (k == key or not keys) and (t, n) < (time, row_id) and v
        ]

    running_df = ordered.with_preceding_aggregates(
        rows, keys, ["t", "n"], {"total": col("v")}, {"top": col("v")}
    )
    expected = [
        (
            n,
            sum(get_preceding_values(k, t, n)),
            max(get_preceding_values(k, t, n), default=None),
        )
        for k, t, n, _ in events
    ]
    assert to_multiset(running_df.select("n", "total", "top")) == to_multiset(expected)


def test_chunks_are_balanced_when_all_rows_share_key_and_timestamp(spark):
    skewed_df = spark.range(400_000).select(
        lit("k").alias("k"), timestamp_literal(EPOCH).alias("t"), "id"
    )
    chunk_sizes_df = (
        ordered.with_chunk_id(skewed_df, ["k", "t", "id"], 400_000)
        .groupBy(ordered.CHUNK)
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 2 * ordered.MIN_CHUNK_ROWS


def test_deduplication_takes_all_columns_from_selected_row(spark):
    df = create_df(
        spark,
        "v string, k int, n int",
        [("old", 1, 1), (None, 1, 2), ("only", None, 3)],
    )
    assert to_multiset(first_by(df, ["k"], ["n"])) == to_multiset(
        [("old", 1, 1), ("only", None, 3)]
    )
    assert to_multiset(last_by(df, ["k"], ["n"], F.count("*"))) == to_multiset(
        [(None, 1, 2, 2), ("only", None, 3, 1)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_dropped_rows_do_not_extend_throttle_period(rows, events):
    expected, blocked_until = [], {}
    for key, time, row_id, _ in sorted(events, key=lambda event: event[1:3]):
        if key is not None and time >= blocked_until.get(key, time):
            blocked_until[key] = time + DAY
            expected.append((row_id,))
    throttled_df = throttle_by_key(rows.dropna(subset="k"), "k", ["t", "n"], DAY)
    assert to_multiset(throttled_df.select("n")) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_trailing_sums_use_inclusive_bounds_for_hot_and_regular_keys(spark, events):
    window_size = 25 * HOUR
    rekeyed_events = [
        ("hot" if key == "hot" else str(n // 3), time, n, value)
        for key, time, n, value in events
    ]
    expected = [
        (
            row_id,
            sum(
                v or 0
                for k, t, _, v in rekeyed_events
                if k == key and time - window_size <= t <= time
            ),
        )
        for key, time, row_id, _ in rekeyed_events
    ]
    df = create_df(spark, "k string, t timestamp, n int, v int", rekeyed_events)
    sums_df = with_trailing_sums(df, "k", "t", window_size, {"total": col("v")})
    assert to_multiset(sums_df.select("n", "total")) == to_multiset(expected)


@pytest.mark.parametrize("slide_hours", [2, 6])
def test_window_counts(rows, events, slide_hours):
    size = 6 * HOUR
    starts = [EPOCH + hour * HOUR for hour in range(-48, 48, slide_hours)]
    counts = Counter(
        (s, s + size, key)
        for key, time, _, _ in events
        for s in starts
        if s <= time < s + size
    )
    expected = [(*window, count) for window, count in counts.items()]
    assert to_multiset(
        count_by_window(rows, "t", ["k"], "n_rows", size, slide_hours * HOUR)
    ) == to_multiset(expected)


def test_window_size_must_be_multiple_of_slide(rows):
    with pytest.raises(ValueError, match="no multiple"):
        count_by_window(rows, "t", [], "n_rows", DAY, 5 * HOUR)


def test_events_exactly_one_gap_apart_share_a_session(rows, events):
    gap, sessions, open_sessions = 2 * HOUR, [], {}
    for key, time, _, _ in sorted(events, key=lambda event: event[1]):
        if key not in open_sessions or time - open_sessions[key][2] > gap:
            open_sessions[key] = [key, time, time, 0]
            sessions.append(open_sessions[key])
        open_sessions[key][2:] = time, open_sessions[key][3] + 1
    partial_sessions_df = build_partial_sessions(
        rows, "k", "t", gap, F.count("*").alias("n_rows")
    )
    assert to_multiset(
        merge_sessions(partial_sessions_df, "k", "t", gap)
    ) == to_multiset(sessions)


def test_top_rows_per_group(rows, events):
    keys = {key for key, *_ in events}
    top_by_key = {
        key: sorted((n for k, _, n, _ in events if k == key), reverse=True)[:2]
        for key in keys
    }
    expected = [
        (key, rank, n)
        for key in keys
        for rank, n in enumerate(top_by_key[key], start=1)
    ]
    assert to_multiset(
        top_per_group(rows, ["k"], [desc("n")], 2).select("k", "rank_no", "n")
    ) == to_multiset(expected)


def test_is_recent_includes_cutoff_and_future_timestamps(spark):
    cases = {
        jan_ts("24 12:00"): True,
        jan_ts("24 11:59:59"): False,
        jan_ts("30 00:00"): True,
        None: None,
    }
    result_df = create_df(spark, "t timestamp", zip(cases)).select(
        "t", is_recent("t", DAY, timestamp_literal(jan_ts("25 12:00")))
    )
    assert dict(result_df.collect()) == cases


def test_pre_epoch_timestamps_are_floored_not_truncated(spark):
    time = timestamp_literal(EPOCH - timedelta(microseconds=1))
    floored = spark.range(1).select(period_start(time, HOUR), utc_date(time)).first()
    assert floored == (EPOCH - HOUR, (EPOCH - DAY).date())
