"""Validate sketches and models against exact results and held-out rows, using recorded and edge-case data."""

from __future__ import annotations

import bisect
import math
from pathlib import Path
from random import Random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    hll_sketch_estimate,
    length,
    lit,
    sort_array,
    when,
)

from rillway.functions.times import DAY, timestamp_literal
from rillway.jobs.enrichment import summarize_known_ids
from rillway.operators.clustering import with_cluster
from rillway.operators.components import connected_components
from rillway.operators.frequent import find_frequent_values
from rillway.operators.regression import fit_linear_regression
from rillway.operators.sketches import distinct_sketch, filter_definitely_absent
from rillway.plans import registrations, sales, topics, users
from rillway.plans.recording import RECORDING_END, table
from rillway.plans.recording_sql import (
    ALL_MESSAGES_CTE,
    USER_FILES_CTE,
    REGISTRATIONS_CTE,
    SALES_CTE,
    CURRENT_USERS_CTE,
    with_ctes,
)
from rillway.reports.models import estimate_salaries, forecast_load
from tests.support import to_multiset, create_df, run_sql


@pytest.fixture(params=["recorded", "odd"])
def data_dir(request, data_root, odd_recording):
    return odd_recording if request.param == "odd" else str(data_root / "sf0.01")


def query_exact_results(data_dir, sql):
    with_clause = with_ctes(
        REGISTRATIONS_CTE,
        SALES_CTE,
        USER_FILES_CTE,
        CURRENT_USERS_CTE,
        ALL_MESSAGES_CTE,
    )
    return run_sql(data_dir, f"{with_clause} {sql}").fetchall()


def assert_distinct_counts_are_close(estimated_df, exact_rows):
    estimates = {tuple(key): estimate for *key, estimate in estimated_df.collect()}
    assert estimates == {
        tuple(key): pytest.approx(count, rel=0.05, abs=2) for *key, count in exact_rows
    }


def test_daily_id_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = query_exact_results(
        data_dir,
        """SELECT registration_ts::DATE::TIMESTAMP, country, count(*), count(DISTINCT id) FROM registrations
        WHERE id IS NOT NULL AND registration_ts IS NOT NULL GROUP BY ALL""",
    )
    assert_distinct_counts_are_close(
        registrations.estimated_daily_ids(spark, data_dir), exact_rows
    )


def test_trailing_buyer_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = query_exact_results(
        data_dir,
        """SELECT as_of, count(*), count(DISTINCT user_id) FROM sales JOIN (
            SELECT DISTINCT date_trunc('hour', sale_ts) + INTERVAL 1 HOUR AS as_of
            FROM sales WHERE user_id IS NOT NULL)
        ON sale_ts >= as_of - INTERVAL 24 HOURS AND sale_ts < as_of WHERE user_id IS NOT NULL GROUP BY ALL""",
    )
    assert_distinct_counts_are_close(sales.trailing_buyers(spark, data_dir), exact_rows)


def test_hll_sketch_is_compact_and_accurate(spark):
    sketch_df = spark.range(2_000_000).agg(distinct_sketch("id").alias("sketch"))
    size_bytes, estimate = sketch_df.select(
        length("sketch"), hll_sketch_estimate("sketch")
    ).first()
    assert size_bytes < 40_000 and estimate == pytest.approx(2_000_000, rel=0.02)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = query_exact_results(
        data_dir,
        """SELECT source, msg_ts::DATE, list_sort(list(date_diff('second', event_ts, msg_ts))) FROM (
            SELECT 'user_topic' AS source, msg_ts, registration_ts AS event_ts FROM registrations
            UNION ALL SELECT 'sale_topic', msg_ts, sale_ts FROM sales)
        WHERE event_ts IS NOT NULL GROUP BY ALL""",
    )
    rows = sorted(topics.delay_quantiles(spark, data_dir).collect())
    for row, (source, date, delays) in zip(rows, sorted(groups), strict=True):
        assert row[:5] == (source, date, len(delays), delays[0], delays[-1])
        for estimate, quantile in zip(row[5:], (0.5, 0.95, 0.99), strict=True):
            min_rank = bisect.bisect_left(delays, estimate) + 1
            max_rank = bisect.bisect_right(delays, estimate)
            tolerance = 0.001 * len(delays) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )


def test_heavy_buyers_are_within_error_bounds(spark, data_dir):
    counts = dict(
        query_exact_results(
            data_dir,
            "SELECT user_id, count(*) FROM sales WHERE user_id NOTNULL GROUP BY ALL",
        )
    )
    total = sum(counts.values())
    rows = sales.heavy_buyers(spark, data_dir).collect()
    assert {row.user_id for row in rows} >= {
        user_id for user_id, count in counts.items() if count >= total / 1000
    }
    for user_id, estimate, total_sales in rows:
        assert total_sales == total and counts[user_id] >= total / 2000
        assert abs(estimate - counts[user_id]) <= total / 2000


def test_finds_frequent_values_in_high_cardinality_data(spark):
    value = when(col("id") < 5_000, -1 - floor(col("id") / 1000)).otherwise(col("id"))
    rows = find_frequent_values(spark.range(1_000_000), value, 0.001, 0.0002).collect()
    assert sorted(row.value for row in rows) == [-5, -4, -3, -2, -1]
    assert all(1000 <= row.estimate <= 1200 for row in rows)


def test_screening_flags_only_unknown_users_and_returns_all_their_sales(
    spark, data_dir
):
    unmatched_rows = query_exact_results(
        data_dir,
        """SELECT msg_partition, msg_offset, user_id, price FROM sales ANTI JOIN files ON id = user_id
        WHERE user_id IS NOT NULL""",
    )
    flagged_rows = sales.screened_sales(spark, data_dir).collect()
    flagged_ids = {row.user_id for row in flagged_rows}
    unmatched_ids = {row[2] for row in unmatched_rows}
    assert to_multiset(flagged_rows) == to_multiset(
        row for row in unmatched_rows if row[2] in flagged_ids
    )
    assert len(unmatched_ids - flagged_ids) <= max(3, 0.02 * len(unmatched_ids))


def test_known_id_sketch_is_compact_with_low_false_positive_rate(spark, tmp_path):
    summarize_known_ids(spark.range(300_000), str(tmp_path / "ids"))
    absent_df = filter_definitely_absent(
        spark.range(600_000), "id", spark.read.parquet(str(tmp_path / "ids"))
    )
    min_id, count = absent_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 300_000 and count > 300_000 * 0.999
    assert (
        sum(file.stat().st_size for file in Path(tmp_path, "ids").iterdir())
        < 4 * 300_000
    )


def test_buyer_segments_converge_and_outperform_mean_split_baseline(spark, data_dir):
    rows = sales.buyer_segments(spark, data_dir).collect()
    sql = "SELECT user_id, ln(count(*)), ln(avg(price)) FROM sales WHERE user_id NOTNULL AND price > 0"
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        query_exact_results(data_dir, f"{sql} GROUP BY ALL")
    )
    points = np.array([row[1:3] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * sum(labels == label)
            for label in set(labels)
        )

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroids = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroids == segments).mean() >= 0.98
    assert compute_inertia(segments) <= compute_inertia(
        (points > points.mean(axis=0)) @ [1, 2]
    )


@pytest.mark.parametrize("n_points", [0, 1, 3, 5, 6])
def test_small_collinear_input_produces_no_empty_clusters(spark, n_points):
    points_df = create_df(
        spark, "x double, y double", [(0.1 * 3**n, 0.7) for n in range(n_points)] * 3
    )
    clustered_rows = set(with_cluster(points_df, ["x", "y"], 5, "cluster").collect())
    assert len(clustered_rows) == n_points
    assert {row.cluster for row in clustered_rows} == set(range(min(n_points, 5)))


def test_salary_model_outperforms_median_baseline_on_held_out_users(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    features = {
        user_id: rest
        for user_id, *rest in query_exact_results(
            data_dir, "SELECT id, title, country FROM users"
        )
    }
    rows = users.estimated_salaries(spark, data_dir).collect()
    train, test = (
        [row for row in rows if row.split_name == name] for name in ("train", "test")
    )
    global_median = median(row.salary for row in train)

    def group_median(user_id, feature_index):
        value = features[user_id][feature_index]
        group_salaries = [
            row.salary
            for row in train
            if value is not None and features[row.id][feature_index] == value
        ]
        return median(group_salaries or [global_median])

    baseline_mae = mean(
        abs(
            group_median(row.id, 0) * group_median(row.id, 1) / global_median
            - row.salary
        )
        for row in test
    )
    assert len(test) >= 100
    assert mean(abs(row.predicted_salary - row.salary) for row in test) <= baseline_mae


def test_every_user_has_split_and_finite_salary_prediction(spark, data_dir):
    rows = users.estimated_salaries(spark, data_dir).collect()
    expected_splits = query_exact_results(
        data_dir,
        """SELECT id, CASE WHEN (salary > 0 AND isfinite(salary)) IS NOT TRUE THEN 'fill'
            WHEN registration_dttm >= '2024-01-24' THEN 'test' ELSE 'train' END, salary FROM users""",
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected_splits)
    assert all(0 < row.predicted_salary < math.inf for row in rows)


def test_salary_predictions_are_null_without_training_rows(spark, odd_recording):
    zero_salary_df = table(spark, odd_recording, "user_files").withColumn(
        "salary", lit(0.0)
    )
    assert {
        row.predicted_salary
        for row in estimate_salaries(zero_salary_df, RECORDING_END).collect()
    } == {None}


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(spark, data_dir):
    hourly = query_exact_results(
        data_dir,
        "SELECT source, date_trunc('hour', msg_ts), count(*) FROM messages GROUP BY ALL",
    )
    counts = {(source, hour): count for source, hour, count in hourly}

    def predict_baseline(source, hour):
        return mean(counts.get((source, hour - days * DAY), 0) for days in range(1, 7))

    rows = topics.load_forecast(spark, data_dir).collect()
    assert len(rows) == 48 and all(
        row.n_messages == counts.get(row[:2], 0) for row in rows
    )
    for source in "user_topic", "sale_topic":
        source_rows = [row for row in rows if row.source == source]
        baseline = [predict_baseline(source, row.hour_start) for row in source_rows]
        baseline_mae = mean(
            abs(prediction - row.n_messages)
            for prediction, row in zip(baseline, source_rows)
        )
        assert (
            mean(abs(row.forecast - row.n_messages) for row in source_rows)
            <= 1.1 * baseline_mae
        )


def test_forecast_has_no_data_leakage_from_target_day(spark, odd_recording):
    day = RECORDING_END - DAY
    messages_df = table(spark, odd_recording, "sale_topic")
    input_dfs = messages_df, messages_df.where(col("msg_ts") < timestamp_literal(day))
    full, history_only = (
        to_multiset(forecast_load({"sales": df}, day).drop("n_messages"))
        for df in input_dfs
    )
    assert full == history_only


def test_regression_handles_zero_slope_constant_x_and_large_values(spark):
    points = [("level", x, y) for x, y in [(1, 7), (4, 9), (7, 7)]] + [
        ("upright", 3, y) for y in (1, 2)
    ]
    points += [("huge", x * 10**18, x * 10**18) for x in (1, 8, 9)]
    fits_df = fit_linear_regression(
        create_df(spark, "k string, x bigint, y bigint", points), ["k"], "x", "y"
    )
    slopes = dict(fits_df.select("k", "slope").collect())
    assert slopes == {"level": 0.0, "upright": None, "huge": pytest.approx(1.0)}


@pytest.mark.parametrize("spread_out", [False, True])
def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, request, spread_out
):
    if spread_out:
        request.getfixturevalue("as_if_large")
    chain = Random(0).sample(range(-60, 60), 120)
    star = list(range(100, 150))
    edges = [*zip(chain, chain[1:]), *[(149, node) for node in star], (2**40, 2**40)]
    edges_df = create_df(
        spark, "a bigint, b bigint", Random(1).sample(edges, len(edges))
    )
    labels_df = connected_components(
        edges_df, edges_in_memory=16 if spread_out else 1000
    )
    components_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert dict(components_df.collect()) == {
        -60: sorted(chain),
        100: star,
        2**40: [2**40],
    }


def test_raises_on_non_convergence_or_unsupported_error_bound(spark):
    points_df = spark.range(100).selectExpr("double(id * id) AS x")
    with pytest.raises(RuntimeError, match="did not settle"):
        with_cluster(points_df, ["x"], 4, "cluster", max_passes=1)
    with pytest.raises(ValueError, match="max_error"):
        find_frequent_values(points_df, col("x"), 1e-6, 1e-7)
