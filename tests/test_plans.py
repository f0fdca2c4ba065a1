"""Test each plan's result against its reference SQL, where available."""

from __future__ import annotations

import inspect
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rillway.functions.times import DAY, HOUR
from rillway.plans.catalog import get_all_plans
from rillway.plans.recording import RECORDING_END, ReplaySchedule
from rillway.plans.recording_sql import IS_FIRST_ARRIVAL, REGISTRATIONS_CTE, with_ctes
from rillway.streaming import runner
from rillway.streaming.state import MaxTimestampState
from tests.support import (
    assert_matches_sql,
    to_multiset,
    delete_last_commit,
    run_sql,
    get_reference_sql,
)

PLANS = get_all_plans()
PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]


@pytest.fixture
def crash_after_every_write(monkeypatch):
    """Simulate a crash before each restart, leaving the last batch written but not committed to the checkpoint."""
    original_start_query = runner.start_query

    def start_after_crash(spark, writer, name, checkpoint, *options):
        delete_last_commit(checkpoint.removeprefix("file:"))
        return original_start_query(spark, writer, name, checkpoint, *options)

    monkeypatch.setattr(runner, "start_query", start_after_crash)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_recorded_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(PLANS[name](spark, data_dir), data_dir, get_reference_sql(name))


@pytest.mark.usefixtures("as_if_large", "crash_after_every_write")
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_crash_after_every_batch(
    spark, odd_recording, name
):
    schedule_param = inspect.signature(PLANS[name]).parameters.get("pace")
    options = (
        {"pace": ReplaySchedule(schedule_param.default.period or DAY, restart=True)}
        if schedule_param
        else {}
    )
    assert_matches_sql(
        PLANS[name](spark, odd_recording, **options),
        odd_recording,
        get_reference_sql(name),
    )


@pytest.mark.parametrize(
    "name",
    [
        "registrations.once_a_day_registrations",
        "registrations.recent_counts",
        "sales.parked_sale_outcomes",
        "sales.early_sales",
        "sales.visits",
    ],
)
def test_matches_sql_on_edge_cases_with_default_code_path(spark, odd_recording, name):
    assert_matches_sql(
        PLANS[name](spark, odd_recording), odd_recording, get_reference_sql(name)
    )


@pytest.fixture(scope="module")
def scattered_recording(odd_recording, tmp_path_factory):
    """Copy the edge-case recording, splitting each topic round-robin into three files that each span the full time range."""
    data_dir = tmp_path_factory.mktemp("scattered")
    shutil.copy(f"{odd_recording}/user_files.parquet", data_dir)
    for name in "user_topic", "sale_topic", "text_topics":
        messages = pq.read_table(f"{odd_recording}/{name}.parquet").sort_by(
            [("msg_offset", "descending")]
        )
        (data_dir / f"{name}.parquet").mkdir()
        for file_index in range(3):
            pq.write_table(
                messages[file_index::3],
                data_dir / f"{name}.parquet" / f"{file_index}.parquet",
            )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "sales.visits",
        "sales.country_revenue",
        "sales.ingested_sales",
        "sales.parked_sale_outcomes",
        "topics.latest_values",
        "users.upserted_users",
        "registrations.first_registrations",
        "registrations.country_table",
        "registrations.recent_counts",
        "registrations.sliding_counts",
    ],
)
def test_batch_size_limit_does_not_change_results(
    spark, odd_recording, scattered_recording, name
):
    default_schedule = inspect.signature(PLANS[name]).parameters["pace"].default
    result_df = PLANS[name](
        spark,
        scattered_recording,
        pace=replace(default_schedule, bytes_per_partition=1),
    )
    assert_matches_sql(result_df, odd_recording, get_reference_sql(name))


def test_wall_clock_counts_match_sql_as_of_last_trigger(
    spark, odd_recording, monkeypatch
):
    trigger_times = []
    original_advance = MaxTimestampState.advance
    monkeypatch.setattr(
        MaxTimestampState,
        "advance",
        lambda *args: trigger_times.append(args[1]) or original_advance(*args),
    )
    result_df = PLANS["registrations.wall_clock_counts"](spark, odd_recording)
    assert RECORDING_END < trigger_times[0] < trigger_times[1] < RECORDING_END + HOUR

    def get_expected_counts(as_of):
        statement = f"""{with_ctes(REGISTRATIONS_CTE)}
            SELECT country, count(*) FROM (
                SELECT country FROM registrations
                WHERE id IS NOT NULL AND registration_ts >= TIMESTAMP '{as_of - DAY:%F %T.%f}' QUALIFY {IS_FIRST_ARRIVAL})
            GROUP BY country"""
        return to_multiset(run_sql(odd_recording, statement).fetchall())

    # The query may have been stopped partway through an additional trigger.
    assert to_multiset(result_df) and to_multiset(result_df) in map(
        get_expected_counts, trigger_times[1:]
    )
