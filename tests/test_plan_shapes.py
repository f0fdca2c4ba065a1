"""Tests for the Spark physical plan properties that determine performance on large inputs."""

from __future__ import annotations

import re

import pytest

from rillway.plans.catalog import get_all_plans
from rillway.session import session_settings
from rillway.sinks.keyed_table import KeyedTable


@pytest.fixture
def explain(capsys):
    def capture_physical_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_physical_plan


@pytest.fixture
def plan_of(spark, odd_recording, explain):
    return lambda name: explain(get_all_plans()[name](spark, odd_recording))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "sales.sales_with_user_as_of",
        "sales.trailing_spend",
        "sales.cohort_sales",
        "topics.lateness",
        "topics.field_census",
        "progress.restarts",
        "users.column_profiles",
        "stored_counts.reconciliation",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan_of, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name", ["registrations.spikes", "sales.top_buyers", "sales.unknown_buyers"]
)
def test_payload_is_parsed_once_and_unused_columns_are_pruned(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1
    assert "msg_key" not in plan and "first_name" not in plan


def test_profile_scan_is_pruned_to_three_columns(plan_of):
    assert "struct<registration_dttm:timestamp,id:bigint,salary:double>" in plan_of(
        "users.explored_profile"
    )


def test_version_filters_are_pushed_down_to_scan(plan_of):
    assert "LessThanOrEqual(commit_version,288)" in plan_of("changes.net_changes")


def test_top_buyers_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("sales.top_buyers"))


def test_large_keyed_table_read_shuffles_only_recent_changes(spark, tmp_path, explain):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.create(spark.range(100_000).selectExpr("id", "id AS v"))
    table.put(spark.range(0, 3, 1, 1).selectExpr("id", "-id AS v"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        plan = explain(table.read())
    assert "BroadcastHashJoin LeftAnti" in plan and "SortMergeJoin" not in plan
