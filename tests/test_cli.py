from __future__ import annotations

import inspect
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from rillway import cli
from rillway.plans import registrations_sql, sales_sql
from rillway.sinks.append_table import AppendTable
from tests.support import FakeTopic, assert_matches_sql, jan_ts


def run(command: str) -> None:
    cli.main(command.split())


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help_text(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{job.__name__.replace('_', '-')} --help")
    assert exc_info.value.code == 0
    assert inspect.getdoc(job).split()[0] in capsys.readouterr().out


def test_option_types_and_defaults_match_job_signature():
    command = "maintain-country-table --source s --table t --checkpoint c --period 90m"
    options = cli.build_parser().parse_args(command.split())
    assert (options.period, options.trigger, options.show_rows) == (
        timedelta(minutes=90),
        "10 seconds",
        0,
    )


def test_writes_table_and_consumes_its_change_feed(
    spark, odd_recording, places, capsys
):
    source_args = f"--source {odd_recording}/user_topic.parquet --topic users"
    trigger_args = "--trigger available-now"
    run(
        f"maintain-country-table {source_args} --table {places.table} --checkpoint {places.writer} {trigger_args}"
    )
    run(f"dump-table --table {places.table} --keys country --output {places.dump}")
    countries_df = spark.read.parquet(places.dump)
    assert_matches_sql(countries_df, odd_recording, registrations_sql.COUNTRY_TABLE)

    run(
        f"follow-changes --feed {places.table} --checkpoint {places.follower} {trigger_args}"
    )
    assert capsys.readouterr().out.count("insert") == countries_df.count()


def test_runs_job_with_two_source_topics(spark, odd_recording, places):
    run(
        f"match-early-sales --sale-source {odd_recording}/sale_topic.parquet"
        f" --user-source {odd_recording}/user_topic.parquet"
        f" --output {places.output} --checkpoint {places.checkpoint} --trigger available-now"
    )
    assert_matches_sql(
        AppendTable(spark, places.output).read(), odd_recording, sales_sql.EARLY_SALES
    )


def test_explore_users_prints_profile_and_fails_if_export_exists(
    spark, odd_recording, places, capsys
):
    command = f"explore-users --folder {odd_recording}/user_files.parquet --export {places.export} --files 1"
    run(command)
    assert "max_salary" in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="already exists"):
        run(command)


def test_plan_command_writes_parquet_output(spark, odd_recording, places):
    run(f"plan sales.top_buyers --data {odd_recording} --output {places.output}")
    assert_matches_sql(
        spark.read.parquet(places.output), odd_recording, sales_sql.TOP_BUYERS
    )


def test_decodes_payloads_with_multiple_charsets(spark, tmp_path, places, capsys):
    topic = FakeTopic(spark, tmp_path / "topic")
    template = '{"id":%d,"registration_dttm":"2024-01-24 00:00:00","country":"Perú"}'
    topic.send(
        jan_ts("24 00:00"), (template % 1).encode(), (template % 2).encode("latin-1")
    )
    options = (
        f"--checkpoint {places.checkpoint} --clock 2024-01-24 --trigger available-now"
    )
    run(f"count-recent --source {topic.path} --charset utf-8 iso-8859-1 {options}")
    assert "|Perú|2|" in capsys.readouterr().out
