"""Tests for streaming sources, the query runner, state management and monitoring."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rillway.functions.times import HOUR
from rillway.jobs.query_health import health_table, watch_progress
from rillway.jobs.topics import archive_topics, tail_topic
from rillway.jobs.user_folder import replay_user_files
from rillway.plans import progress
from rillway.plans import topics as topic_plans
from rillway.plans.recording_sql import REGISTRATIONS_CTE, with_ctes
from rillway.reports.progress import summarize_queries
from rillway.schemas import PROGRESS_EVENT
from rillway.session import session_settings
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sources.files import stream_table
from rillway.sources.topics import (
    Subscription,
    build_kafka_options,
    read_archive,
    stream_topics,
)
from rillway.storage import new_work_folder
from rillway.streaming import monitoring
from rillway.streaming.dedup import drop_exact_duplicates, keep_first_arrivals
from rillway.streaming.drills import FaultInjector
from rillway.streaming.runner import AVAILABLE_NOW, drain, for_each_batch
from rillway.streaming.state import DataFrameState, ExpiringRowState
from tests.support import (
    FakeTopic,
    jan_ts,
    to_multiset,
    delete_last_commit,
    create_df,
    run_sql,
    write_parquet,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


def test_kafka_source_reads_from_earliest_offsets_into_message_schema(
    spark, topic, monkeypatch, places
):
    topic.send(jan_ts("24 00:00"), b"100", key=b"aaa")
    connector_columns = (
        "offset",
        "partition",
        "topic",
        "timestamp",
        "timestampType",
        "key",
        "value",
    )
    kafka_df = topic.stream().toDF(*connector_columns)
    reader_config = {}
    monkeypatch.setattr(
        DataStreamReader,
        "format",
        lambda reader, name: reader_config.update(format=name) or reader,
    )
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda reader, **options: reader_config.update(options) or reader,
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: kafka_df)

    messages = stream_topics(
        spark, "kafka://one:9092,two:9092", Subscription(["a", "b"])
    )
    drain(tail_topic(messages, places.checkpoint, places.output))

    assert reader_config == {
        "format": "kafka",
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    assert AppendTable(spark, places.output).read().first() == (
        "events",
        0,
        0,
        jan_ts("24 00:00"),
        "aaa",
        "100",
    )


def test_kafka_options_support_topic_pattern_and_starting_timestamp():
    options = build_kafka_options(
        "host:9092", Subscription(pattern="test_.*", since=jan_ts("28 00:00"))
    )
    assert (options["subscribePattern"], options["startingTimestamp"]) == (
        "test_.*",
        "1706400000000",
    )
    assert "startingOffsets" not in options
    with pytest.raises(ValueError, match="needs topic names"):
        build_kafka_options("host:9092", Subscription())


def test_restart_resumes_from_checkpoint_and_ignores_starting_timestamp(
    spark, topic, places
):
    def run_tail(since):
        messages = stream_topics(
            spark, topic.path, Subscription(since=since), places.checkpoint
        )
        drain(tail_topic(messages, places.checkpoint, places.output))

    topic.send(jan_ts("24 00:00"), b"too early")
    topic.send(jan_ts("25 00:00"), b"first")
    run_tail(jan_ts("25 00:00"))
    topic.send(jan_ts("24 12:00"), b"dated earlier")
    run_tail(jan_ts("29 00:00"))
    values_df = AppendTable(spark, places.output).read().select("value_text")
    assert to_multiset(values_df) == to_multiset([("first",), ("dated earlier",)])


def test_archive_preserves_bytes_and_can_be_replayed(spark, topic, places):
    topic.send(jan_ts("24 23:59:59.999999"), b"\xff\x00", b"", None, key=b"\xfe")
    topic.send(jan_ts("25 00:00"), b"x")
    drain(archive_topics(topic.stream(), places.archive, places.checkpoint))
    assert to_multiset(read_archive(spark, places.archive)) == to_multiset(
        read_archive(spark, topic.path)
    )
    assert len(os.listdir(f"{places.archive}/topic=events")) == 2

    replayed_df = stream_topics(spark, places.archive, Subscription(["events"]))
    drain(tail_topic(replayed_df, places.second_checkpoint, places.output))
    assert AppendTable(spark, places.output).read().count() == 4


@pytest.mark.parametrize(
    ("newest_first", "files_per_batch", "batch_of_id"),
    [(True, 1, {1: 1, 2: 2, 3: 0}), (False, 2, {1: 0, 2: 0, 3: 1})],
)
def test_user_files_replay_by_modification_time(
    spark, tmp_path, places, newest_first, files_per_batch, batch_of_id
):
    for user_id, mtime in (1, 10**9), (2, 10**6), (3, 2 * 10**9):
        file = tmp_path / "users" / f"{user_id}.parquet"
        write_parquet(file, StructType.fromDDL("id int"), [{"id": user_id}])
        os.utime(file, (mtime, mtime))
    options = places.checkpoint, places.output, files_per_batch, newest_first
    drain(replay_user_files(spark, places.users, *options))
    replayed = AppendTable(spark, places.output).read(numbered=True).collect()
    assert {row.id: row.batch_no for row in replayed} == batch_of_id
    assert len({row.file_id for row in replayed}) == 3 and {
        row.file_row for row in replayed
    } == {0}


def test_stateful_batch_can_be_partially_consumed_or_skipped(spark, topic, places):
    counts_df = topic.stream().groupBy("msg_value").count()
    seen = []

    def record_first_count(df, batch):
        seen.append((batch.batch_id, df.first()["count"]))

    for _ in range(2):
        topic.send(jan_ts("24 00:00"), *[b"%d" % i for i in range(200)])
        drain(
            for_each_batch(
                counts_df, record_first_count, "peek", places.checkpoint, mode="update"
            )
        )
        delete_last_commit(places.checkpoint)
    assert seen == [(0, 1), (0, 1), (1, 2)]


@pytest.mark.parametrize("trigger", [AVAILABLE_NOW, "1 second"])
def test_tail_prints_batch_and_preserves_session_config(
    spark, topic, places, capsys, trigger
):
    topic.send(jan_ts("24 00:00"), b"100", key=b"aaa")
    original_conf = spark.conf.getAll
    drain(tail_topic(topic.stream(), places.checkpoint, trigger=trigger))
    stdout = capsys.readouterr().out
    assert "tail_topic, batch 0" in stdout and "aaa" in stdout
    assert spark.conf.getAll == original_conf


def test_keep_first_arrivals_emits_earliest_row_of_first_batch_per_key(
    spark, topic, places
):
    output = AppendTable(spark, places.output)
    first_arrivals_df = keep_first_arrivals(
        topic.stream().select("msg_value", "msg_ts"), ["msg_value"], ["msg_ts"]
    )
    for batch in {"24 05:00": b"a", "24 04:00": b"a"}, {
        "24 01:00": b"a",
        "24 06:00": b"b",
    }:
        for arrival_time, value in batch.items():
            topic.send(jan_ts(arrival_time), value)
        drain(
            for_each_batch(
                first_arrivals_df,
                output.append,
                "first",
                places.checkpoint,
                mode="update",
            )
        )
    assert to_multiset(output.read(numbered=True)) == to_multiset(
        [(0, b"a", jan_ts("24 04:00")), (1, b"b", jan_ts("24 06:00"))]
    )


@pytest.mark.parametrize(("within", "times_passed"), [(None, 1), (HOUR, 2)])
def test_duplicate_is_emitted_only_after_dedup_state_expires(
    spark, topic, places, within, times_passed
):
    output = AppendTable(spark, places.output)
    deduplicated_df = drop_exact_duplicates(
        topic.stream(), ["msg_value"], "msg_ts", within
    )
    query = for_each_batch(deduplicated_df, output.append, "unique", places.checkpoint)
    for arrival_time, value in (
        ("24 00:00", b"a"),
        ("24 00:30", b"a"),
        ("25 00:00", b"b"),
        ("25 00:01", b"a"),
    ):
        topic.send(jan_ts(arrival_time), value)
        query.processAllAvailable()
    query.stop()
    assert output.read().where(col("msg_value") == lit(b"a")).count() == times_passed


def test_fault_injector_restarts_only_after_injected_failures(spark, topic, places):
    topic.send(jan_ts("24 00:00"), b"a")
    injector = FaultInjector(before_write=[0], after_write=[0])
    written_batch_ids = []
    handler = injector.sabotage(
        lambda df, batch: written_batch_ids.append(batch.batch_id)
    )
    injector.outlast(
        lambda: for_each_batch(topic.stream(), handler, "drill", places.checkpoint)
    ).stop()
    assert (injector.crashes, written_batch_ids) == (
        [("before", 0), ("after", 0)],
        [0, 0],
    )

    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        injector.outlast(
            lambda: for_each_batch(
                topic.stream(), lambda *_: 1 / 0, "bug", places.other
            )
        )


def test_dataframe_state_retains_last_two_versions(spark, places):
    state = DataFrameState(spark, places.checkpoint, "rows")
    for batch_id in range(4):
        state.hand_on(spark.range(batch_id), Batch("query", batch_id))
    assert AppendTable(spark, f"{places.checkpoint}/tables/rows").numbers() == [2, 3]
    assert state.received(Batch("query", 3)).count() == 2


def test_expiring_state_retains_rows_until_expiry_with_folder_limit(spark, places):
    state = ExpiringRowState(spark, places.checkpoint, "rows", "time", max_folders=2)
    for batch_id in 0, 1, 2, 2, 3, 4, 5, 6:
        expiry_ts = jan_ts(f"24 0{batch_id + 2}:00") if batch_id < 3 else None
        df = create_df(spark, "time timestamp", [(expiry_ts,)])
        state.add(
            df, 1, expiry_ts, jan_ts(f"24 0{batch_id}:00"), Batch("query", batch_id)
        )
        if batch_id == 2:
            assert to_multiset(state.received(Batch("query", 3))) == to_multiset(
                (jan_ts(f"24 0{n}:00"),) for n in (2, 3, 4)
            )
    assert AppendTable(spark, f"{places.checkpoint}/tables/rows").numbers() == []


def test_tail_prints_all_messages_without_truncation(topic, places, capsys):
    values = [f"value {i}" for i in range(2100)] + ["long " * 1000]
    topic.send(jan_ts("24 00:00"), *map(str.encode, values))
    drain(tail_topic(topic.stream(), places.checkpoint))
    assert [
        line.split("|")[-2] for line in capsys.readouterr().out.splitlines()[2:]
    ] == values


def test_live_consumer_subscribes_by_topic_name_and_resumes(spark, topic, monkeypatch):
    stream_args = []
    original_track_positions = topic_plans.jobs.track_positions

    def send_message_and_track_positions(*args):
        topic.send(jan_ts("24 00:00"), b"a")
        return original_track_positions(*args)

    monkeypatch.setattr(
        topic_plans,
        "stream_topics",
        lambda _, *args: stream_args.extend(args) or topic.stream(),
    )
    monkeypatch.setattr(
        topic_plans.jobs, "track_positions", send_message_and_track_positions
    )
    with session_settings(spark, {topic_plans.BROKERS_SETTING: "broker:9092"}):
        position = topic_plans.consumer_positions(spark, "unused").first()
    assert (position.n_messages, position.next_offset) == (2, 3)
    assert (
        stream_args[0] == "kafka://broker:9092"
        and "sales_topic" in stream_args[1].topics
    )


def test_progress_events_behind_watermark_are_routed_to_late_table(
    spark, tmp_path, places
):
    for file_index, trigger_times in enumerate(
        [["28 00:00"], ["24 00:00", "27 00:00", "27 00:00:01"]]
    ):
        events = [
            {"query_id": ts, "run_id": "run", "batch_id": 0, "trigger_ts": jan_ts(ts)}
            for ts in trigger_times
        ]
        write_parquet(tmp_path / "log" / str(file_index), PROGRESS_EVENT, events)
        log_df = stream_table(spark, places.log, PROGRESS_EVENT)
        drain(watch_progress(log_df, places.health, places.late, places.checkpoint))
    assert to_multiset(
        health_table(spark, places.health).read()[["query_id"]]
    ) == to_multiset(zip(["28 00:00", "27 00:00:01"]))
    assert to_multiset(
        AppendTable(spark, places.late).read()[["query_id"]]
    ) == to_multiset(zip(["24 00:00", "27 00:00"]))


def test_exporter_flush_times_out_waiting_for_progress_events(spark, places):
    exporter = monitoring.ProgressExporter(spark, places.log)
    exporter.onQueryStarted(SimpleNamespace(runId="never ends"))
    with pytest.raises(TimeoutError):
        exporter.flush(timeout_seconds=0.01)


def test_work_folder_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_exported_progress_accounts_for_every_message(spark, odd_recording):
    expected_sql = f"""{with_ctes(REGISTRATIONS_CTE)}
        SELECT row_number() OVER by_day - 1, count(*), (sum(count(*) FILTER (is_new)) OVER by_day)::BIGINT
        FROM (
            SELECT msg_ts::DATE AS day,
                id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY msg_ts) = 1 AS is_new
            FROM registrations)
        GROUP BY day WINDOW by_day AS (ORDER BY day)"""
    batches = progress.exported_batches(spark, odd_recording).collect()
    assert to_multiset(row[:3] for row in batches) == to_multiset(
        run_sql(odd_recording, expected_sql).fetchall()
    )
    assert all(row.duration_ms >= 0 for row in batches)


def test_progress_log_is_tagged_and_readable_by_reports_and_health_job(
    spark, topic, places
):
    topic.send(jan_ts("24 00:00"), b"a", b"b")
    settings = {
        monitoring.LOG_PATH_SETTING: places.log,
        monitoring.LOG_TYPE_SETTING: "nightly",
    }
    with session_settings(spark, settings), monitoring.exporting_progress(spark):
        drain(tail_topic(topic.stream(), places.checkpoint, places.output))

    log_df = monitoring.read_progress_log(spark, places.log)
    assert log_df.select("log_type").distinct().collect() == [("nightly",)]
    assert summarize_queries(log_df).first().input_rows == 2
    events = monitoring.stream_progress_log(spark, places.log)
    drain(watch_progress(events, places.health, places.late, places.watcher))
    assert health_table(spark, places.health).read().first().input_rows == 2


def test_export_failure_is_logged_without_stopping_query(
    spark, topic, tmp_path, places, caplog
):
    (tmp_path / "log").write_text("a file where the log's folder should be")
    with session_settings(spark, {monitoring.LOG_PATH_SETTING: places.log}):
        with monitoring.exporting_progress(spark) as exporter:
            query = tail_topic(topic.stream(), places.checkpoint, places.output)
            for value in b"a", b"b":
                topic.send(jan_ts("24 00:00"), value)
                query.processAllAvailable()
            query.stop()
    assert exporter.failures >= 2 and "could not export batch 1" in caplog.text
    assert AppendTable(spark, places.output).read().count() == 2
