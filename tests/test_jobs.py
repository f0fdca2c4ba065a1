"""Tests of job side effects, state and secondary outputs, using small hand-computed scenarios."""

from __future__ import annotations

import os
import time
from datetime import UTC, datetime, timedelta

import pytest

from rillway.jobs import (
    change_feeds,
    enrichment,
    ingest,
    registration_streams,
    sales_totals,
    trailing_counts,
)
from rillway.jobs import registration_counts as counts
from rillway.jobs.compaction import compact_archive
from rillway.jobs.sales_and_signups import (
    match_early_sales,
    parked_sales,
    retry_unknown_users,
    pending_sales_table,
)
from rillway.jobs.user_folder import load_user_files
from rillway.jobs.user_table import merge_corrections, upsert_registrations, user_table
from rillway.plans.recording import table, table_path
from rillway.plans.recording_sql import SALES_CTE, with_ctes
from rillway.plans.topics import compacted_archive
from rillway.schemas import COUNT_COLUMN, DAILY_COUNTS, MESSAGE, USER, WINDOW_COUNTS
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.keyed_table import KeyedTable
from rillway.sources.change_feeds import ChangeFeed
from rillway.sources.topics import Subscription, stream_topics
from rillway.streaming.runner import BACK_TO_BACK, drain
from rillway.streaming.state import DataFrameState, ExpiringRowState
from tests.support import (
    FakeTopic,
    jan_ts,
    to_multiset,
    delete_last_commit,
    create_df,
    registration,
    run_sql,
    sale,
    write_parquet,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def stored(spark):
    return lambda path, *columns: to_multiset(
        AppendTable(spark, path).read().select(*columns)
    )


@pytest.mark.parametrize(
    ("clock", "countries"),
    [("24 10:00", "ABCDE"), ("25 07:00", "ABC"), ("26 00:00", "")],
)
def test_count_recent_uses_inclusive_24_hour_cutoff(
    spark, topic, places, capsys, clock, countries
):
    users = [
        registration(n, jan_ts(f"24 0{9 - n}:00"), country)
        for n, country in enumerate("ABCDE")
    ]
    topic.send(jan_ts("24 10:00"), *users, *users, b"not json")
    drain(counts.count_recent(topic.stream(), places.checkpoint, jan_ts(clock)))
    assert to_multiset(
        counts.read_current_counts(spark, places.checkpoint)
    ) == to_multiset((country, 1) for country in countries)
    assert capsys.readouterr().out.count("|1|") == len(countries)


def test_country_totals_upsert_into_existing_table_without_deletes(
    spark, topic, places
):
    country_table = counts.country_table(spark, places.table)
    country_table.create(
        create_df(
            spark, "country string, count_by_country bigint", [("A", 50), ("B", 60)]
        )
    )
    topic.send(
        jan_ts("24 00:00"),
        registration(1, jan_ts("24 00:00"), "A"),
        registration(2, jan_ts("24 00:00"), None),
    )
    messages = topic.stream()
    drain(
        counts.maintain_country_table(
            messages, places.table, places.checkpoint, trigger=BACK_TO_BACK
        )
    )
    assert dict(country_table.read().collect()) == {"A": 1, "B": 60, None: 1}


def test_stored_daily_count_does_not_decrease_with_new_checkpoint(
    spark, tmp_path, places
):
    for name, ids in ("complete", [1, 2]), ("partial", [1]):
        topic = FakeTopic(spark, tmp_path / name)
        topic.send(
            jan_ts("24 00:00"),
            *[registration(user_id, jan_ts("24 00:00")) for user_id in ids],
        )
        drain(
            counts.count_daily(
                topic.stream(), places.table, f"{places.checkpoint}/{name}"
            )
        )
    daily_df = counts.daily_counts_table(spark, places.table).read(WINDOW_COUNTS)
    assert daily_df.collect() == [(jan_ts("24 00:00"), jan_ts("25 00:00"), "A", 2)]


def test_daily_counts_migrate_plain_parquet_and_skip_unchanged_partitions(
    spark, topic, tmp_path, places
):
    existing_rows = [
        {"window_start": jan_ts(f"{day} 00:00"), "country": "A", COUNT_COLUMN: 50 + day}
        for day in (23, 24)
    ]
    write_parquet(tmp_path / "table" / "old.parquet", DAILY_COUNTS, existing_rows)
    query = counts.count_daily(topic.stream(), places.table, places.checkpoint)
    unchanged_files = sorted(tmp_path.glob("table/window_start=2024-01-23*/*"))
    for user_id in 1, 2:
        topic.send(
            jan_ts("24 01:00"),
            registration(user_id, jan_ts("24 01:00")),
            registration(-user_id, jan_ts("24 01:00"), "B"),
        )
        query.processAllAvailable()
        assert to_multiset(
            spark.read.parquet(places.table)["country", COUNT_COLUMN]
        ) == to_multiset([("A", 73), ("A", 74), ("B", user_id)])
    query.stop()
    assert (
        unchanged_files
        and sorted(tmp_path.glob("table/window_start=2024-01-23*/*")) == unchanged_files
    )


def test_daily_counts_keep_one_row_per_key_with_date_formatted_partitions(
    spark, topic, places
):
    existing_df = create_df(
        spark, f"country string, {COUNT_COLUMN} bigint", [("A", 50)]
    )
    existing_df.write.parquet(f"{places.table}/window_start=2024-01-24")
    topic.send(
        jan_ts("24 01:00"),
        registration(1, jan_ts("24 01:00")),
        registration(2, jan_ts("24 01:00"), "B"),
    )
    drain(counts.count_daily(topic.stream(), places.table, places.checkpoint))
    daily_df = counts.daily_counts_table(spark, places.table).read(DAILY_COUNTS)
    assert to_multiset(daily_df) == to_multiset(
        [(jan_ts("24 00:00"), "A", 50), (jan_ts("24 00:00"), "B", 1)]
    )


def test_keep_first_deduplication_jobs_reject_out_of_order_batches(
    spark, topic, places
):
    messages = stream_topics(spark, topic.path, Subscription(batch_size=1))
    for job in (
        counts.maintain_country_table,
        counts.count_daily,
        registration_streams.publish_first_registrations,
    ):
        with pytest.raises(ValueError, match="order of arrival"):
            job(messages, places.table, places.checkpoint)


def test_expired_registration_is_evicted_and_replaced_by_later_one(
    spark, topic, places
):
    topic.send(
        jan_ts("24 11:00"),
        registration(1, jan_ts("23 13:00"), "A"),
        registration(1, jan_ts("24 11:00"), "B"),
    )
    for arrival in "24 13:00", "26 00:00", None:
        drain(
            trailing_counts.maintain_trailing_table(
                topic.stream(), places.table, places.checkpoint
            )
        )
        if arrival:
            topic.send(jan_ts(arrival), None)
    assert to_multiset(
        counts.country_table(spark, places.table).changes().drop("commit_ts")
    ) == to_multiset(
        [
            (0, "insert", "A", 1),
            (1, "delete", "A", 1),
            (1, "insert", "B", 1),
            (2, "delete", "B", 1),
        ]
    )
    state = ExpiringRowState(
        spark, places.checkpoint, "live_registrations", "registration_ts"
    )
    assert state.received(Batch("next", 3)) is None


def test_trailing_counts_as_of_time_is_monotonic(spark, topic, places, stored):
    for user_id, arrival in enumerate(["24 12:00", "24 11:59"]):
        topic.send(jan_ts(arrival), registration(user_id, jan_ts(arrival)))
        drain(
            trailing_counts.publish_trailing_counts(
                topic.stream(), places.output, places.checkpoint
            )
        )
    assert stored(places.output, "as_of", "count_by_country") == to_multiset(
        (jan_ts("25 00:00"), n) for n in (1, 2)
    )


def test_running_query_expires_counts_while_topic_is_idle(
    spark, topic, places, monkeypatch
):
    written_paths = []
    original_write = AppendTable.write
    monkeypatch.setattr(
        AppendTable,
        "write",
        lambda table, *args: written_paths.append(table.glob)
        or original_write(table, *args),
    )
    country_table = counts.country_table(spark, places.table)
    period = timedelta(seconds=1)
    query = trailing_counts.count_by_wall_clock(
        topic.stream(), places.table, places.checkpoint, period, "1 second"
    )

    def wait_until(condition):
        deadline = time.monotonic() + 300
        while not condition():
            assert not query.awaitTermination(0.5) and time.monotonic() < deadline

    try:
        wait_until(lambda: len(query.recentProgress) >= 2)
        # Scale the delay by trigger duration so registrations expire several batches apart, even on slow machines.
        delay = timedelta(
            seconds=4,
            milliseconds=4 * query.lastProgress.durationMs["triggerExecution"],
        )
        now = datetime.now(UTC).replace(tzinfo=None)
        topic.send(now, registration(1, now + delay), registration(2, now + 2 * delay))
        wait_until(
            lambda: not country_table.changes()
            .where("change_type = 'delete'")
            .isEmpty()
        )
    finally:
        query.stop()
    assert to_multiset(
        country_table.changes().select("change_type", "count_by_country")
    ) == to_multiset(
        [("insert", 2), ("update_preimage", 2), ("update_postimage", 1), ("delete", 1)]
    )
    assert (
        country_table.read().isEmpty()
        and sum("live_registrations" in path for path in written_paths) == 1
    )


def test_ids_are_evicted_from_state_after_throttle_period(spark, topic, places):
    for arrival, user_id in ("24 00:00", 1), ("24 23:00", 2), ("25 00:00", 3):
        topic.send(jan_ts(arrival), registration(user_id, None))
        drain(
            registration_streams.publish_once_per_period(
                topic.stream(), places.output, places.checkpoint
            )
        )
    blocked_df = DataFrameState(spark, places.checkpoint, "blocked_ids").latest()
    assert {row.id for row in blocked_df.collect()} == {2, 3}


def test_timestamped_registrations_are_routed_to_on_time_or_late_output(
    topic, places, stored
):
    batches = (
        {1: "25 00:00", 2: "20 00:00"},
        {3: "24 00:00", 4: "24 00:00:01"},
        {5: "24 00:00"},
    )
    for batch in batches:
        topic.send(
            jan_ts("25 00:00"),
            *[
                registration(user_id, jan_ts(event_time))
                for user_id, event_time in batch.items()
            ],
        )
        outputs = places.on_time, places.late
        drain(
            registration_streams.divert_late(
                topic.stream(), *outputs, places.checkpoint
            )
        )
    assert stored(places.on_time, "id") == to_multiset(zip([1, 2, 4]))
    assert stored(places.late, "id") == to_multiset(zip([3, 5]))


@pytest.mark.parametrize(
    ("job", "usable"),
    [
        (ingest.ingest_registrations, registration(1, jan_ts("24 00:00"))),
        (ingest.ingest_sales, sale(1, jan_ts("24 00:00"))),
    ],
)
def test_invalid_messages_are_quarantined_with_raw_payload(
    topic, places, stored, job, usable
):
    topic.send(jan_ts("24 00:00"), usable, b"\xff", b"{}", None)
    for _ in range(2):
        drain(job(topic.stream(), places.table, places.quarantine, places.checkpoint))
        delete_last_commit(places.checkpoint)
    assert stored(places.table, "msg_offset") == to_multiset([(0,)])
    assert stored(places.quarantine, "msg_offset", "msg_value") == to_multiset(
        [(1, b"\xff"), (2, b"{}"), (3, None)]
    )


def test_sales_of_unknown_users_are_written_to_both_outputs(
    topic, tmp_path, places, stored, capsys
):
    write_parquet(
        tmp_path / "users" / "a.parquet",
        USER,
        [{"id": 1, "country": "A"}, {"id": None}],
    )
    topic.send(
        jan_ts("24 00:00"),
        sale(1, None, 100),
        sale(99_999_999, None, 400),
        sale(None, None, 500),
    )
    outputs = places.output, places.unknown
    drain(
        enrichment.enrich_sales(
            topic.stream(), places.users, *outputs, places.checkpoint
        )
    )
    assert stored(places.output, "price", "country") == to_multiset(
        [(100, "A"), (400, None), (500, None)]
    )
    assert stored(places.unknown, "price") == to_multiset([(400,), (500,)])
    assert "99999999" in capsys.readouterr().out.partition("sales of unknown users")[2]


def test_running_stream_picks_up_new_user_files(topic, tmp_path, places, stored):
    (tmp_path / "users").mkdir()
    messages = topic.stream()
    query = enrichment.enrich_from_growing_folder(
        messages, places.users, places.output, places.checkpoint
    )
    for price, (country, mtime) in enumerate(
        [(None, None), ("A", 2000), ("older", 1000), ("B", 3000)]
    ):
        if country:
            write_parquet(
                tmp_path / "users" / country, USER, [{"id": 1, "country": country}]
            )
            os.utime(tmp_path / "users" / country, (mtime, mtime))
        topic.send(jan_ts("24 00:00"), sale(1, None, price))
        query.processAllAvailable()
    query.stop()
    assert stored(places.output, "price", "country") == to_multiset(
        enumerate([None, "A", "A", "B"])
    )


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_load_log_is_independent_of_batch_size(
    spark, tmp_path, places, stored, files_per_batch
):
    for mtime, ids in enumerate([[1, 1, None], [1, 2], [2, 3, 4]], start=1):
        write_parquet(
            tmp_path / "users" / f"{9 - mtime}",
            USER,
            [{"id": user_id} for user_id in ids],
        )
        os.utime(tmp_path / "users" / f"{9 - mtime}", (mtime, mtime))
    drain(
        load_user_files(
            spark,
            places.users,
            places.table,
            places.log,
            places.checkpoint,
            files_per_batch,
        )
    )
    log = stored(
        places.log, "load_no", "n_rows", "n_null_ids", "n_new_ids", "n_known_ids"
    )
    assert log == to_multiset([(0, 3, 1, 1, 0), (1, 2, 0, 1, 1), (2, 3, 0, 2, 1)])
    assert stored(places.table, "id").total() == 8


def test_late_sale_merges_two_visit_sessions(spark, topic, places):
    for event_times in ["24 10:00", "24 11:00"], ["24 10:30"]:
        topic.send(
            jan_ts("24 12:00"),
            *[sale(1, jan_ts(event_time), 2**31 - 1) for event_time in event_times],
        )
        drain(sales_totals.keep_visits(topic.stream(), places.table, places.checkpoint))
    visits_df = sales_totals.visits_table(spark, places.table).read()
    assert visits_df.collect() == [
        (1, jan_ts("24 10:00"), jan_ts("24 11:00"), 3, 3 * (2**31 - 1))
    ]


def test_user_totals_are_idempotent_on_batch_replay(spark, topic, places):
    for price in 5, -2:
        topic.send(jan_ts("24 00:00"), sale(1, None, price))
        drain(
            sales_totals.keep_user_totals(
                topic.stream(), places.table, places.checkpoint
            )
        )
        delete_last_commit(places.checkpoint)
    assert sales_totals.user_totals_table(spark, places.table).read().collect() == [
        (1, 2, 3, None)
    ]


def test_sales_do_not_expire_while_registration_topic_lags(
    spark, topic, tmp_path, places, stored
):
    user_topic = FakeTopic(spark, tmp_path / "users")
    empty_users_df = create_df(spark, "id bigint, file_mtime timestamp", [])

    def run_job():
        paths = places.resolved, places.expired, places.checkpoint
        drain(
            retry_unknown_users(
                topic.stream(), user_topic.stream(), empty_users_df, *paths
            )
        )

    topic.send(jan_ts("24 00:00"), sale(1, None), sale(2, None))
    topic.send(jan_ts("28 00:00"), sale(3, None))
    run_job()
    assert not stored(places.expired, "user_id")

    user_topic.send(jan_ts("25 00:00"), registration(1, None))
    user_topic.send(jan_ts("25 00:00:01"), registration(2, None))
    run_job()
    assert stored(places.resolved, "user_id", "resolved_at") == to_multiset(
        [(1, jan_ts("25 00:00"))]
    )
    assert stored(places.expired, "user_id") == to_multiset([(2,)])
    pending_df = parked_sales(spark, places.checkpoint, jan_ts("28 00:00")).select(
        "user_id", "outcome"
    )
    assert pending_df.collect() == [(3, "waiting")]


def test_change_feed_consumer_receives_initial_snapshot_once(spark, places, stored):
    source = KeyedTable(spark, places.table, ["id"])
    source.create(create_df(spark, "id int, v string", [(1, "a"), (2, "a")]))
    for rows in [(1, "b")], [(1, "b"), (3, "a")]:
        source.replace(create_df(spark, "id int, v string", rows))
        feed = ChangeFeed.open(spark, places.table)
        drain(change_feeds.join_feed(feed, ["id"], places.checkpoint, places.output))
        delete_last_commit(places.checkpoint)
    received = stored(places.output, "commit_version", "change_type", "id", "v")
    assert received == to_multiset([(1, "insert", 1, "b"), (2, "insert", 3, "a")])


def test_merge_corrections_is_idempotent_and_quarantines_null_ids(
    spark, odd_recording, places
):
    inputs = table(spark, odd_recording, "user_files"), table(
        spark, odd_recording, "user_updates"
    )
    first_result = to_multiset(
        merge_corrections(*inputs, places.table, places.set_aside).drop("merge_action")
    )
    assert to_multiset(AppendTable(spark, places.set_aside).read()) == to_multiset(
        inputs[1].where("id IS NULL")
    )
    assert (
        to_multiset(
            merge_corrections(*inputs, places.table, places.set_aside).drop(
                "merge_action"
            )
        )
        == first_result
    )


def test_pending_sale_is_removed_when_buyer_registers(
    spark, topic, tmp_path, places, stored
):
    user_topic = FakeTopic(spark, tmp_path / "users")
    query = match_early_sales(
        topic.stream(), user_topic.stream(), places.output, places.checkpoint
    )
    topic.send(
        jan_ts("24 00:00"),
        sale(1, jan_ts("24 00:00")),
        sale(1, jan_ts("29 00:00")),
        sale(2, jan_ts("24 00:00")),
    )
    query.processAllAvailable()
    user_topic.send(jan_ts("24 01:00"), registration(1, jan_ts("24 00:00")))
    drain(query)
    assert stored(places.output, "user_id", "sale_ts") == to_multiset(
        [(1, jan_ts("24 00:00"))]
    )
    assert [
        row.user_id
        for row in pending_sales_table(spark, places.checkpoint).read().collect()
    ] == [2]


@pytest.mark.parametrize("job", ["first registrations", "revenue"])
def test_small_batch_io_does_not_scale_with_history_size(
    spark, odd_recording, tmp_path, job
):
    def get_io_bytes_by_stage():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        latest_stages = [stages.apply(i) for i in range(min(stages.size(), 60))]
        return {
            stage.stageId(): stage.inputBytes() + stage.shuffleWriteBytes()
            for stage in latest_stages
        }

    def measure_batch_io(history_size):
        topic = FakeTopic(spark, tmp_path / f"topic{history_size}")
        run_dir = tmp_path / str(history_size)
        paths = str(run_dir / "output"), str(run_dir / "checkpoint")
        if job == "revenue":
            users_df = table(spark, odd_recording, "user_files")
            make_event, query = sale, sales_totals.keep_revenue_by_country(
                topic.stream(), users_df, *paths
            )
        else:
            make_event, query = (
                registration,
                registration_streams.publish_first_registrations(
                    topic.stream(), *paths
                ),
            )
        topic.send(
            jan_ts("24 00:00"),
            *[make_event(n, jan_ts("24 00:00")) for n in range(history_size)],
        )
        query.processAllAvailable()
        last_stage_id = max(get_io_bytes_by_stage())
        topic.send(
            jan_ts("24 00:01"), *[make_event(-n, jan_ts("24 00:00")) for n in range(10)]
        )
        drain(query)
        return sum(
            io_bytes
            for stage_id, io_bytes in get_io_bytes_by_stage().items()
            if stage_id > last_stage_id
        )

    assert 0 < measure_batch_io(50_000) <= 1.5 * measure_batch_io(50)


def test_change_feed_counts_match_user_table(spark, odd_recording, places):
    messages = stream_topics(spark, table_path(odd_recording, "user_topic"))
    drain(
        upsert_registrations(
            messages,
            table(spark, odd_recording, "user_files"),
            places.users,
            places.writer,
        )
    )
    drain(
        change_feeds.count_users_from_changes(
            ChangeFeed.open(spark, places.users), places.table, places.reader
        )
    )
    expected = user_table(spark, places.users).read().groupBy("country").count()
    assert to_multiset(
        counts.country_table(spark, places.table).read()["country", COUNT_COLUMN]
    ) == to_multiset(expected)
    with pytest.raises(ValueError, match="no old images"):
        change_feeds.count_users_from_changes(
            ChangeFeed.open(spark, places.table), places.other, places.third
        )


def test_change_feed_consumer_prints_every_change(spark, places, capsys):
    KeyedTable(spark, places.table, ["id"]).create(spark.range(1500))
    drain(
        change_feeds.follow_changes(
            ChangeFeed.open(spark, places.table), places.checkpoint
        )
    )
    assert capsys.readouterr().out.count("|insert|") == 1500


def test_change_feed_consumer_reads_commit_atomically_during_slow_write(spark, places):
    def delay_one_task(batches):
        for batch in batches:
            time.sleep(3 * (batch["id"][0].as_py() == 1))
            yield batch

    source = KeyedTable(spark, places.table, ["id"])
    source.create(spark.range(1))
    consumer = change_feeds.follow_changes(
        ChangeFeed.open(spark, places.table), places.checkpoint, places.output
    )
    consumer.processAllAvailable()
    source.put(
        spark.range(1, 41, numPartitions=4).mapInArrow(delay_one_task, "id bigint")
    )
    drain(consumer)
    batch_counts_df = (
        AppendTable(spark, places.output)
        .read(numbered=True)
        .groupBy("batch_no", "commit_version")
        .count()
    )
    assert to_multiset(batch_counts_df) == to_multiset([(0, 0, 1), (1, 1, 40)])


def test_compaction_preserves_messages_skips_open_partition_and_is_idempotent(
    spark, tmp_path, places
):
    for offset in range(18):
        path = (
            tmp_path
            / "archive"
            / f"msg_date=2024-01-2{offset % 3}"
            / f"{offset}.parquet"
        )
        write_parquet(
            path,
            MESSAGE,
            [{"msg_offset": offset, "msg_partition": 0, "msg_value": b"\xff"}],
        )
    messages = to_multiset(spark.read.parquet(places.archive))
    open_partition_files = sorted(path.parent.iterdir())
    target_file_bytes = 4 * path.stat().st_size
    assert [
        day.day for day in compact_archive(spark, places.archive, target_file_bytes)
    ] == [20, 21]
    assert len(spark.read.parquet(places.archive).inputFiles()) == 2 + 2 + 6
    assert (
        to_multiset(spark.read.parquet(places.archive)) == messages
        and sorted(path.parent.iterdir()) == open_partition_files
    )
    assert compact_archive(spark, places.archive, target_file_bytes) == []


def test_recorded_sales_are_compacted_into_one_file_per_closed_partition(
    spark, data_root
):
    data_dir = str(data_root / "sf0.001")
    *closed_partitions, open_partition = sorted(
        compacted_archive(spark, data_dir).collect()
    )
    assert (
        all(row.files_before > row.files_after == 1 for row in closed_partitions)
        and open_partition.files_after == open_partition.files_before
    )
    expected_sql = f"""{with_ctes(SALES_CTE)}
        SELECT msg_ts::DATE, count(*), sum(octet_length(msg_key)), sum(octet_length(msg_value)),
            count(DISTINCT (hour(msg_ts), msg_partition))
        FROM sales GROUP BY ALL"""
    assert to_multiset(
        row[:-1] for row in [*closed_partitions, open_partition]
    ) == to_multiset(run_sql(data_dir, expected_sql).fetchall())
