"""Tests that the console sink prints every row while fetching far fewer bytes than it prints."""

from __future__ import annotations

from pyspark.sql.functions import col, desc, lit

from rillway.jobs.change_feeds import join_feed
from rillway.jobs.enrichment import enrich_sales
from rillway.jobs.topics import tail_topic
from rillway.schemas import USER
from rillway.session import session_settings
from rillway.sinks.console import show
from rillway.sinks.keyed_table import KeyedTable
from rillway.sources.change_feeds import ChangeFeed
from rillway.streaming.runner import drain
from tests.support import FakeTopic, jan_ts, create_df, sale, write_parquet


def test_prints_each_row_on_one_line(spark, capsys):
    # The invalid UTF-8 bytes are synthetic test data.
    rows = [
        ("a\nb\r|c", b"\xffx", [1, None]),
        ("", b"", []),
        (None, None, None),
        ("é \0\\n", b"\n", [2]),
    ]
    show(
        create_df(spark, "a string, b binary, c array<int>", rows).toDF(
            "a.b", "a.b", "c\nd"
        ),
        "odd",
    )
    assert capsys.readouterr().out.split("\n") == [
        "== odd ==",
        "|a.b|a.b|c\\nd|",
        "|a\\nb\\r|c|�x|[1, null]|",
        "|||[]|",
        "|NULL|NULL|NULL|",
        "|é \0\\n|\\n|[2]|",
        "",
    ]


def test_empty_dataframe_prints_only_header(spark, capsys):
    show(spark.range(10).where(col("id") > 10), "none")
    assert capsys.readouterr().out == "== none ==\n|id|\n"


def test_preserves_sort_order_across_arrow_batches_and_partitions(spark, capsys):
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        show(spark.range(200).orderBy(desc("id")), "sorted")
    assert capsys.readouterr().out.splitlines()[2:] == [
        f"|{n}|" for n in reversed(range(200))
    ]


def test_join_feed_prints_all_changes_with_low_data_transfer(
    spark, places, capsys, fetched_bytes
):
    table = KeyedTable(spark, places.table, ["id"])
    table.create(spark.range(3000).withColumn("country", lit("A")))
    drain(
        join_feed(
            ChangeFeed.open(spark, places.table),
            ["id"],
            places.checkpoint,
            places.output,
        )
    )
    table.merge(spark.range(3000).withColumn("country", lit("B")))
    drain(
        join_feed(
            ChangeFeed.open(spark, places.table),
            ["id"],
            places.checkpoint,
            places.output,
        )
    )

    rows = [
        line.split("|")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(("|0|", "|1|"))
    ]
    row_images = ("update_preimage", "A"), ("update_postimage", "B")
    inserts = [["insert", str(user_id), "A"] for user_id in range(3000)]
    updates = [
        [change_type, str(user_id), country]
        for user_id in range(3000)
        for change_type, country in row_images
    ]
    assert [cells[3:-1] for cells in rows] == inserts + updates
    assert 0 < sum(fetched_bytes) < sum(len("|".join(cells)) for cells in rows) / 4


def test_enrich_sales_prints_all_unmatched_sales_with_low_data_transfer(
    spark, tmp_path, places, capsys, fetched_bytes
):
    write_parquet(tmp_path / "users" / "a.parquet", USER, [{"id": 0}])
    topic = FakeTopic(spark, tmp_path / "topic")
    topic.send(jan_ts("24 00:00"), *[sale(user_id, None, 7) for user_id in range(5000)])
    drain(
        enrich_sales(
            topic.stream(),
            places.users,
            places.output,
            places.unknown,
            places.checkpoint,
        )
    )

    lines = (
        capsys.readouterr().out.partition("sales of unknown users")[2].splitlines()[2:]
    )
    assert sorted(lines) == sorted(f"|0|{n}|NULL|7|{n}|NULL|" for n in range(1, 5000))
    assert 0 < sum(fetched_bytes) < sum(map(len, lines)) / 4


def test_tail_topic_prints_all_messages_with_low_data_transfer(
    spark, tmp_path, places, capsys, fetched_bytes
):
    topic = FakeTopic(spark, tmp_path / "topic")
    values = [f"value {n}" for n in range(12_000)]
    topic.send(jan_ts("24 00:00"), *map(str.encode, values))
    drain(tail_topic(topic.stream(), places.checkpoint, places.output))

    lines = capsys.readouterr().out.splitlines()[2:]
    assert [line.split("|")[-2] for line in lines] == values
    assert 0 < sum(fetched_bytes) < sum(map(len, lines)) / 4
