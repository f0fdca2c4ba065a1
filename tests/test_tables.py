"""Tests for append tables, keyed tables, plain tables and file sinks."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error

from rillway.operators.changes import get_snapshot_as_of
from rillway.operators.merge import DuplicateKeyError
from rillway.sinks.append_table import AppendTable, Batch
from rillway.sinks.files import (
    export_json,
    read_json_export,
    read_partitioned,
    write_partitioned,
)
from rillway.sinks.keyed_table import KeyedTable
from rillway.sinks.plain_table import PlainTable
from rillway.storage import StoragePath, cached
from tests.support import to_multiset, create_df


@pytest.fixture(scope="module")
def pairs(spark):
    return lambda *rows: create_df(spark, "k string, v double", rows)


def with_write_failure(df):
    return df.where(raise_error("disk full").isNull())


def replace_table(df, path):
    return PlainTable(df.sparkSession, path).replace(df)


def overwrite_partitions(df, path, partition_by):
    return PlainTable(df.sparkSession, path, partition_by).overwrite_partitions(df)


def get_changes_for_version(table, version):
    return to_multiset(
        table.changes()
        .where(col("commit_version") == version)
        .select("change_type", "k", "v")
    )


def test_append_is_idempotent_per_query_and_batch_id(spark, pairs, tmp_path):
    table = AppendTable(spark, tmp_path)
    batches = [
        Batch("first", 0),
        Batch("first", 0),
        Batch("second", 0),
        Batch("first", 0),
        Batch("first", 1),
    ]
    stored_values = [
        table.append(pairs(("a", float(n))), batch).first().v
        for n, batch in enumerate(batches)
    ]
    assert stored_values == [0, 0, 2, 0, 4]
    assert dict(
        spark.read.parquet(str(tmp_path)).select("batch_no", "v").collect()
    ) == {0: 0, 1: 2, 2: 4}


def test_failed_append_leaves_no_files(spark, pairs, tmp_path):
    with pytest.raises(Exception, match="disk full"):
        AppendTable(spark, tmp_path).append(with_write_failure(spark.range(3)))
    assert list(tmp_path.iterdir()) == []


def test_empty_partitioned_batch_preserves_schema(spark, pairs, tmp_path):
    table = AppendTable(spark, tmp_path, partition_by=["k"])
    table.append(pairs())
    assert (table.read().columns, table.read().count()) == (["k", "v"], 0)
    table.append(pairs(("007", 1.0)))
    assert table.read().collect() == [("007", 1.0)]


def test_create_does_not_overwrite_existing_table(spark, pairs, tmp_path):
    table = KeyedTable(spark, tmp_path, ["k"])
    assert [table.create(pairs(("a", value))) for value in (1.0, 2.0)] == [True, False]
    assert table.read().collect() == [("a", 1.0)]


def test_merge_matches_null_keys_and_skips_unchanged_rows(spark, pairs, tmp_path):
    table = KeyedTable(spark, tmp_path, ["k"])
    nan = float("nan")
    table.merge(pairs((None, 1.0), ("", nan), ("kept", None), ("emptied", 1.0)))
    version = table.merge(
        pairs((None, 2.0), ("", nan), ("new", None), ("emptied", None))
    )
    assert get_changes_for_version(table, version) == to_multiset(
        [
            ("update_preimage", None, 1.0),
            ("update_postimage", None, 2.0),
            ("update_preimage", "emptied", 1.0),
            ("update_postimage", "emptied", None),
            ("insert", "new", None),
        ]
    )
    assert table.read().count() == 5


def test_invalid_commits_are_rejected_and_leave_table_unchanged(spark, pairs, tmp_path):
    table = KeyedTable(spark, tmp_path, ["k"])
    table.create(pairs(("a", 1.0)), version=5)
    with pytest.raises(DuplicateKeyError, match="None"):
        table.merge(pairs((None, 1.0), (None, 1.0)))
    with pytest.raises(ValueError, match="differ from the table's"):
        table.put(create_df(spark, "k string, v int", [("a", 2)]))
    with pytest.raises(ValueError, match="would come before version 5"):
        table.merge(pairs(("a", 2.0)), 4)
    assert (table.read().collect(), table.changes().count()) == ([("a", 1.0)], 1)


def test_merge_in_order_matches_sequential_merges_and_is_idempotent(
    spark, pairs, tmp_path
):
    rows_by_version = {
        1: [("a", 2.0), ("b", 1.0)],
        2: [("a", 2.0)],
        4: [("a", 1.0), ("b", None)],
    }
    versioned_rows = [
        (version, *row) for version, rows in rows_by_version.items() for row in rows
    ]
    source_df = create_df(
        spark, "commit_version int, k string, v double", versioned_rows
    )
    bulk_table, sequential_table = (
        KeyedTable(spark, tmp_path / name, ["k"]) for name in ("at_once", "one_by_one")
    )
    for table in bulk_table, sequential_table:
        table.create(pairs(("a", 1.0)))
    for versions in [1, 2], [1, 2, 4], [1, 2, 4]:
        bulk_table.merge_in_order(source_df, versions)
    for version, rows in rows_by_version.items():
        sequential_table.merge(pairs(*rows), version)
    assert to_multiset(bulk_table.changes().drop("commit_ts")) == to_multiset(
        sequential_table.changes().drop("commit_ts")
    )
    assert to_multiset(bulk_table.read(2)) == to_multiset(rows_by_version[1])


@pytest.mark.usefixtures("as_if_large")
def test_snapshots_preserve_read_results_and_old_snapshots_are_pruned(
    spark, pairs, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["k"], snapshot_every=2)
    for i in range(8):
        df = (
            pairs(("a", float(i)), ("b", 0.0))
            if i in (0, 7)
            else pairs(("a", float(i)))
        )
        table.put(
            df.withColumn("gone", (col("k") == "b") & lit(i == 7)), delete_flag="gone"
        )
    assert AppendTable(spark, tmp_path / "snapshots").numbers() == [4, 6]
    assert to_multiset(table.read()) == to_multiset([("a", 7.0)])
    for version in 3, 4, 5:
        assert to_multiset(table.read(version)) == to_multiset(
            [("a", float(version)), ("b", 0.0)]
        )


ROWS = st.dictionaries(
    st.sampled_from([None, "", "a", "A"]), st.sampled_from([None, 0.0, 1.0])
)
WRITE_METHODS = st.sampled_from(["merge", "replace", "put"])


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(commits=st.lists(st.tuples(WRITE_METHODS, ROWS), min_size=3, max_size=4))
def test_table_and_change_feed_match_dict_model_for_arbitrary_commits(
    spark, pairs, tmp_path_factory, commits
):
    table = KeyedTable(spark, tmp_path_factory.mktemp("table"), ["k"])
    model = {}
    for batch_id, (method, rows) in enumerate(commits):
        for _attempt in range(2):
            getattr(table, method)(pairs(*rows.items()), Batch("query", batch_id))
        model = rows if method == "replace" else model | rows
    assert to_multiset(table.read()) == to_multiset(model.items())
    assert to_multiset(
        get_snapshot_as_of(table.changes(), ["k"], len(commits) - 1).select("k", "v")
    ) == to_multiset(model.items())


def test_json_export_round_trips_losslessly(spark, tmp_path):
    values = [
        (
            datetime(1969, 12, 31, 23, 59, 59, 999_999),
            0.1 + 0.2,
            'a\n"b"\r\u2028\x00\U0001f600',
        ),
        (datetime(9999, 12, 31), float("-inf"), "null"),
        (datetime(1500, 1, 1), 5e-324, ""),
        (None, None, None),
    ]
    df = create_df(spark, "t timestamp, x double, s string", values)
    path = str(tmp_path / "export")
    export_json(df, path, files=1)
    assert len(list(Path(path).glob("*.json"))) == 1
    assert set(read_json_export(spark, path, df.schema).collect()) == set(values)
    with pytest.raises(AnalysisException, match="already exists"):
        export_json(df, path)


def test_replace_can_read_from_target_table_and_invalidates_cache(
    spark, pairs, tmp_path
):
    path = str(tmp_path / "table")
    assert replace_table(pairs(("a", 1.0)), path) is None
    with cached(spark.read.parquet(path)) as original_df:
        backup_path = replace_table(original_df.withColumn("v", col("v") + 1), path)
        assert spark.read.parquet(path).collect() == [("a", 2.0)]
    assert spark.read.parquet(backup_path).collect() == [("a", 1.0)]


def test_failed_replace_leaves_table_readable(spark, pairs, tmp_path):
    path = str(tmp_path / "table")
    replace_table(pairs(("a", 1.0)), path)
    with pytest.raises(Exception, match="disk full"):
        replace_table(with_write_failure(spark.read.parquet(path)), path)
    assert spark.read.parquet(path).collect() == [("a", 1.0)]
    assert [entry.name for entry in tmp_path.iterdir()] == ["table"]


def test_overwrites_only_partitions_present_in_input(spark, pairs, tmp_path):
    path = str(tmp_path / "table")
    write_partitioned(
        pairs(("a", 1.0), ("a", 2.0), ("b", 1.0), (None, 1.0)), path, ["k"]
    )
    untouched_files = sorted(Path(path, "k=b").iterdir())
    backup_path = overwrite_partitions(pairs(("a", 3.0)), path, ["k"])
    assert to_multiset(
        read_partitioned(spark, backup_path, pairs().schema)
    ) == to_multiset([("a", 1.0), ("a", 2.0)])
    assert to_multiset(read_partitioned(spark, path, pairs().schema)) == to_multiset(
        [("a", 3.0), ("b", 1.0), (None, 1.0)]
    )
    assert sorted(Path(path, "k=b").iterdir()) == untouched_files
    with pytest.raises(ValueError, match="partition columns"):
        overwrite_partitions(pairs(), path, [])


def test_overwrites_nested_partitions_at_leaf_level(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "a int, b int, v string"
    for rows in [(1, 1, "old"), (1, 2, "old")], [(1, 1, "new"), (2, 1, "new")]:
        overwrite_partitions(create_df(spark, schema, rows), path, ["a", "b"])
    result_df = spark.read.parquet(path).select("a", "b", "v")
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, "new"), (1, 2, "old"), (2, 1, "new")]
    )


@pytest.mark.parametrize("process_dies", [False, True])
@pytest.mark.parametrize("by", [[], ["k"]])
def test_interruption_between_renames_causes_no_data_loss(
    spark, pairs, tmp_path, monkeypatch, by, process_dies
):
    path = str(tmp_path / "table")
    original_df = pairs(("a", 1.0), ("b", 1.0))
    original_move_to = StoragePath.move_to
    write_partitioned(original_df, path, by)
    interrupted = []

    def move_until_interrupted(source, target):
        if (
            "_staging" in source.uri
            and target.uri.startswith(path)
            or interrupted
            and process_dies
        ):
            interrupted.append(target.exists())
            raise KeyboardInterrupt
        original_move_to(source, target)

    table = PlainTable(spark, path, by)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoragePath, "move_to", move_until_interrupted)
        (table.overwrite_partitions if by else table.replace)(pairs(("a", 2.0)))
    assert interrupted[0] is False
    if process_dies:
        PlainTable(spark, path, by)
    assert to_multiset(
        read_partitioned(spark, path, original_df.schema)
    ) == to_multiset(original_df)
    assert not (tmp_path / "table.unfinished").exists()


def test_writer_backs_up_only_preexisting_data(spark, pairs, tmp_path):
    write_partitioned(pairs(("a", 0.0)), str(tmp_path / "table"), ["k"])
    table = PlainTable(spark, str(tmp_path / "table"), ["k"])
    assert [
        bool(table.overwrite_partitions(pairs(("a", value)))) for value in (1.0, 2.0)
    ] == [True, False]
    assert len(list(tmp_path.iterdir())) == 2


def test_long_change_log_is_listed_only_once_per_job(
    spark, pairs, tmp_path, monkeypatch
):
    KeyedTable(spark, str(tmp_path), ["k"]).create(pairs(("a", 0.0)))
    KeyedTable(spark, str(tmp_path), ["k"], snapshot_every=1).merge(
        pairs(("a", 0.5)), 10_000
    )
    # Simulate the intermediate commits with empty directories; reading any of them would fail.
    for version in range(1, 10_000):
        (tmp_path / "changes" / f"batch_no={version}").mkdir()

    listed_dirs = []
    original_numbered = StoragePath.numbered
    monkeypatch.setattr(
        StoragePath,
        "numbered",
        lambda path, name: listed_dirs.append(path.name)
        or original_numbered(path, name),
    )
    table = KeyedTable(spark, str(tmp_path), ["k"])
    versions = [
        table.merge(pairs(("a", 1.0 + n)), Batch("new", n), check_keys=False)
        for n in (0, 0, 1)
    ]
    assert versions == [10_001, 10_001, 10_002] and table.read().collect() == [
        ("a", 2.0)
    ]
    assert listed_dirs.count("changes") == 1


def test_move_does_not_overwrite_existing_target(spark, tmp_path):
    source = StoragePath(spark, tmp_path) / "source"
    target = StoragePath(spark, tmp_path) / "target"
    source.make_folder()
    target.make_folder()
    with pytest.raises(FileExistsError):
        source.move_to(target)
    assert source.exists() and target.names() == []
