from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rillway.operators.joins import (
    enrich,
    enrich_as_of,
    fits_broadcast,
    join_null_safe,
    prefilter_by_keys,
    unmatched,
)
from rillway.operators.skew import HotKeys
from rillway.sinks.append_table import AppendTable
from rillway.streaming.dimension import StaticDimension
from rillway.streaming.runner import start_append_query, drain
from tests.support import FakeTopic, jan_ts, to_multiset, create_df


def make_skewed_keys(rng: Random, size: int) -> list[int | None]:
    return [rng.choice([1, 1, None, rng.randrange(40)]) for _ in range(size)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("repeated_keys", [False, True])
def test_salting_hot_keys_preserves_join_result(spark, repeated_keys):
    rng = Random(0)
    fact_rows = list(enumerate(make_skewed_keys(rng, 200)))
    dim_rows = list(enumerate(make_skewed_keys(rng, 30)))
    expected = [
        (row_id, key, value, value is not None)
        for row_id, key in fact_rows
        for value in [
            value for value, dim_key in dim_rows if key is not None and dim_key == key
        ]
        or [None]
    ]
    join_inputs = create_df(spark, "n int, k bigint", fact_rows), create_df(
        spark, "v int, k bigint", dim_rows
    )
    dim_salter = (
        HotKeys.of(join_inputs[1].dropna(subset="k"), ["k"]) if repeated_keys else None
    )
    assert to_multiset(enrich(*join_inputs, ["k"], "found", dim_salter)) == to_multiset(
        expected
    )


def test_hot_key_is_split_into_small_salt_buckets(spark):
    df = spark.range(90_000).withColumn("k", when(col("id") % 3 > 0, col("id")))
    salter = HotKeys.of(df, ["k"])
    max_bucket_size_df = (
        salter.scatter(df, ["k"], "piece")
        .groupBy("k", "piece")
        .count()
        .agg(F.max("count"))
    )
    assert len(salter.pieces) == 1
    assert max_bucket_size_df.first()[0] < 90_000 / 25


def test_empty_dataframe_has_no_hot_keys(spark):
    assert HotKeys.of(spark.range(10).where("id * id < 0"), ["id"]).pieces == {}


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="k is int and bigint"):
        enrich(create_df(spark, "k int", []), create_df(spark, "k bigint", []), ["k"])


def test_prefilter_applies_only_when_keys_fit_broadcast(spark):
    large_df = spark.range(5_000_000)
    small_df = spark.range(3)
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert prefilter_by_keys(large_df, small_df, ["id"]).count() == 3
    assert prefilter_by_keys(large_df, large_df, ["id"]) is large_df


def test_null_keys_match_only_in_null_safe_join(spark):
    left = create_df(spark, "k int", [(1,), (2,), (None,)])
    right = create_df(spark, "k int", [(1,), (3,), (None,)])
    assert to_multiset(unmatched(left, right, ["k"])) == to_multiset([(2,), (None,)])
    assert to_multiset(join_null_safe(left, right, ["k"], "full")) == to_multiset(
        [(1,), (2,), (3,), (None,)]
    )


def test_stream_static_joins(spark, tmp_path):
    topic = FakeTopic(spark, tmp_path / "topic")
    topic.send(jan_ts("24 00:00"), b"known", b"unknown")
    lookup_df = create_df(spark, "msg_value binary, name string", [(b"known", "Ann")])
    stream_df = topic.stream().select("msg_value")
    for join, expected in (enrich, [(b"known", "Ann"), (b"unknown", None)]), (
        unmatched,
        [(b"unknown",)],
    ):
        run_dir = tmp_path / join.__name__
        drain(
            start_append_query(
                join(stream_df, lookup_df, ["msg_value"]),
                f"{run_dir}/out",
                "join",
                f"{run_dir}/checkpoint",
            )
        )
        assert to_multiset(AppendTable(spark, f"{run_dir}/out").read()) == to_multiset(
            expected
        )


def test_as_of_join_selects_highest_version_with_out_of_order_timestamps(spark):
    rng = Random(1)
    times = [None, *range(8)]
    fact_rows = [
        (row_id, key, rng.choice(times))
        for row_id, key in enumerate(make_skewed_keys(rng, 200))
    ]
    versions = [
        (key, rng.choice(times), version)
        for version, key in enumerate(make_skewed_keys(rng, 60))
    ]

    def get_version_as_of(key, time):
        candidates = [
            v
            for k, t, v in versions
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates, default=None)

    join_inputs = create_df(spark, "n int, k int, t int", fact_rows), create_df(
        spark, "k int, since int, v int", versions
    )
    joined_df = enrich_as_of(*join_inputs, "k", "t", "since", ["v"]).select(
        "n", "version.v"
    )
    assert to_multiset(joined_df) == to_multiset(
        (row_id, get_version_as_of(key, time)) for row_id, key, time in fact_rows
    )


def test_large_static_dimension_is_not_reshuffled(spark, as_if_large, tmp_path):
    fact_df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id END AS k", "id AS f"
    )
    dim_df = spark.range(2000).selectExpr(
        "if(id % 3 = 0, 8, nullif(id DIV 2, 70)) AS k", "id AS d"
    )
    expected = fact_df.join(dim_df, "k", "left").withColumn(
        "found", col("d").isNotNull()
    )
    enriched_df = StaticDimension(dim_df, "k", str(tmp_path)).enrich(fact_df, "found")
    last_join_plan = (
        enriched_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("SortMergeJoin")[2]
    )
    assert "Bucketed: true" in last_join_plan and last_join_plan.count("Exchange") == 1
    assert to_multiset(enriched_df) == to_multiset(expected)
