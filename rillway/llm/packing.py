"""Bin packing of document pieces into a small number of training sequences, without splitting any piece."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from rillway.llm.columns import unique_column_name
from rillway.llm.linear_grouping import PackingPattern, plan_sequences
from rillway.sinks.bucketed import materialize_in_buckets
from rillway.storage import materialize

# Pieces are ranked within shards of each task's output. Shards are hashed to buckets, so using several reduces skew.
_SHARDS_PER_TASK = 4


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    large_fraction: float = 1 / 3,
    n_groups: int = 256,
    order_by: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` based on its ``length``. Sequences have no gaps.

    Only the length histogram is collected for :func:`plan_sequences`, so ``capacity`` bounds the amount of data
    collected and broadcast. Each piece is then matched to a slot by its rank among pieces of the same length.
    Pieces are materialized once and never shuffled, regardless of length skew or the size of other columns.

    Duplicate rows and rows tied on ``order_by`` each get their own position. Rows with a null or non-positive
    length are not packed and get nulls; a length above ``capacity`` raises ``ValueError``. Empty input gives empty
    output. Other columns, including their nulls, pass through unless an output column overwrites them.
    """
    spark = pieces.sparkSession
    shard_col, rank_col, slot_col = (
        unique_column_name(pieces, name) for name in ("share", "rank", "slot")
    )
    length, slot = col("length"), col(slot_col)
    shard_id = spark_partition_id() * _SHARDS_PER_TASK + pmod(
        F.hash(*order_by), _SHARDS_PER_TASK
    )
    bucketed = materialize_in_buckets(pieces.withColumn(shard_col, shard_id), shard_col)
    counts = materialize(
        bucketed.where(length > 0)
        .groupBy(col(shard_col).alias("share"), length)
        .count()
    )
    histogram = dict(
        counts.groupBy(least(length, lit(capacity + 1))).sum("count").collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(f"a piece is longer than a sequence of {capacity} tokens")
    slots = _build_slot_table(
        spark, plan_sequences(histogram, capacity, large_fraction, n_groups)
    )

    rank_in_shard = (
        row_number().over(Window.partitionBy(shard_col, length).orderBy(*order_by)) - 1
    )
    ranked = bucketed.join(
        materialize(_compute_rank_offsets(counts))
        .toDF(shard_col, rank_col)
        .hint("shuffle_hash"),
        shard_col,
        "left",
    )
    ranked = ranked.withColumn(rank_col, col(rank_col)[length]).withColumn(
        rank_col, col(rank_col) + rank_in_shard
    )

    rank_in_slot = col(rank_col) - slot["rank"]
    join_condition = (length == slot["length"]) & rank_in_slot.between(
        0, slot["n_pieces"] - 1
    )
    output_columns = {
        "sequence_id": slot["sequence_id"]
        + call_function("div", rank_in_slot, slot["repeats"]),
        "offset": slot["offset"] + rank_in_slot % slot["repeats"] * length,
    }
    assigned = ranked.join(
        broadcast(slots.select(struct("*").alias(slot_col))), join_condition, "left"
    )
    return assigned.withColumns(output_columns).drop(shard_col, rank_col, slot_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, ``token_ids`` and ordered piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    token_ids = aggregate(
        sorted_pieces["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    assigned = packed.where(col("sequence_id").isNotNull())
    return assigned.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"), sorted_pieces["length"].alias("lengths")
    )


def _compute_rank_offsets(counts: DataFrame) -> DataFrame:
    """For each shard, map each length to the number of pieces of that length in preceding shards."""
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    entries = counts.select("share", struct("length", rank_offset).alias("entry"))
    return entries.groupBy("share").agg(
        map_from_entries(collect_list("entry")).alias("first_ranks")
    )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build one row per length in each pattern, with its rank range, first sequence id and start offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for count, contents in patterns:
        offset = 0
        for length, repeats in contents:
            slots.append(
                (
                    length,
                    next_rank[length],
                    count * repeats,
                    repeats,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += length * repeats
        sequence_id += count
    columns = ["length", "rank", "n_pieces", "repeats", "sequence_id", "offset"]
    return spark.createDataFrame(
        pa.table(list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns)
    )
