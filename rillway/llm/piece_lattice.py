"""SentencePiece word segmentation: build the lattice with a join and run Viterbi as a higher-order aggregate."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_prepend,
    broadcast,
    call_function,
    col,
    collect_list,
    conv,
    element_at,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rillway.llm.columns import let
from rillway.llm.piece_model import PER_NUMBER, PER_PLACE, PieceModel
from rillway.session import session_settings
from rillway.storage import materialize, scratch_folder

# Number of characters whose edges one task can aggregate in memory without falling back to sorting.
_CHARS_PER_TASK = 100_000
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(_CHARS_PER_TASK)
}


def segment_words(
    words: DataFrame, model: PieceModel, folder: str | None = None
) -> DataFrame:
    """Add the token ``ids`` of the best lattice path for each distinct pre-tokenized ``word``.

    The result is materialized under ``folder``.
    """
    spark, word = words.sparkSession, col("word")
    with scratch_folder(spark) as scratch, session_settings(
        spark, _HASH_AGGREGATE_CONF
    ):
        words = materialize(words, scratch)
        n_chars = words.agg(F.sum(length(word))).first()[0] or 0
        # Repartition by word before exploding so that grouping the edges needs no shuffle.
        lattices = _build_lattices(
            words.repartition(max(math.ceil(n_chars / _CHARS_PER_TASK), 1), word), model
        )
        best_ids = _bpe_token_ids() if model.is_bpe else _unigram_token_ids()
        ids = when(size("edges") == 0, _byte_fallback_ids(word, model)).otherwise(
            best_ids
        )
        return materialize(lattices.select(*words.columns, ids.alias("ids")), folder)


def _build_lattices(words: DataFrame, model: PieceModel) -> DataFrame:
    """Join each word's substrings, up to the maximum piece length, with the broadcast piece table.

    The model bounds the size of that table. Matches become the word's ``edges``, sorted by ``end``, then ``start``.
    """
    pieces = words.sparkSession.createDataFrame(model.table)
    word = col("word")
    start = col("start")
    end = col("end")
    min_start = greatest(end - max(map(len, model.ids)), lit(0))
    is_piece = col("piece").isNotNull()
    return (
        words.withColumn("end", explode(sequence(lit(1), length(word))))
        .withColumn("start", explode(sequence(min_start, end - 1)))
        .join(
            broadcast(pieces),
            word.substr(start + 1, end - start) == col("piece"),
            "left",
        )
        .where(is_piece | (end == 1))
        .withColumn("edge", when(is_piece, struct(end, start, *pieces.columns[1:])))
        .groupBy(*words.columns)
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )


def _unigram_token_ids() -> Column:
    """Return the ids of the path with the lowest total unigram cost, breaking ties by ids."""

    def extend_path(path: Column, edge: Column) -> Column:
        ids = array_append(path["ids"], edge["id"])
        return struct((path["cost"] + edge["cost"]).alias("cost"), ids.alias("ids"))

    def viterbi_step(paths: Column, end: Column) -> Column:
        incoming = F.filter("edges", lambda edge: edge["end"] == end)
        return array_append(
            paths,
            array_min(
                transform(
                    incoming, lambda edge: extend_path(paths[edge["start"]], edge)
                )
            ),
        )

    empty_path = struct(lit(0.0), array()).cast("struct<cost: double, ids: array<int>>")
    positions = sequence(lit(1), length("word"))
    return aggregate(
        positions,
        _nullable_singleton_array(empty_path),
        viterbi_step,
        lambda paths: element_at(paths, -1)["ids"],
    )


def _bpe_token_ids() -> Column:
    """Return the BPE token ids. The best path to a position ends in the longest piece that BPE produces there.

    Whether a merge applies is determined by the last piece on the best path to its split point. Spark copies
    the accumulator at every step, so the fold keeps one state per position and recovers the path by backtracking.
    """

    def try_edge(states: Column, edge: Column) -> Column:
        left_state = states[size(states) - edge["right_chars"]]
        is_best = (
            (size(states) == edge["end"])
            & (left_state >= edge["low"])
            & (left_state < edge["high"])
        )
        state = edge["state"] + edge["start"].cast("bigint") * PER_PLACE
        return when(is_best, array_append(states, state)).otherwise(states)

    def backtrack(states: Column) -> Column:
        def backtrack_step(path: Column, position: Column) -> Column:
            is_piece_start = (
                call_function("div", path[0] % PER_NUMBER, lit(PER_PLACE)) == position
            )
            return when(
                is_piece_start & (position > 0), array_prepend(path, states[position])
            ).otherwise(path)

        return aggregate(
            sequence(size(states) - 2, lit(0)),
            _nullable_singleton_array(element_at(states, -1)),
            backtrack_step,
        )

    path = aggregate(
        "edges", _nullable_singleton_array(lit(0).cast("bigint")), try_edge, backtrack
    )
    return transform(path, lambda state: (state % PER_PLACE).cast("int"))


def _nullable_singleton_array(value: Column) -> Column:
    """Return ``[value]``. The sliced-off null makes elements nullable, matching a fold's type after an append."""
    return F.slice(array(value, lit(None)), 1, 1)


def _byte_fallback_ids(word: Column, model: PieceModel) -> Column:
    byte_ids = expr(f"array({', '.join(map(str, model.byte_ids))})")
    hex_bytes = regexp_extract_all(F.hex(word), lit(".."), 0)
    return let(
        byte_ids,
        lambda ids: transform(
            hex_bytes, lambda byte: ids[conv(byte, 16, 10).cast("int")]
        ),
    )
