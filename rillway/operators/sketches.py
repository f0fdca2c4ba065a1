"""HyperLogLog sketches and Bloom filters for large key sets."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rillway.functions.times import period_start, shift_timestamp
from rillway.operators.joins import enrich
from rillway.operators.windows import covering_windows

# 2^15 registers: at most 32 KB per sketch, with a standard error of 0.6 percent.
_REGISTER_BITS = 15

# A block of the Bloom filter has eight 64-bit words, and a key sets one bit in each. At 24 keys per block
# the filter takes three bytes per key and has a false positive rate of about 1 in 4,000.
_BLOOM_WORD_COLUMNS = tuple(f"_word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 24


def distinct_sketch(key: Column | str) -> Column:
    """Aggregate the distinct values of ``key`` into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(key, _REGISTER_BITS)


def build_slot_sketches(
    df: DataFrame, key: str, time_col: str, slot_duration: timedelta
) -> DataFrame:
    """Return ``slot_start``, the exact ``n_rows`` and a ``sketch`` of the distinct keys per time slot."""
    return df.groupBy(period_start(time_col, slot_duration).alias("slot_start")).agg(
        count("*").alias("n_rows"), distinct_sketch(key).alias("sketch")
    )


def estimate_trailing_distinct(
    sketches_df: DataFrame, slot_duration: timedelta, lookback: timedelta
) -> DataFrame:
    """Return ``n_rows`` and estimated ``n_keys`` over the ``lookback`` before each slot's end (``as_of``)."""
    as_of = col("as_of")
    return (
        sketches_df.withColumn(
            "_window_start",
            explode(covering_windows("slot_start", lookback, slot_duration)),
        )
        .withColumn("as_of", shift_timestamp("_window_start", lookback))
        .groupBy(as_of)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_keys"),
            F.max("slot_start").alias("_last_slot"),
        )
        .where(shift_timestamp("_last_slot", slot_duration) == as_of)
        .drop("_last_slot")
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a split-block Bloom filter of the non-null values of ``key``, with one row per block.

    The filter is a DataFrame, so it is built and probed in parallel and need not fit in one machine's memory.
    """
    keys_df = df.select(key).dropna()
    n_keys = keys_df.agg(hll_sketch_estimate(distinct_sketch(xxhash64(key)))).first()[0]
    n_blocks = n_keys // _KEYS_PER_BLOCK + 1
    words = [
        bit_or(mask).alias(word_col) for word_col, mask in _bloom_bit_masks(key).items()
    ]
    blocks_df = keys_df.groupBy(_block(key, n_blocks).alias("_block")).agg(*words)
    return blocks_df.withColumn("n_blocks", lit(n_blocks).cast("bigint"))


def filter_definitely_absent(df: DataFrame, key: str, bloom_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is definitely not in the Bloom filter.

    The key must have the same data type as the column the filter was built from.
    """
    first_block = bloom_df.select("n_blocks").first()
    if first_block is None:
        return df
    with_block_df = df.withColumn("_block", _block(key, first_block.n_blocks))
    probed_df = enrich(
        with_block_df, bloom_df.drop("n_blocks"), ["_block"], found="_block_in_use"
    )
    bits_set = [
        col(word_col).bitwiseAND(mask) != 0
        for word_col, mask in _bloom_bit_masks(key).items()
    ]
    return probed_df.where(~reduce(and_, bits_set, col("_block_in_use"))).select(
        *df.columns
    )


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), n_blocks)


def _bloom_bit_masks(key: str) -> dict[str, Column]:
    """Return a single-bit mask per word, each chosen by six bits of a hash independent of the block hash."""
    bit_hash = xxhash64(lit("bits"), key)
    one = lit(1).cast("bigint")
    return {
        word_col: call_function(
            "shiftleft", one, shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        for index, word_col in enumerate(_BLOOM_WORD_COLUMNS)
    }
