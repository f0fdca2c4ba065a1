"""Running totals and maxima over groups of any size.

A window function sorts each group in a single task. To avoid that, rows are first range-partitioned into
chunks of roughly equal size. Windows run within each chunk and are combined with the aggregates of the
preceding chunks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from rillway.operators.joins import join_null_safe
from rillway.session import get_shuffle_partitions

CHUNK = "_chunk"
MIN_CHUNK_ROWS = 20_000
_CHUNKS_PER_PARTITION = 4
_PROBES_PER_CHUNK = 20
_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, excluding the current row.

    With no preceding rows, a sum is 0 and a maximum is null. The maximum of a struct that starts with the
    ``order_by`` columns is the previous row. ``rows`` is scanned several times and should be cheap to read.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    n_rows = rows.count()
    chunked = with_chunk_id(rows, [*keys, *order_by], n_rows).withColumns(
        {**sums, **maxima}
    )

    row_window = _preceding_window([*keys, CHUNK], order_by)
    running = chunked.withColumns(
        {name: agg_fn(name).over(row_window) for name, agg_fn in aggregates.items()}
    )
    running = running.withColumns({name: zeroifnull(name) for name in sums})
    if n_rows <= MIN_CHUNK_ROWS:
        return running.drop(CHUNK)

    # Only groups that cross a chunk boundary need a prefix aggregate, so this has fewer rows than chunks.
    chunk_window = _preceding_window(keys, [CHUNK])
    prefix_aggs = (
        chunked.groupBy(*keys, CHUNK)
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()])
        .select(
            *keys,
            CHUNK,
            count("*").over(chunk_window).alias("_earlier_chunks"),
            *[
                agg_fn(name).over(chunk_window).alias(f"_carried_{name}")
                for name, agg_fn in aggregates.items()
            ],
        )
        .where(col("_earlier_chunks") > 0)
    )
    return join_null_safe(
        running, broadcast(prefix_aggs), [*keys, CHUNK], "left"
    ).select(
        *rows.columns,
        *[(col(name) + zeroifnull(f"_carried_{name}")).alias(name) for name in sums],
        *[greatest(name, f"_carried_{name}").alias(name) for name in maxima],
    )


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_chunk_id(rows: DataFrame, order_by: Sequence[str], n_rows: int) -> DataFrame:
    """Add a :data:`CHUNK` column that is non-decreasing along ``order_by`` and stable across retries.

    Chunk boundaries come from a small random sample. They affect load balance, never the result.
    """
    max_chunks = get_shuffle_partitions(rows.sparkSession) * _CHUNKS_PER_PARTITION
    n_chunks = min(math.ceil(n_rows / MIN_CHUNK_ROWS), max_chunks)
    chunked = rows.withColumn(CHUNK, lit(0))
    if n_chunks <= 1:
        return chunked

    sort_key = struct(*order_by)
    sample_size = min(n_chunks * _PROBES_PER_CHUNK, n_rows)
    sample = rows.select(*order_by).sample(sample_size / n_rows, seed=0)
    stride = sample_size // n_chunks
    quantiles = F.filter(
        sort_array(collect_list(sort_key)), lambda _, index: (index + 1) % stride == 0
    )
    bounds_json, n_bounds = sample.agg(
        to_json(quantiles, _EXACT_TIMES), size(quantiles)
    ).first()
    bounds = sort_array(
        from_json(lit(bounds_json), ArrayType(sample.schema), _EXACT_TIMES)
    )

    # Binary search, one bit at a time, for the number of boundaries at or before the row.
    for bit in reversed(range(n_bounds.bit_length())):
        candidate_id = col(CHUNK) + (1 << bit)
        bound_reached = get(bounds, candidate_id - 1) <= sort_key
        chunked = chunked.withColumn(
            CHUNK, when(bound_reached, candidate_id).otherwise(col(CHUNK))
        )
    return chunked
