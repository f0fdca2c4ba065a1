"""Find the frequent values (heavy hitters) of a column in a single pass with bounded memory."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# A sketch with m counters overestimates by at most 3.5 / m of the total row count.
_COUNTERS_PER_ERROR = 3.5
_MAX_COUNTERS = 1_000_000
# Per-task sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, value: Column, min_support: float, max_error: float
) -> DataFrame:
    """Return ``value``, ``estimate`` and ``total`` for values in at least a ``min_support`` fraction of rows.

    ``total`` is the exact row count. ``estimate`` is never below the true count and exceeds it by at most
    ``max_error * total``, so values less than ``max_error`` below ``min_support`` may be false positives.
    """
    n_counters = math.ceil(_COUNTERS_PER_ERROR / max_error)
    if n_counters > _MAX_COUNTERS:
        raise ValueError(
            f"max_error must be at least {_COUNTERS_PER_ERROR / _MAX_COUNTERS}"
        )
    max_values = min(math.ceil(1 / (min_support - max_error)), n_counters)
    sketches = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", value, lit(n_counters)).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Group by a constant so empty input yields no rows. A global aggregate would fail on zero sketches.
    merged = sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), lit(n_counters)).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(max_values))
    return merged.select(inline(top_k).alias("value", "estimate"), "total").where(
        col("estimate") >= col("total") * lit(Decimal(f"{min_support:.12f}"))
    )
