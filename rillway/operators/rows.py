"""Helpers to union, split, count and preview rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, lit, row_number


def union_all(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and skipping ``None`` inputs."""
    return reduce(
        lambda acc, df: acc.unionByName(df), [df for df in dfs if df is not None]
    )


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_col: str = "source"
) -> DataFrame:
    """Union DataFrames, adding each one's label in a leading ``label_col`` column."""
    return union_all(
        *[
            df.select(lit(label).alias(label_col), "*")
            for label, df in dfs_by_label.items()
        ]
    )


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows where ``condition`` is true and rows where it is false or null."""
    is_match = coalesce(condition, lit(False))
    return df.where(condition), df.where(~is_match)


def count_by(df: DataFrame, keys: Sequence[Column | str], output_col: str) -> DataFrame:
    """Count rows per key as ``output_col``. Null and empty keys are separate groups."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def preview(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, numbered from 1 in ``row_no``.

    Each task emits only its local top ``limit`` rows.
    """
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows sorted by ``order_by``, numbered from 1 in ``rank_no``.

    Spark applies the limit in every task before the shuffle, so no task receives a large group in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= limit)
