"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from rillway.operators.rows import count_by, union_all


def profile(
    df: DataFrame, count_cols: Sequence[str], range_cols: Sequence[str]
) -> DataFrame:
    """Return one row with non-null counts (``count_<column>``), ``min_<column>`` and ``max_<column>``."""
    return df.agg(
        *[count(name).alias(f"count_{name}") for name in count_cols],
        *_min_max_aggregates(range_cols),
    )


def profile_by_group(
    df: DataFrame, group_col: str, key: str, range_cols: Sequence[str]
) -> DataFrame:
    """Profile each group and add a grand total row, flagged by ``is_total``, even for empty input.

    Reports the row count (``count_by_<group_col>``), non-null key count (``count_<key>``), distinct key
    count (``distinct_<key>s``), and the minimum and maximum of each column in ``range_cols``.
    """
    aggregates = [
        count("*").alias(f"count_by_{group_col}"),
        count(key).alias(f"count_{key}"),
        count_distinct(key).alias(f"distinct_{key}s"),
        *_min_max_aggregates(range_cols),
    ]
    grouped_df = (
        df.groupBy(group_col).agg(*aggregates).select(lit(False).alias("is_total"), "*")
    )
    total_df = df.agg(*aggregates).withColumn("is_total", lit(True))
    return grouped_df.unionByName(total_df, allowMissingColumns=True)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return non-null, null and distinct counts per column, plus empty count and max length for strings.

    All columns are profiled in one scan and one large shuffle, keyed on column name and value. Values keep
    their original data type to preserve comparison semantics.
    """
    data_types = dict.fromkeys([StringType(), *[field.dataType for field in df.schema]])
    value_cols = {
        data_type: f"_value_{index}" for index, data_type in enumerate(data_types)
    }

    def build_unpivot_struct(field: StructField) -> Column:
        values = [
            (
                col(field.name)
                if data_type == field.dataType
                else lit(None).cast(data_type)
            ).alias(value_col)
            for data_type, value_col in value_cols.items()
        ]
        is_not_null = col(field.name).isNotNull().alias("_filled")
        return struct(lit(field.name).alias("column_name"), is_not_null, *values)

    unpivoted_df = df.select(inline(array(*map(build_unpivot_struct, df.schema))))
    placeholders_df = df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(df.columns)).alias("column_name"),
        lit(False).alias("_filled"),
        *[
            lit(None).cast(data_type).alias(value_col)
            for data_type, value_col in value_cols.items()
        ],
        lit(0).alias("_rows"),
    )
    is_not_null = col("_filled")
    length = F.length(value_cols[StringType()])
    is_string = col("column_name").isin(
        [f.name for f in df.schema if f.dataType == StringType()]
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("_rows")).otherwise(0))

    return (
        union_all(
            count_by(unpivoted_df, unpivoted_df.columns, "_rows"), placeholders_df
        )
        .groupBy("column_name")
        .agg(
            count_rows_where(is_not_null).alias("n_filled"),
            count_rows_where(~is_not_null).alias("n_null"),
            count_if(is_not_null).alias("n_distinct"),
            when(is_string, count_rows_where(length == 0)).alias("n_empty"),
            F.max(length).alias("max_length"),
        )
    )


def _min_max_aggregates(columns: Sequence[str]) -> list[Column]:
    return [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
