"""Writers for plain JSON and Parquet datasets that other tools can read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default format would truncate timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# Timestamps in partition paths must not depend on the writer's session time zone.
_UTC_PARTITION_OPTIONS = {"timeZone": "UTC"}


def export_json(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write lossless UTF-8 JSON Lines, failing if ``path`` exists. ``files`` sets the number of output files."""
    output_df = df if files is None else df.repartition(files)
    output_df.write.mode("errorifexists").options(
        **_LOSSLESS_JSON_OPTIONS, ignoreNullFields=False
    ).json(path)


def read_json_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`export_json`. A malformed record fails the read rather than becoming nulls."""
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_JSON_OPTIONS, mode="FAILFAST")
        .json(path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table, failing if ``path`` exists, and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], balance: bool = True
) -> None:
    """Write a new partitioned table. ``balance`` rebalances each partition into a few evenly sized files."""
    output_df = df.hint("rebalance", *partition_by) if balance and partition_by else df
    output_df.write.options(**_UTC_PARTITION_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, partitions: Sequence[str] = ()
) -> DataFrame:
    """Read a partitioned table, or only the given ``partitions``, with the types and column order of ``schema``."""
    reader = spark.read.schema(schema).options(**_UTC_PARTITION_OPTIONS)
    if not partitions:
        return reader.parquet(path).select(*schema.names)
    return (
        reader.option("basePath", path)
        .parquet(*[f"{path}/{partition}" for partition in partitions])
        .select(*schema.names)
    )


def write_routes(
    df: DataFrame, path: str, route: Column, partition_col: str
) -> DataFrame:
    """Route each row to the table ``<path>/<partition_col>=<route>`` in a single pass, and read all rows back."""
    routed_df = df.withColumn(partition_col, route)
    routed_df.write.partitionBy(partition_col).parquet(path)
    return read_partitioned(df.sparkSession, path, routed_df.schema)
