"""Parquet datasets that are bucketed and sorted by key, so joins on the key do not shuffle them."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rillway.session import get_shuffle_partitions
from rillway.storage import StoragePath, new_work_folder


def write_bucketed(
    df: DataFrame, path: StoragePath, keys: Sequence[str], n_buckets: int
) -> None:
    """Write a new bucketed dataset. Repartition ``df`` first: each task writes one file per bucket it has rows for."""
    with _temporary_table(path.spark) as table:
        df.write.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
            table, "parquet", path=path.qualified
        )


def read_bucketed(
    path: StoragePath, schema_ddl: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read a dataset written by :func:`write_bucketed`, given its schema as a DDL string."""
    quoted_keys = ", ".join(f"`{key}`" for key in keys)
    location = re.sub(r"(['\\])", r"\\\1", path.qualified)
    with _temporary_table(path.spark) as table:
        path.spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY ({quoted_keys}) SORTED BY ({quoted_keys}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return path.spark.table(table)


def materialize_in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`rillway.storage.materialize`, but bucketed by ``key``. Expects few distinct keys per partition."""
    path = StoragePath(df.sparkSession, new_work_folder(df.sparkSession, "buckets"))
    n_buckets = get_shuffle_partitions(df.sparkSession)
    write_bucketed(df, path, [key], n_buckets)
    return read_bucketed(path, df.schema.toNullable().toDDL(), [key], n_buckets)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. Dropping an external table keeps its files.
    """
    table = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
