"""Batch and streaming readers for Parquet files and directories."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, xxhash64
from pyspark.sql.types import StructType

from rillway.schemas import FILE_METADATA
from rillway.storage import StoragePath

UNLIMITED_FILE_AGE = timedelta(days=36_500)


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. An explicit ``schema`` skips schema inference and widens narrower numeric types."""
    if schema is None:
        return spark.read.parquet(path)
    return _select_schema_columns(spark.read.schema(schema).parquet(path), schema)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    latest_first: bool = False,
    max_file_age: timedelta = UNLIMITED_FILE_AGE,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, directory or glob, reading each file once in modification time order.

    Each micro-batch reads all new files unless limited by ``files_per_batch`` or ``bytes_per_batch``. Spark
    tracks the names of files within ``max_file_age`` of the latest file, and ignores older files unless a
    batch limit is combined with ``latest_first``.
    """
    location = StoragePath(spark, path)
    if location.is_file():
        # The file stream source rejects a single file path, but accepts a glob that matches only that file.
        path = (location.parent / f"{{{location.name}}}").uri
    reader = spark.readStream.schema(schema).options(
        latestFirst=latest_first, maxFileAge=f"{int(max_file_age.total_seconds())}s"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return _select_schema_columns(reader.parquet(path), schema)


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory, prepending ``file_id``, ``file_row`` and ``file_mtime`` to the ``schema`` columns.

    Compacted files may already store these metadata columns. Otherwise they default to a hash of the file
    path, the row index within the file, and the file's modification time.
    """
    return _with_file_metadata(
        read_table(spark, path, _schema_with_file_metadata(schema)), schema
    )


def read_files(
    spark: SparkSession, uris: Iterable[str], schema: StructType
) -> DataFrame:
    """Read specific URIs returned by ``inputFiles``, with the same columns as :func:`read_folder`."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return _with_file_metadata(
        spark.read.schema(_schema_with_file_metadata(schema)).parquet(*escaped_paths),
        schema,
    )


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    latest_first: bool = False,
) -> DataFrame:
    """Stream a directory, with the same columns as :func:`read_folder`."""
    return _with_file_metadata(
        stream_table(
            spark,
            path,
            _schema_with_file_metadata(schema),
            files_per_batch,
            latest_first,
        ),
        schema,
    )


def _select_schema_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the ``schema`` columns in order, since Spark puts partition columns last, declared or not."""
    return df if df.columns == schema.names else df.select(*schema.names)


def _schema_with_file_metadata(schema: StructType) -> StructType:
    return StructType([*FILE_METADATA.fields, *schema.fields])


def _with_file_metadata(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        coalesce("file_id", xxhash64("_metadata.file_path")).alias("file_id"),
        coalesce("file_row", "_metadata.row_index").alias("file_row"),
        coalesce("file_mtime", "_metadata.file_modification_time").alias("file_mtime"),
        *schema.names,
    )
