"""Helpers for running this library's Python code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillway.storage import StoragePath, new_work_folder


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    archive_name = f"{package_dir.name}-sources.zip"
    if not package_dir.is_dir() or any(
        path.endswith(archive_name) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = StoragePath(spark, new_work_folder(spark, "library")) / archive_name
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.qualified)


def map_batches(
    df: DataFrame,
    function: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
    **kwargs,
) -> DataFrame:
    """Apply ``function(batches, **kwargs)`` to the Arrow record batches of each partition."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(function, **kwargs), schema)
