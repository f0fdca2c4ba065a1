"""Compact the small files written by a streaming query into fewer, larger files."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    pmod,
    regexp_extract,
    struct,
)

from rillway.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from rillway.sinks.plain_table import PlainTable
from rillway.storage import StoragePath


def compact_archive(
    spark: SparkSession, archive: str, file_bytes: int = 128 << 20
) -> list[date]:
    """Compact the ``msg_date`` partitions of a Parquet message archive into files of about ``file_bytes``.

    Skips the latest partition, which may still be receiving writes, and partitions with no new files since
    their last compaction. The original small files are moved aside, and an interrupted run is safe to retry.
    Returns the dates of the rewritten partitions.
    """
    root = StoragePath(spark, archive)
    table = PlainTable(spark, archive, ["msg_date"])
    if (root / "_spark_metadata").exists():
        raise ValueError(
            f"readers of {archive} go by the log of Spark's file sink, which names the small files"
        )

    def get_marker_path(msg_date: date, n_files: int) -> StoragePath:
        return root / f"msg_date={msg_date}" / f"_compacted-into-{n_files}"

    target_counts = {
        msg_date: math.ceil(n_bytes / file_bytes)
        for msg_date, n_files, n_bytes in sorted(
            get_file_stats_by_date(spark, archive).dropna().collect()
        )[:-1]
        if n_files > math.ceil(n_bytes / file_bytes)
        and not get_marker_path(msg_date, n_files).exists()
    }
    if target_counts:
        messages = (
            spark.read.option("mergeSchema", True)
            .parquet(archive)
            .where(col("msg_date").isin(*target_counts))
        )
        table.overwrite_partitions(
            _repartition_by_output_file(messages, target_counts), balance=False
        )
        for msg_date, n_files, _ in (
            get_file_stats_by_date(spark, archive)
            .where(col("msg_date").isin(*target_counts))
            .collect()
        ):
            get_marker_path(msg_date, n_files).write_text("")
    return list(target_counts)


def get_file_stats_by_date(spark: SparkSession, archive: str) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` per ``msg_date`` partition, using only the archive's file listing."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(archive)
    )
    msg_date = (
        regexp_extract("path", "/msg_date=([^/]*)/[^/]*$", 1)
        .try_cast("date")
        .alias("msg_date")
    )
    return files_df.groupBy(msg_date).agg(
        count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def _repartition_by_output_file(
    messages: DataFrame, n_files_by_date: dict[date, int]
) -> DataFrame:
    map_entries, n_partitions = [], 0
    for msg_date, n_files in n_files_by_date.items():
        map_entries += lit(msg_date), struct(
            lit(n_partitions).alias("first"), lit(n_files).alias("count")
        )
        n_partitions += n_files
    partition_range = create_map(*map_entries)[col("msg_date")]
    partition_id = partition_range["first"] + pmod(
        F.hash(*POSITION_COLUMNS), partition_range["count"]
    )
    return messages.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "msg_date", *ARRIVAL_ORDER
    )
