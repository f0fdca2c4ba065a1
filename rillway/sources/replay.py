"""Replay historical data through streaming jobs in its original arrival order.

A job's output can depend on micro-batch boundaries: for example, whether a record is late depends on earlier
batches. A backfill therefore replays a table one step at a time. Each step is a directory with any number of
files, written in parallel and moved into the stream's source directory with a single rename.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    count,
    floor,
    lit,
    percentile_approx,
    pmod,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from rillway.storage import StoragePath, new_work_folder

# Payloads are expensive to parse relative to their size on disk. Target this many files per core, subject
# to a minimum row count per file, so that a single step can use the whole cluster.
_FILES_PER_CORE = 12
_MIN_FILE_ROWS = 10_000

# Starts a job, or returns None to be retried after the next step.
StartJob = Callable[[], StreamingQuery | None]


class Replay:
    """A staged copy of ``rows``, published to ``path`` in ascending order of the numeric ``step`` column."""

    def __init__(self, rows: DataFrame, step: Column):
        work_dir = StoragePath(
            rows.sparkSession, new_work_folder(rows.sparkSession, "replay")
        )
        self._held = work_dir / "held"
        self._released = work_dir / "released"
        self._no_rows = rows.limit(0)
        n_files = rows.sparkSession.sparkContext.defaultParallelism * _FILES_PER_CORE
        rows_per_file = max(rows.count() // n_files, _MIN_FILE_ROWS)
        writer = rows.withColumn("step", step).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(self._held.uri, partitionBy="step")
        self._released.make_folder()
        self.path = (self._released / "step=*").uri
        self.steps = self._held.numbered("step")
        self._pending = deque(self.steps)

    def release(self, step: int) -> None:
        """Publish all steps up to and including ``step``, or an empty table if there is no data yet."""
        while self._pending and self._pending[0] <= step:
            partition_name = f"step={self._pending.popleft()}"
            (self._held / partition_name).move_to(self._released / partition_name)
        if len(self._pending) == len(self.steps) and not self._released.names():
            self._no_rows.write.parquet((self._released / f"step={step}").uri)


def split_into_equal_steps(rows: DataFrame, order_col: Column, n_steps: int) -> Column:
    """Bucket ``rows`` into steps by approximate quantiles of ``order_col``, each labeled with its lower bound."""
    percentiles = [i / n_steps for i in range(1, n_steps)]
    min_value, boundaries = rows.agg(
        F.min(order_col), percentile_approx(order_col, percentiles)
    ).first()
    lower_bounds = array(
        *[lit(bound).cast("bigint") for bound in (min_value, *(boundaries or []))]
    )
    return array_max(F.filter(lower_bounds, lambda bound: bound <= order_col))


def collect_steps(replays: Sequence[Replay]) -> list[int]:
    """Return the sorted distinct steps of all replays, defaulting to ``[0]`` so jobs run on empty input."""
    return sorted({step for replay in replays for step in replay.steps}) or [0]


def play(
    replays: Sequence[Replay],
    *jobs: StartJob,
    restart: bool = False,
    after_step: Callable[[], object] | None = None,
) -> None:
    """Publish the replays step by step, wait for each job in order to process each step, then stop the jobs.

    If ``restart`` is set, the jobs are stopped after every step and resume from their checkpoints.
    """
    steps = collect_steps(replays)
    step_groups = [[step] for step in steps] if restart else [steps]
    for step_group in step_groups:
        queries: list[StreamingQuery | None] = [None] * len(jobs)
        try:
            for step in step_group:
                for replay in replays:
                    replay.release(step)
                for i, start_job in enumerate(jobs):
                    queries[i] = queries[i] or start_job()
                    if queries[i]:
                        queries[i].processAllAvailable()
                if after_step:
                    after_step()
        finally:
            for query in filter(None, queries):
                query.stop()


def repartition_by_hour(messages: DataFrame) -> DataFrame:
    """Repartition by topic partition and hour of day, so a date-partitioned write produces hourly files."""
    partitions = sorted(messages.agg(collect_set("msg_partition")).first()[0]) or [0]
    partition_index = array_position(lit(partitions), col("msg_partition")) - 1
    hour = pmod(floor(unix_seconds("msg_ts") / 3600), 24)
    return messages.repartitionById(
        24 * len(partitions), (24 * partition_index + hour).cast("int")
    )


def list_source_files(rows: DataFrame) -> DataFrame:
    """Return the last ``modified`` time and row count (``n_rows``) for each ``file_id`` in compacted data."""
    return rows.groupBy("file_id").agg(
        F.max("file_mtime").alias("modified"), count("*").alias("n_rows")
    )


def restore_files(rows: DataFrame) -> str:
    """Split compacted data back into one file per ``file_id`` and return a glob that matches the files.

    Each file has a single writer, as the original did. Spark orders files only by modification time, so
    ties are broken by spacing them one second apart in ``file_id`` order.
    """
    work_dir = StoragePath(
        rows.sparkSession, new_work_folder(rows.sparkSession, "files")
    )
    partitioned_df = rows.withColumn("file", col("file_id")).repartition("file")
    partitioned_df.write.parquet(work_dir.uri, partitionBy="file")
    files = sorted(
        list_source_files(rows).select(unix_micros("modified"), "file_id").collect()
    )
    if not files:
        rows.write.parquet((work_dir / "file=none").uri)
    mtime_millis = 0
    for source_mtime_micros, file_id in files:
        mtime_millis = max(source_mtime_micros // 1000, mtime_millis + 1000)
        partition_dir = work_dir / f"file={file_id}"
        for file_name in partition_dir.names():
            (partition_dir / file_name).set_modified(mtime_millis)
    return (work_dir / "file=*").uri
