"""Recorded tables and the schedules for replaying them through streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import greatest, unix_micros

from rillway import schemas
from rillway.functions.times import (
    DAY,
    HALF_DAY,
    timestamp_literal,
    period_start,
    shift_timestamp,
)
from rillway.operators.joins import estimate_size_bytes
from rillway.session import get_shuffle_partitions
from rillway.sinks.append_table import AppendTable
from rillway.sources.files import read_table
from rillway.sources.replay import (
    Replay,
    StartJob,
    split_into_equal_steps,
    play,
    collect_steps,
)
from rillway.sources.topics import ALL_TOPICS, Subscription, stream_topics
from rillway.storage import new_work_folder

# End of the recording. Jobs that run over it treat this as the current time.
RECORDING_END = datetime(2024, 1, 31, tzinfo=UTC)

# Each table is stored in the Parquet file or directory <name>.parquet.
TABLES = {
    "user_topic": schemas.MESSAGE,
    "sale_topic": schemas.MESSAGE,
    "text_topics": schemas.MESSAGE,
    "user_files": schemas.USER_FILE_ROW,
    "user_updates": schemas.USER_CORRECTION,
    "user_changes": schemas.USER_CHANGE,
    "stored_counts": schemas.DAILY_COUNTS,
    "progress_log": schemas.PROGRESS_EVENT,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a recorded table in full."""
    return read_table(spark, table_path(data_dir, table_name), TABLES[table_name])


@dataclass(frozen=True)
class ReplaySchedule:
    """Controls how a recording is split into batches, and whether the job must ``restart`` after each.

    If ``period`` is set, there is one batch per period of arrival time, and all rows that arrived before
    ``backlog_until`` form the first batch. Otherwise a batch has about ``bytes_per_partition`` per shuffle
    partition, which keeps caches small and limits reprocessing after a failure.

    Replaying multiple batches in arrival order requires a copy of the table. With ``in_any_order``, batches
    are read in place.
    """

    period: timedelta | None = None
    restart: bool = False
    backlog_until: datetime | None = None
    bytes_per_partition: int = 1 << 30
    in_any_order: bool = False


# For results that depend on batch boundaries.
DAILY = ReplaySchedule(DAY)
HALF_DAILY = ReplaySchedule(HALF_DAY)
# For results that depend only on arrival order, and for order-independent results, respectively.
IN_ORDER = ReplaySchedule()
IN_ANY_ORDER = ReplaySchedule(in_any_order=True)
CATCH_UP_AND_RESUME = ReplaySchedule(
    DAY, restart=True, backlog_until=RECORDING_END - DAY
)


class Backfill:
    """One run of streaming jobs over a recording, with its own inputs and a new working directory."""

    def __init__(self, spark: SparkSession, data_dir: str, pace: ReplaySchedule):
        self._spark = spark
        self._data_dir = data_dir
        self._pace = pace
        self._folder = new_work_folder(spark, "backfill")
        self._batch_bytes = pace.bytes_per_partition * get_shuffle_partitions(spark)
        self._replays: list[Replay] = []
        self.checkpoint, self.output = self.path("checkpoint"), self.path("output")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def in_steps(self, df: DataFrame, step: Column) -> str:
        """Register ``df`` for replay in ascending order of ``step`` and return the source path."""
        self._replays.append(Replay(df, step))
        return self._replays[-1].path

    def paced(
        self, table_name: str, time_col: str, columns: Sequence[str] = ("*",)
    ) -> str:
        """Return the source path for replaying a table by ``time_col`` on this run's schedule.

        If the table has to be copied, the copy contains only ``columns``.
        """
        df = table(self._spark, self._data_dir, table_name)
        if self._pace.period is not None:
            last_backlog_period = shift_timestamp(
                timestamp_literal(self._pace.backlog_until), -self._pace.period
            )
            step = unix_micros(
                greatest(period_start(time_col, self._pace.period), last_backlog_period)
            )
        else:
            n_batches = min(
                math.ceil(estimate_size_bytes(df) / self._batch_bytes),
                len(df.inputFiles()),
            )
            if self._pace.in_any_order or n_batches <= 1:
                return table_path(self._data_dir, table_name)
            step = split_into_equal_steps(df, unix_micros(time_col), n_batches)
        return self.in_steps(df.select(*columns), step)

    def messages(
        self,
        table_name: str,
        subscription: Subscription = ALL_TOPICS,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Read a message table as a stream. Columns not listed in ``columns`` may be null."""
        if self._pace.in_any_order:
            subscription = replace(subscription, batch_size=self._batch_bytes)
        return stream_topics(
            self._spark,
            self.paced(table_name, "msg_ts", columns),
            subscription,
            self.checkpoint,
        )

    def steps(self) -> list[int]:
        """Return the replay steps of the inputs registered so far. :meth:`paced` uses epoch microseconds."""
        return collect_steps(self._replays)

    def play(
        self, *jobs: StartJob, after_step: Callable[[], object] | None = None
    ) -> None:
        """Start the jobs, replay all of their input, and stop them."""
        play(self._replays, *jobs, restart=self._pace.restart, after_step=after_step)

    def appended(self, table_name: str = "output", numbered: bool = False) -> DataFrame:
        """Read the rows that a job appended to the table at ``path(table_name)``."""
        return AppendTable(self._spark, self.path(table_name)).read(numbered=numbered)
