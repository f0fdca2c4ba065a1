"""State for batch handlers, stored as tables in the streaming query's checkpoint.

Covers cases that Spark's state store cannot: running totals after a stateful operator, rows buffered for a
join, and expiring rows. Each batch starts from the previous batch's state, so replaying it is idempotent.
Files written by the current run are deleted once they are no longer needed for a replay.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, unix_micros

from rillway.functions.times import (
    to_epoch_micros,
    from_epoch_micros,
    timestamp_literal,
)
from rillway.operators.rows import union_all
from rillway.sinks.append_table import AppendTable, Batch
from rillway.storage import TempPath, StoragePath, staged


def earliest_time(df: DataFrame, time_column: str) -> datetime | None:
    """Return the minimum of ``time_column``, or ``None`` if it has no non-null values."""
    return from_epoch_micros(df.agg(unix_micros(F.min(time_column))).first()[0])


def latest_time(df: DataFrame, time_column: str) -> datetime | None:
    """Return the maximum of ``time_column``, or ``None`` if it has no non-null values."""
    return from_epoch_micros(df.agg(unix_micros(F.max(time_column))).first()[0])


class ValueState:
    """A small JSON value that every batch saves for the next. Reads and writes do not trigger a Spark job."""

    def __init__(
        self, spark: SparkSession, checkpoint: str, name: str, initial: Any = None
    ):
        self._folder = StoragePath(spark, f"{checkpoint}/values/{name}")
        self._initial = initial
        self._own_files: deque[TempPath] = deque()

    def received(self, batch: Batch) -> Any:
        if batch.batch_id == 0:
            return self._initial
        return json.loads((self._folder / str(batch.batch_id - 1)).read_text())

    def hand_on(self, value: Any, batch: Batch) -> None:
        target = self._folder / str(batch.batch_id)
        if not target.exists():
            with staged(target) as file:
                file.write_text(json.dumps(value))
            self._own_files.append(file)
        if len(self._own_files) > 2:
            self._own_files.popleft().remove()


class MaxTimestampState:
    """Tracks the maximum timestamp seen across batches."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._micros = ValueState(spark, checkpoint, "clock")

    def advance(
        self, batch_max: datetime | None, batch: Batch
    ) -> tuple[datetime | None, datetime | None]:
        """Update the running maximum with ``batch_max`` and return its previous and new values."""
        previous_max = from_epoch_micros(self._micros.received(batch))
        new_max = max(filter(None, (previous_max, batch_max)), default=None)
        self._micros.hand_on(new_max and to_epoch_micros(new_max), batch)
        return previous_max, new_max


class DataFrameState:
    """A DataFrame snapshot persisted across batches. Each batch may replace it or leave it unchanged."""

    def __init__(self, spark: SparkSession, checkpoint: str, name: str):
        self._table = AppendTable(spark, f"{checkpoint}/tables/{name}")
        self._own_folders: deque[TempPath] = deque()

    def received(self, batch: Batch) -> DataFrame | None:
        """Return the latest snapshot saved before this batch, or ``None`` if there is none."""
        earlier_ids = [
            batch_id for batch_id in self._table.numbers() if batch_id < batch.batch_id
        ]
        return self._table.read(earlier_ids[-1:]) if earlier_ids else None

    def hand_on(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Save ``df`` for the next batch and return the stored snapshot."""
        if not self._table.has(batch.batch_id):
            self._own_folders.append(self._table.write(df, batch.batch_id, batch))
        if len(self._own_folders) > 2:
            self._own_folders.popleft().remove()
        return self._table.read([batch.batch_id])

    def latest(self) -> DataFrame:
        """Return the most recent snapshot."""
        return self._table.read(self._table.numbers()[-1:] or None)


class ExpiringRowState:
    """Retains rows until an advancing cutoff passes their ``time_column``.

    Each batch writes its rows to one folder, which is evicted once all of its rows have expired.
    To keep a short trigger interval from accumulating folders, a batch that finds ``max_folders`` of them
    compacts the smaller half into its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        name: str,
        time_column: str,
        max_folders: int = 30,
    ):
        self._table = AppendTable(spark, f"{checkpoint}/tables/{name}")
        self._time = time_column
        # One entry per active folder: [row count, maximum timestamp, batch ID].
        self._listing = ValueState(spark, checkpoint, name, initial=[])
        self._max_folders = max_folders
        self._own_folders: dict[int, TempPath] = {}

    def received(self, batch: Batch) -> DataFrame | None:
        """Return the rows retained after the previous batch, or ``None``. May include expired rows."""
        batch_ids = [batch_id for _, _, batch_id in self._listing.received(batch)]
        return self._table.read(batch_ids) if batch_ids else None

    def add(
        self,
        df: DataFrame,
        n_rows: int,
        max_time: datetime | None,
        cutoff: datetime,
        batch: Batch,
    ) -> None:
        """Save the rows of ``df`` that are at or after ``cutoff``. Must be called for every batch.

        ``n_rows`` and ``max_time`` are upper bounds on the row count and timestamps.
        """
        previous_folders = self._listing.received(batch)
        is_live = col(self._time) >= timestamp_literal(cutoff)
        folders = sorted(
            folder
            for folder in previous_folders
            if folder[1] >= to_epoch_micros(cutoff)
        )
        if max_time is not None and max_time >= cutoff:
            max_micros = to_epoch_micros(max_time)
            if len(folders) >= self._max_folders:
                row_counts, folder_max_micros, batch_ids = zip(
                    *folders[: len(folders) // 2 + 1]
                )
                df, folders = (
                    union_all(df, self._table.read(batch_ids)),
                    folders[len(batch_ids) :],
                )
                n_rows = n_rows + sum(row_counts)
                max_micros = max(max_micros, *folder_max_micros)
            if not self._table.has(batch.batch_id):
                self._own_folders[batch.batch_id] = self._table.write(
                    df.where(is_live), batch.batch_id, batch
                )
            folders.append([n_rows, max_micros, batch.batch_id])
        self._listing.hand_on(folders, batch)
        for batch_id in self._own_folders.keys() - {
            batch_id for _, _, batch_id in [*previous_folders, *folders]
        }:
            self._own_folders.pop(batch_id).remove()


class RunningTotals:
    """Running sums per key across batches. Intended for results much smaller than the input."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._totals = DataFrameState(spark, checkpoint, "totals")

    def add(
        self, increments_df: DataFrame, keys: Sequence[str], batch: Batch
    ) -> DataFrame:
        """Add each non-key column of ``increments_df`` to its total and return the totals of the updated keys."""
        previous_df = self._totals.received(batch)
        combined_df = union_all(
            increments_df.withColumn("_touched", lit(True)),
            (
                None
                if previous_df is None
                else previous_df.withColumn("_touched", lit(False))
            ),
        )
        sums = [
            F.sum(name).alias(name)
            for name in increments_df.columns
            if name not in keys
        ]
        totals_df = combined_df.groupBy(*keys).agg(
            *sums, bool_or("_touched").alias("_touched")
        )
        return self._totals.hand_on(totals_df, batch).where("_touched").drop("_touched")

    def read(self) -> DataFrame:
        """Return all totals as of the most recent batch."""
        return self._totals.latest().drop("_touched")
