"""A merge-on-read Parquet table with one row per key that supports upserts and provides a change feed.

A commit only appends its change rows to ``changes/``. The table and its feed share the same files, so they are
always consistent, and the cost of a commit is proportional to its changes. The current state is periodically
written to ``snapshots/``; a read loads the latest snapshot and applies subsequent changes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, when

from rillway.operators.changes import (
    drop_preimages,
    diff,
    is_delete,
    get_latest_changes,
    diff_successive_versions,
)
from rillway.operators.joins import fits_broadcast, prefilter_by_keys
from rillway.operators.merge import require_unique_keys, upsert
from rillway.operators.rows import union_all
from rillway.schemas import CHANGE_COLUMNS, DELETE, POSTIMAGE
from rillway.sinks.append_table import BATCH_NO, AppendTable, Batch
from rillway.storage import TempPath, StoragePath

# Identifies a commit: a micro-batch, an explicit version, or None for the next version.
# Committing again with the same micro-batch or version is a no-op.
CommitId = Batch | int | None


def get_change_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the change log of the keyed table at ``path``, with one batch per commit."""
    return AppendTable(spark, f"{path}/changes")


def missing_preimages_marker(spark: SparkSession, path: str) -> StoragePath:
    """Return the marker file whose presence means that the feed of the keyed table at ``path`` lacks preimages."""
    return StoragePath(spark, path) / "_no_old_images"


class KeyedTable:
    """A keyed table at ``path``. Null is a valid key value. Methods that commit return the version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 30,
    ):
        self.keys = list(keys)
        self._log = get_change_log(spark, path)
        self._snapshots = AppendTable(spark, f"{path}/snapshots")
        self._snapshot_every = snapshot_every
        self._warning = missing_preimages_marker(spark, path)
        self._own_snapshots: deque[TempPath] = deque()

    def exists(self) -> bool:
        return bool(self._log.numbers())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state as of ``version``."""
        return self.read_with_commits(version).drop(*CHANGE_COLUMNS)

    def read_with_commits(self, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but include the version, timestamp and type of each row's latest change."""
        versions = [v for v in self._log.numbers() if version is None or v <= version]
        if not versions:
            raise FileNotFoundError(f"there is no such version in {self._log.glob}")
        snapshot_versions = [v for v in self._snapshots.numbers() if v <= versions[-1]]
        base_version = snapshot_versions[-1] if snapshot_versions else versions[0]
        df = (
            self._snapshots.read([base_version])
            if snapshot_versions
            else drop_preimages(self._log.read([base_version]))
        )
        later_versions = [v for v in versions if v > base_version]
        if len(later_versions) == 1:
            df = upsert(df, drop_preimages(self._log.read(later_versions)), self.keys)
        elif later_versions and fits_broadcast(df):
            df = get_latest_changes(
                union_all(df, self._log.read(later_versions)), self.keys
            )
        elif later_versions:
            # A large base is scanned without a shuffle, as long as the changed keys fit in a broadcast.
            df = upsert(
                df,
                get_latest_changes(self._log.read(later_versions), self.keys),
                self.keys,
            )
        return df.where(~is_delete())

    def changes(self, version: int | None = None) -> DataFrame:
        """Read the full change feed, or only the changes in ``version``."""
        return self._log.read(None if version is None else [version])

    def create(self, df: DataFrame, version: int = 0) -> bool:
        """Create the table from ``df`` (one row per key) if it does not exist. Return whether it was created."""
        if self.exists():
            return False
        self._commit(version, lambda: diff(None, df, self.keys))
        return True

    def merge(
        self,
        source_df: DataFrame,
        commit_id: CommitId = None,
        record_equal: bool = False,
        check_keys: bool = True,
    ) -> int:
        """Upsert ``source_df`` into the table, recording preimages and postimages.

        A source with duplicate keys is rejected; disable ``check_keys`` if it is already aggregated by key.
        Unchanged rows are skipped, unless ``record_equal`` is set to record them as updates.
        """

        def compute_changes() -> DataFrame:
            if check_keys:
                require_unique_keys(source_df, self.keys)
            target_df = (
                prefilter_by_keys(self.read(), source_df, self.keys)
                if self.exists()
                else None
            )
            return diff(
                target_df,
                source_df,
                self.keys,
                deletes=False,
                record_equal=record_equal,
            )

        return self._commit(commit_id, compute_changes)

    def merge_in_order(self, source_df: DataFrame, versions: Sequence[int]) -> None:
        """Merge each ``commit_version`` of ``source_df`` (one row per key and version) as a separate commit.

        Equivalent to calling :meth:`merge` for each version, but reads the table only once.
        """
        committed = self._log.numbers()
        pending = sorted(set(versions) - set(committed))
        if pending:
            source_df = source_df.where(col("commit_version").isin(pending))
            changes_df = diff_successive_versions(
                prefilter_by_keys(self.read(), source_df, self.keys),
                source_df,
                self.keys,
            )
            feed_df = self._stamp(
                changes_df, col("commit_version"), pending[0], committed
            )
            self._log.write_several(
                feed_df.withColumn(BATCH_NO, col("commit_version")), pending
            )
            self._snapshot_if_due([*committed, *pending])

    def replace(
        self,
        df: DataFrame,
        commit_id: CommitId = None,
        instead_of: DataFrame | None = None,
    ) -> int:
        """Replace the whole table, or only its rows in ``instead_of``, with ``df`` (one row per key)."""

        def compute_changes() -> DataFrame:
            is_full_overwrite = instead_of is None and self.exists()
            return diff(self.read() if is_full_overwrite else instead_of, df, self.keys)

        return self._commit(commit_id, compute_changes)

    def put(
        self, df: DataFrame, commit_id: CommitId = None, delete_flag: str | None = None
    ) -> int:
        """Upsert ``df`` (one row per key) without reading the table; the cheapest way to update a large table.

        A row whose ``delete_flag`` column is true deletes its key; that column is not stored. The feed has no
        preimages and does not distinguish inserts from updates, so consumers that need either reject the table.
        """
        if not self._warning.exists():
            self._warning.write_text("")
        change_type = lit(POSTIMAGE)
        if delete_flag:
            change_type = when(col(delete_flag), DELETE).otherwise(change_type)
        columns = [name for name in df.columns if name != delete_flag]
        return self._commit(
            commit_id, lambda: df.select(change_type.alias("change_type"), *columns)
        )

    def _commit(
        self, commit_id: CommitId, compute_changes: Callable[[], DataFrame]
    ) -> int:
        batch = commit_id if isinstance(commit_id, Batch) else None
        version = (
            commit_id if isinstance(commit_id, int) else self._log.number_for(batch)
        )
        committed = self._log.numbers()
        if version not in committed:
            self._log.write(
                self._stamp(compute_changes(), lit(version), version, committed),
                version,
                batch,
            )
            self._snapshot_if_due([*committed, version])
        return version

    def _stamp(
        self,
        changes_df: DataFrame,
        version: Column,
        min_version: int,
        committed: Sequence[int],
    ) -> DataFrame:
        """Add commit metadata to change rows, validating version order and schema against the change log."""
        if committed and min_version < committed[-1]:
            raise ValueError(
                f"version {min_version} would come before version {committed[-1]}"
            )
        feed_df = changes_df.select(
            version.cast("bigint").alias("commit_version"),
            current_timestamp().alias("commit_ts"),
            *[name for name in changes_df.columns if name != "commit_version"],
        )
        if committed:
            table_dtypes = {
                field.name: field.dataType.simpleString()
                for field in self._log.schema()
            }
            if dict(feed_df.dtypes) != table_dtypes:
                raise ValueError(
                    f"the columns {dict(feed_df.dtypes)} differ from the table's {table_dtypes}"
                )
        return feed_df

    def _snapshot_if_due(self, committed: Sequence[int]) -> None:
        base_version = max(self._snapshots.numbers(), default=committed[0])
        if sum(version > base_version for version in committed) < self._snapshot_every:
            return
        self._own_snapshots.append(
            self._snapshots.write(self.read_with_commits(), committed[-1])
        )
        # Retain the previous snapshot for in-flight reads.
        if len(self._own_snapshots) > 2:
            self._own_snapshots.popleft().remove()
