"""In-place overwrites of a plain Parquet table or a subset of its partitions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillway.sinks.files import read_partitioned, write_partitioned
from rillway.storage import TempPath, StoragePath, staged

_ROOT_PARTITION = ""
_PARTITIONS_FILE = "parts.json"


class PlainTable:
    """A single-writer handle to the table at ``path``, partitioned by ``partition_by``.

    New data is staged next to the table first, so it can be derived from the table itself. Old and new
    directories are then swapped with two renames, during which the old ones are kept in ``<name>.unfinished``.
    If the swap is interrupted, any directory still missing its replacement is restored, either immediately or,
    after a crash, when the table is next opened. Replaced data is backed up to ``<name>.before-<time>/rows`` to
    allow a rollback, unless this instance wrote it. Concurrent readers must use the path, not this class.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._partition_by = list(partition_by)
        self._unfinished = self._root.parent / f"{self._root.name}.unfinished"
        self._own_parts: set[str] = set()
        if self._unfinished.exists():
            self._put_back()
            self._set_aside()

    def exists(self) -> bool:
        return self._root.exists()

    def read(self, schema: StructType) -> DataFrame:
        return read_partitioned(self._spark, self._root.uri, schema)

    def read_partitions(
        self, partitions: Sequence[str], schema: StructType
    ) -> DataFrame | None:
        """Read the given ``partitions`` that exist, or return None if none do. No other directory is listed."""
        existing = [
            partition for partition in partitions if (self._root / partition).exists()
        ]
        return (
            read_partitioned(self._spark, self._root.uri, schema, existing)
            if existing
            else None
        )

    def partitions(self) -> list[str]:
        """List the leaf partition directories, relative to the table root."""
        return _list_partitions(self._root, self._partition_by)

    def replace(self, df: DataFrame) -> str | None:
        """Overwrite the whole table with ``df``. Return the backup path if old data was backed up."""
        with self._written(df, balance=True) as staged_path:
            return self._swap(staged_path, [_ROOT_PARTITION])

    def overwrite_partitions(self, df: DataFrame, balance: bool = True) -> str | None:
        """Like :meth:`replace`, but overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        If ``balance`` is false, ``df`` is not rebalanced and each task writes its own files.
        """
        if not self._partition_by:
            raise ValueError("overwriting partitions needs partition columns")
        with self._written(df, balance) as staged_path:
            self._root.make_folder()
            return self._swap(
                staged_path, _list_partitions(staged_path, self._partition_by)
            )

    @contextmanager
    def _written(self, df: DataFrame, balance: bool) -> Iterator[StoragePath]:
        staging_dir = TempPath(self._root.parent, "staging")
        try:
            write_partitioned(
                df, (staging_dir / "new").uri, self._partition_by, balance
            )
            yield staging_dir / "new"
        finally:
            staging_dir.remove()
            self._spark.catalog.refreshByPath(self._root.uri)

    def _swap(self, staged_path: StoragePath, partitions: list[str]) -> str | None:
        replaced = {
            partition for partition in partitions if (self._root / partition).exists()
        }
        with staged(self._unfinished) as journal:
            (journal / _PARTITIONS_FILE).write_text(json.dumps(sorted(replaced)))
        try:
            for partition in partitions:
                if partition in replaced:
                    (self._root / partition).move_to(
                        self._unfinished / "rows" / partition
                    )
                (staged_path / partition).move_to(self._root / partition)
        except BaseException:
            self._put_back()
            self._set_aside()
            raise
        partitions_to_back_up = replaced - self._own_parts
        self._own_parts.update(partitions)
        if partitions_to_back_up:
            return self._set_aside()
        journal.remove()
        return None

    def _put_back(self) -> None:
        for partition in json.loads((self._unfinished / _PARTITIONS_FILE).read_text()):
            if not (self._root / partition).exists():
                (self._unfinished / "rows" / partition).move_to(self._root / partition)

    def _set_aside(self) -> str:
        backup_dir = (
            self._root.parent
            / f"{self._root.name}.before-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
        self._unfinished.move_to(backup_dir)
        return (backup_dir / "rows").uri


def _list_partitions(root: StoragePath, partition_by: Sequence[str]) -> list[str]:
    names = [name for name in root.names() if name.startswith(f"{partition_by[0]}=")]
    if len(partition_by) == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in _list_partitions(root / name, partition_by[1:])
    ]
