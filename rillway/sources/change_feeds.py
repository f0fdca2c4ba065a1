"""Change feed sources, backed by a keyed table or an external Parquet directory of change rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from rillway.sinks.keyed_table import get_change_log, missing_preimages_marker
from rillway.sources.files import UNLIMITED_FILE_AGE, read_table, stream_table

# A keyed table writes its commits sequentially, so a streaming reader can stop tracking old files.
_COMMIT_FILE_AGE = timedelta(days=1)


@dataclass(frozen=True)
class ChangeFeed:
    """A change feed at ``path``. Each commit's files must appear atomically, and commits in version order.

    ``table`` is the path of the keyed table that produces the feed, if any.
    """

    spark: SparkSession
    path: str
    schema: StructType
    table: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ChangeFeed:
        """Open the feed of the keyed table at ``path``, falling back to a plain directory of change rows."""
        change_log = get_change_log(spark, path)
        if change_log.numbers():
            return cls(spark, change_log.glob, change_log.schema(), path)
        return cls(spark, path, read_table(spark, path).schema)

    def current_version(self) -> int:
        """Return the latest commit version, or -1 if there are no commits."""
        if self.table:
            return get_change_log(self.spark, self.table).numbers()[-1]
        return self.read().agg(coalesce(F.max("commit_version"), lit(-1))).first()[0]

    def require_old_images(self) -> None:
        if self.table and missing_preimages_marker(self.spark, self.table).exists():
            raise ValueError(
                f"the feed of {self.table} has no old images; write the table with merge, not put"
            )

    def read(self) -> DataFrame:
        """Read all changes committed so far."""
        return read_table(self.spark, self.path, self.schema)

    def stream(self) -> DataFrame:
        """Stream the changes. Each micro-batch reads all new files, so a commit is never split across batches."""
        max_file_age = _COMMIT_FILE_AGE if self.table else UNLIMITED_FILE_AGE
        return stream_table(
            self.spark, self.path, self.schema, max_file_age=max_file_age
        )
