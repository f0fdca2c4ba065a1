"""An append-only Parquet table with atomic, idempotent batch writes.

Batch ``n`` is stored in the directory ``batch_no=n``. It is written to a hidden staging path and then renamed,
which requires a file system with atomic renames and a single writer. Any Parquet reader can read the table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from rillway.storage import TempPath, StoragePath, staged

BATCH_NO = "batch_no"
_MANIFEST_FILE = "_receipt.json"


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch of a streaming query. After a failure, Spark replays it with the same ids."""

    query_id: str
    batch_id: int


class AppendTable:
    """An append-only table of batches at ``path``, each optionally partitioned by ``partition_by``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._partition_by = list(partition_by)
        self._known: list[int] | None = None
        self._last_receipt: dict[int, dict] = {}

    @property
    def glob(self) -> str:
        """A glob that matches only committed batches. Use it as the path when streaming from this table."""
        return (self._root / f"{BATCH_NO}=*").uri

    def numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order.

        In a streaming job, the directory listing is cached and then updated on each write.
        """
        return self._root.numbered(BATCH_NO) if self._known is None else self._known

    def number_for(self, batch: Batch | None = None) -> int:
        """Return the number that ``batch`` was committed under, or the next available one if it is new.

        Each manifest records the source query id and batch id, so a query with a new checkpoint, whose
        batch ids restart at 0, is not mistaken for a replay.
        """
        if batch is None:
            return _next_batch_no(self.numbers())
        if self._known is None or self.has(_next_batch_no(self._known)):
            self._known = self._root.numbered(BATCH_NO)
        first_batch_no = self._first_number_of(batch)
        for batch_no in takewhile(lambda n: n >= first_batch_no, reversed(self._known)):
            source_batch = self._receipt(batch_no)["batch"]
            if source_batch == asdict(batch):
                return batch_no
            if (
                source_batch
                and source_batch["query_id"] == batch.query_id
                and source_batch["batch_id"] < batch.batch_id
            ):
                break
        return _next_batch_no(self._known)

    def has(self, batch_no: int) -> bool:
        return self._folder(batch_no).exists()

    def append(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append ``df`` unless ``batch`` is already committed, and return the committed batch."""
        batch_no = self.number_for(batch)
        if not self.has(batch_no):
            self.write(df, batch_no, batch)
        return self.read([batch_no])

    def write(
        self, df: DataFrame, batch_no: int, batch: Batch | None = None
    ) -> TempPath:
        """Write ``df`` under an unused batch number and return the new directory."""
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        with staged(self._folder(batch_no)) as batch_dir:
            df.write.parquet(batch_dir.uri, partitionBy=self._partition_by or None)
            manifest = _write_manifest(batch_dir, df.schema, batch)
        self._last_receipt = {batch_no: manifest}
        if self._known is not None:
            self._known = [*self._known, batch_no]
        return batch_dir

    def write_several(self, df: DataFrame, batch_numbers: Sequence[int]) -> None:
        """Write multiple batches in one pass, assigning rows to batches by their ``batch_no`` column."""
        schema = df.drop(BATCH_NO).schema
        staging_dir = TempPath(self._root, "staging")
        self._known = None
        try:
            df.write.parquet(
                staging_dir.uri, partitionBy=[BATCH_NO, *self._partition_by]
            )
            for batch_no in sorted(batch_numbers):
                batch_dir = staging_dir / self._folder(batch_no).name
                _write_manifest(batch_dir, schema, None)
                batch_dir.move_to(self._folder(batch_no))
        finally:
            staging_dir.remove()

    def schema(self) -> StructType:
        """Return the schema of the latest batch."""
        return self._schema_of(self._existing_numbers()[-1])

    def read(
        self, batch_numbers: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, or all by default. If ``numbered``, add ``batch_no`` as the first column."""
        batch_numbers = (
            self._existing_numbers() if batch_numbers is None else batch_numbers
        )
        schema = self._schema_of(batch_numbers[-1])
        columns = [BATCH_NO, *schema.names] if numbered else list(schema.names)
        reader = self._spark.read.schema(schema.add(BATCH_NO, LongType())).option(
            "basePath", self._root.uri
        )
        df = reader.parquet(*[self._folder(batch_no).uri for batch_no in batch_numbers])
        return df.selectExpr(*[f"`{name}`" for name in columns])

    def _existing_numbers(self) -> list[int]:
        batch_numbers = self.numbers()
        if not batch_numbers:
            raise FileNotFoundError(f"nothing has been written to {self._root.uri}")
        return batch_numbers

    def _folder(self, batch_no: int) -> StoragePath:
        return self._root / f"{BATCH_NO}={batch_no}"

    def _receipt(self, batch_no: int) -> dict:
        return self._last_receipt.get(batch_no) or json.loads(
            (self._folder(batch_no) / _MANIFEST_FILE).read_text()
        )

    def _first_number_of(self, batch: Batch) -> int:
        """Return the lowest batch number to check for a replay of ``batch``.

        A marker file records where each query starts, so the lookup for its first batch skips older batches.
        """
        if batch.batch_id > 0 or not self._known:
            return 0
        marker = self._root / "_writers" / batch.query_id
        if not marker.exists():
            is_first_table_batch = self._receipt(self._known[0])["batch"] == asdict(
                batch
            )
            with staged(marker) as file:
                file.write_text(
                    str(
                        self._known[0]
                        if is_first_table_batch
                        else _next_batch_no(self._known)
                    )
                )
        return int(marker.read_text())

    def _schema_of(self, batch_no: int) -> StructType:
        return StructType.fromJson(self._receipt(batch_no)["schema"])


def _write_manifest(
    batch_dir: StoragePath, schema: StructType, batch: Batch | None
) -> dict:
    manifest = {"batch": asdict(batch) if batch else None, "schema": schema.jsonValue()}
    (batch_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))
    return manifest


def _next_batch_no(batch_numbers: list[int]) -> int:
    return batch_numbers[-1] + 1 if batch_numbers else 0
