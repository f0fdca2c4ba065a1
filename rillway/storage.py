"""Path utilities for the cluster's shared storage, and helpers for persisting intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rillway.session import session_settings


class StoragePath:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __repr__(self) -> str:
        return f"StoragePath({self.uri!r})"

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def parent(self) -> StoragePath:
        return StoragePath(
            self.spark,
            self._file_system.makeQualified(self._path).getParent().toString(),
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._path).isFile()

    def is_mounted(self) -> bool:
        """Return whether this path uses the ``file`` scheme, as on a local disk or mounted network share."""
        return self._file_system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def numbered(self, column: str) -> list[int]:
        """Return the integer partition values of entries named ``column=n``, in ascending order."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one "{path,path}" string to avoid a Py4J call per entry.
        statuses = self._file_system.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            map(int, re.findall(rf"/{re.escape(column)}=(-?\d+)[,}}]", listing))
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        with closing(self._file_system.create(self._path, False)) as stream:
            stream.write(content)

    def set_modified(self, epoch_millis: int) -> None:
        self._file_system.setTimes(self._path, epoch_millis, -1)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path, atomically if the file system supports it. Never overwrites ``target``."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
        # If a concurrent writer created the target, Hadoop nests the source inside it. Roll back that move.
        if (target / self.name).exists():
            (target / self.name).move_to(self)
            raise FileExistsError(target.uri)


class TempPath(StoragePath):
    """A unique temporary path generated by this run. This is the only path type that supports deletion.

    The name starts with an underscore, so Spark ignores it when reading the parent directory.
    """

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/_{prefix}-{uuid.uuid4().hex}")
        self._location = StoragePath(self.spark, self.uri)

    def publish(self, target: StoragePath) -> None:
        """Move the temporary data to its final path, ``target``."""
        self.move_to(target)
        self._location = target

    def remove(self) -> None:
        """Recursively delete the data, from its final path if it has been published."""
        self._file_system.delete(self._location._path, True)


@contextmanager
def staged(target: StoragePath) -> Iterator[TempPath]:
    """Yield a hidden staging path next to ``target`` and rename it to ``target`` on success."""
    staging_path = TempPath(target.parent, "staging")
    try:
        yield staging_path
        staging_path.publish(target)
    except Exception:
        staging_path.remove()
        raise


def _get_checkpoint_root(spark: SparkSession) -> StoragePath:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillway-"))
        checkpoint_dir = sc.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, for results that a returned DataFrame will read."""
    return (_get_checkpoint_root(spark) / f"{prefix}-{uuid.uuid4().hex}").uri


def materialize(rows: DataFrame, base_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This evaluates the DataFrame once, truncates its lineage in a way that survives executor loss, and gives
    Spark accurate size statistics. Files are written under ``base_dir``, which defaults to
    ``spark.checkpoint.dir``. Shuffle files from the computation are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = (
        f"{base_dir}/{uuid.uuid4().hex}" if base_dir else new_work_folder(spark, "rows")
    )
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A fresh folder under ``spark.checkpoint.dir`` that is removed after the block."""
    scratch_dir = TempPath(_get_checkpoint_root(spark), "scratch")
    try:
        yield scratch_dir.uri
    finally:
        scratch_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache every partition of ``rows`` and unpersist on exit."""
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
