"""Helpers to build a Spark session and to read or temporarily override its configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 encoding, this one has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Payloads are small on disk but expensive to parse, so split small inputs into more partitions.
    "spark.sql.files.openCostInBytes": "512k",
    # A micro-batch generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``settings``, applying defaults for options not set there or by ``spark-submit``.

    The defaults do not affect this library's results.
    """
    overrides = list((settings or {}).items())
    # Settings from spark-submit and spark-defaults.conf are only visible after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName(app_name).setAll(overrides)
    for name, value in _DEFAULTS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to the default parallelism.

    On a cluster, which may still be adding executors, the fallback is at least Spark's own default.
    """
    configured = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    sc = spark.sparkContext
    if configured is not None:
        return int(configured)
    min_partitions = (
        1 if sc.master.startswith("local") else int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )
    return max(sc.defaultParallelism, min_partitions)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
