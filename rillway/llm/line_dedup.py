"""Deduplicate lines across documents using an incrementally built index of line hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    isnull,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rillway.llm.columns import (
    WHITESPACE,
    ascii_lower,
    let,
    row_key,
    sanitize_text,
    unique_column_name,
)
from rillway.operators.joins import enrich
from rillway.session import session_settings, get_shuffle_partitions
from rillway.sinks.bucketed import read_bucketed, write_bucketed
from rillway.storage import (
    TempPath,
    StoragePath,
    cached,
    materialize,
    scratch_folder,
    staged,
)

# A 128-bit hash makes collisions negligible even across a trillion distinct lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high bigint, hash_low bigint, n_documents bigint, owner bigint"


def dedup_lines(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    n_batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines that appear in at least ``min_documents`` documents from all but the one with the highest id.

    Lines are compared after trimming whitespace and lowercasing ASCII letters; those shorter than ``min_chars``
    after trimming are always kept. The text column is overwritten, and ``n_lines`` (the original line count) and
    ``n_dropped`` are added. The corpus is loaded into a :class:`LineIndex` in ``n_batches`` descending id ranges;
    the number of batches does not affect the result.

    No rows are dropped, and empty input produces empty output. Null text is treated as a single empty line;
    long texts are not truncated. Ids must be integers. Rows that share an id, such as duplicate rows, count as
    one document, so a line is kept or dropped in all of them. Rows with a null id have duplicate lines removed
    but do not count as documents. Other columns, null or not, pass through unless a result column replaces them.
    """
    spark = documents.sparkSession
    with scratch_folder(spark) as folder:
        lines = materialize(
            hash_lines(documents, min_chars, id_column, text_column), folder
        )
        index = LineIndex(spark, f"{folder}/index")
        for batch_no, batch in enumerate(_batch_by_descending_id(lines, n_batches)):
            index.add(batch, batch_no)
        duplicates = materialize(index.surplus(lines, min_documents))
    return drop_lines(documents, duplicates, id_column, text_column)


def hash_lines(
    documents: DataFrame,
    min_chars: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``row`` key, ``line_no`` and hash of each trimmed line with at least ``min_chars`` characters."""
    stripped = transform(
        split(sanitize_text(text_column), "\n"),
        lambda line: btrim(line, lit(WHITESPACE)),
    )
    keys = transform(
        stripped, lambda line: when(length(line) >= min_chars, ascii_lower(line))
    )
    return (
        documents.select(
            row_key(id_column, text_column).alias("row"),
            posexplode(keys).alias("line_no", "key"),
        )
        .where(col("key").isNotNull())
        .select("row", "line_no", xxhash64("key"), xxhash64(lit(1), "key"))
        .toDF("row", "line_no", *_HASH_COLUMNS)
    )


def drop_lines(
    documents: DataFrame,
    duplicates: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the lines listed in ``duplicates``, the output of :meth:`LineIndex.surplus`, from each text."""
    join_key = unique_column_name(documents, "row")
    line_nos = unique_column_name(documents, "line_nos")
    text = sanitize_text(text_column)
    lines = split(text, "\n")
    remaining = let(
        lines,
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), line_nos),
            lambda line_no: lines[line_no],
        ),
    )
    result_columns = {
        text_column: when(isnull(line_nos), text).otherwise(
            array_join(remaining, "\n")
        ),
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": zeroifnull(array_size(line_nos)).cast("bigint"),
    }
    keyed = documents.withColumn(join_key, row_key(id_column, text_column))
    # The duplicates table grows with the corpus, so never broadcast it; a shuffle hash join avoids sorting the texts.
    joined = keyed.join(
        duplicates.toDF(join_key, line_nos).hint("shuffle_hash"), join_key, "left"
    )
    return joined.withColumns(result_columns).drop(join_key, line_nos)


def _batch_by_descending_id(lines: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    doc_id = col("row.id")
    quantiles = [i / n_batches for i in range(n_batches)]
    boundaries = lines.agg(percentile_approx(doc_id, quantiles)).first()[0] or []
    for boundary in sorted(set(boundaries[1:]), reverse=True):
        yield lines.where(doc_id > boundary)
        lines = lines.where(doc_id <= boundary)
    yield lines


class Run(NamedTuple):
    """A table of the distinct line hashes from consecutive batches, bucketed and sorted by hash."""

    first_batch: int
    last_batch: int
    level: int
    n_buckets: int

    @property
    def name(self) -> str:
        return f"batches-{self.first_batch}-{self.last_batch}-level-{self.level}-buckets-{self.n_buckets}"


class LineIndex:
    """An LSM-style index of each line's owner document and document count, stored as sorted runs under ``path``.

    A batch owns the lines that remain after a sort-merge anti-join against every run, and is then written as a
    level-0 run. When a level reaches ``fanout`` runs, they are compacted into one run at the next level, so both
    the run count and write amplification are logarithmic in the number of batches. Only the new batch is shuffled
    and sorted; runs are read in their stored order. The bucket count is the number of shuffle partitions at the
    time the first run was written. Runs are committed by rename, so an interrupted :meth:`add` is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = StoragePath(spark, path)
        self._fanout = fanout
        self._written: dict[Run, TempPath] = {}
        names = [name for name in self._folder.names() if name.startswith("batches-")]
        stored_runs = [Run(*map(int, re.findall(r"\d+", name))) for name in names]
        self.runs: list[Run] = []
        for run in sorted(stored_runs, key=lambda run: (run.first_batch, -run.level)):
            if not self.runs or run.first_batch > self.runs[-1].last_batch:
                self.runs.append(run)
        self._n_buckets = (
            self.runs[0].n_buckets if self.runs else get_shuffle_partitions(spark)
        )

    def add(self, lines: DataFrame, batch_no: int) -> None:
        """Index the :func:`hash_lines` output for new documents, unless this or a later batch is already indexed."""
        if self.runs and batch_no <= self.runs[-1].last_batch:
            return
        doc_id = col("row.id").cast("bigint")
        line_stats = lines.where(doc_id.isNotNull()).groupBy(*_HASH_COLUMNS)
        line_stats = line_stats.agg(
            count_distinct(doc_id).alias("n_documents"), F.max(doc_id).alias("owner")
        )
        with self.one_task_per_bucket():
            with cached(line_stats):
                run = line_stats.drop("owner").join(
                    self.unseen(line_stats).drop("n_documents"), _HASH_COLUMNS, "left"
                )
                self.runs.append(
                    self._write(run, Run(batch_no, batch_no, 0, self._n_buckets))
                )
            self._compact()

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """Return the rows of ``hashes`` whose line hash is not in any run."""
        for run in self.runs:
            hashes = hashes.join(
                self._read(run).select(*_HASH_COLUMNS).hint("merge"),
                _HASH_COLUMNS,
                "left_anti",
            )
        return hashes

    def surplus(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Return the ``line_nos`` to drop for each ``row`` of ``lines``.

        A line is dropped if it appears in at least ``min_documents`` documents and another document owns it.
        """
        frequent_lines = self._merged(self.runs).where(
            col("n_documents") >= min_documents
        )
        return (
            enrich(
                lines,
                materialize(frequent_lines.select(*_HASH_COLUMNS, "owner")),
                _HASH_COLUMNS,
            )
            .where(col("owner").isNotNull() & ~col("owner").eqNullSafe(col("row.id")))
            .groupBy("row")
            .agg(collect_set("line_no").alias("line_nos"))
        )

    def one_task_per_bucket(self) -> AbstractContextManager[None]:
        """Temporarily align shuffle partitions with the buckets and let Spark use the runs' stored sort order."""
        return session_settings(
            self._spark,
            {
                "spark.sql.shuffle.partitions": str(self._n_buckets),
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
            },
        )

    def _compact(self) -> None:
        """Compact full levels. Superseded runs from earlier sessions stay on disk but are never read again."""
        while (
            len(
                level_runs := [
                    run for run in self.runs if run.level == self.runs[-1].level
                ]
            )
            >= self._fanout
        ):
            merged = Run(
                level_runs[0].first_batch,
                level_runs[-1].last_batch,
                level_runs[0].level + 1,
                self._n_buckets,
            )
            self.runs[-len(level_runs) :] = [
                self._write(self._merged(level_runs), merged)
            ]
            for run in self._written.keys() & level_runs:
                self._written.pop(run).remove()

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Spark 4.1 treats a union of bucketed tables as bucketed, but only aligns the buckets when its inputs
        # are row-based rather than bare columnar scans. The no-op filter forces row-based input.
        tables = [self._read(run).where("n_documents > 0") for run in runs]
        tables = tables or [self._spark.createDataFrame([], _RUN_SCHEMA)]
        aggregates = F.sum("n_documents").alias("n_documents"), F.max("owner").alias(
            "owner"
        )
        return reduce(DataFrame.union, tables).groupBy(*_HASH_COLUMNS).agg(*aggregates)

    def _write(self, df: DataFrame, run: Run) -> Run:
        with staged(self._folder / run.name) as staging:
            write_bucketed(df, staging, _HASH_COLUMNS, run.n_buckets)
        self._written[run] = staging
        return run

    def _read(self, run: Run) -> DataFrame:
        return read_bucketed(
            self._folder / run.name, _RUN_SCHEMA, _HASH_COLUMNS, run.n_buckets
        )
