"""Console sink for printing job results."""

from __future__ import annotations

import bz2
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, replace

PREVIEW_ROWS = 20

_ESCAPES = {"\n": "\\n", "\r": "\\r"}


def show(df: DataFrame, title: str, limit: int | None = None) -> None:
    """Print all rows untruncated under ``title``. The driver fetches them compressed, one partition at a time.

    If ``limit`` is set, preview that many rows with truncated values. A limit of 0 prints and computes nothing.
    """
    if limit == 0:
        return
    print(f"== {title} ==")
    if limit is not None:
        df.show(limit)
        return
    print(_format_row(df.columns).translate(str.maketrans(_ESCAPES)))
    # Unlike a cached DataFrame, a cached RDD lets Spark coalesce small partitions, each of which takes a job to fetch.
    pages = _compress_pages(df).persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache in parallel; toLocalIterator alone would compress the partitions sequentially.
        if pages.getNumPartitions() > 1:
            pages.count()
        for page in pages.toLocalIterator():
            columns = [bz2.decompress(column).decode().split("\n") for column in page]
            print("\n".join(map(_format_row, zip(*columns))))
    finally:
        pages.unpersist()


def _compress_pages(df: DataFrame) -> RDD[list[bytes]]:
    """Encode batches of consecutive rows as compressed text columns, with one line per cell.

    Values within a column are similar, so a columnar layout compresses better than a row-based one.
    """

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            column_texts = (
                "\n".join(column.to_numpy(zero_copy_only=False))
                for column in batch.columns
            )
            yield pa.record_batch(
                {"columns": [[bz2.compress(text.encode()) for text in column_texts]]}
            )

    names = [f"cell_{index}" for index in range(len(df.columns))]
    cells = df.toDF(*names).withColumns({name: _format_cell(name) for name in names})
    # The JVM pickles bytes as text, adding about 50% to their size. After this map, Python pickles them as raw bytes.
    return cells.mapInArrow(compress, "columns array<binary>").rdd.map(
        lambda page: list(map(bytes, page.columns))
    )


def _format_cell(col_name: str) -> Column:
    text = make_valid_utf8(col(col_name).cast("string"))
    for character, escaped in _ESCAPES.items():
        text = replace(text, lit(character), lit(escaped))
    return coalesce(text, lit("NULL"))


def _format_row(cells: Iterable[str]) -> str:
    return f"|{'|'.join(cells)}|"
