"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    least,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from rillway.llm.columns import (
    row_key,
    build_output_schema,
    sanitize_text,
    unique_column_name,
)
from rillway.llm.linking import duplicate_aggregates, label_nodes, link_within_groups
from rillway.llm.words import iter_chunks, hash_strings, lengths_to_offsets, split_words
from rillway.operators.joins import enrich
from rillway.storage import materialize, scratch_folder
from rillway.tasks import map_batches

_SHINGLE_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
# Sized so that the pairwise XOR of two tiles fits in the CPU cache.
_TILE_ROWS = 384


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_rows: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (bigint) and ``component_id`` (minimum id in its connected component).

    A fingerprint bit is set if it is set in the XXH64 hashes of more than half of the text's ASCII-lowercased
    shingles. Fingerprints within Hamming distance ``radius`` are linked, with no false negatives.

    Fingerprints are deduplicated, then split into ``radius + 1`` blocks. Linked fingerprints must match on at
    least one block, so each is sent to one shard per block; a shard holds about ``shard_rows`` rows. Within a
    shard, fingerprints are grouped into tiles by popcount and compared with XOR and popcount. Tile pairs whose
    popcounts differ by more than the radius are skipped.

    A text shorter than ``shingle_words`` words forms a single shingle; long texts are not truncated. Null and
    empty texts have fingerprint zero and are linked as usual. Ids must be integers. All rows are returned,
    including duplicates, and empty input gives empty output. ``component_id`` is null if every id in the
    component is null. Other columns are ignored.
    """
    labelled = _label_rows(
        documents, shingle_words, radius, shard_rows, id_column, text_column
    )
    return labelled.select(
        col("row.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_rows: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`simhash_components` component, with all its columns.

    Rows with the same id and text are deduplicated. Distinct texts that share the minimum id are all kept.
    """
    key = unique_column_name(documents, "row")
    labelled = _label_rows(
        documents, shingle_words, radius, shard_rows, id_column, text_column
    )
    retained = materialize(
        labelled.where(col("row.id").eqNullSafe(col("component_id"))).select("row")
    ).toDF(key)
    # Match the join key types exactly so that dropDuplicates can reuse the sort-merge join's partitioning and order.
    keyed = documents.withColumn(
        key, row_key(id_column, text_column).cast(retained.schema[key].dataType)
    )
    return (
        keyed.join(retained.hint("merge"), key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


def _label_rows(
    documents: DataFrame,
    shingle_words: int,
    radius: int,
    shard_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("shingle_words must be positive, and radius between 0 and 63")
    texts = documents.select(
        row_key(id_column, text_column).alias("row"),
        sanitize_text(text_column).alias("text"),
    )
    schema = build_output_schema(texts, ["row"], "node bigint")
    fingerprints = materialize(
        map_batches(texts, _fingerprint_batches, schema, shingle_words=shingle_words)
    )
    with scratch_folder(documents.sparkSession) as scratch_dir:
        nodes = materialize(
            fingerprints.groupBy("node").agg(*duplicate_aggregates("row.id")),
            scratch_dir,
        )
        n_shards = max(math.ceil(nodes.count() / shard_rows), 1)
        shards = [
            pmod(xxhash64(block), n_shards)
            for block in _split_fingerprint(col("node"), radius + 1)
        ]
        sharded_nodes = nodes.select(
            "*", posexplode(array(*shards)).alias("block_no", "shard")
        )
        compare = partial(_compare_tiles, radius=radius)
        forest = link_within_groups(
            sharded_nodes, ["block_no", "shard"], compare, 2 * shard_rows, scratch_dir
        )
        labels = materialize(
            label_nodes(nodes, forest)
            .where("n_links > 0")
            .select("node", "component_id")
        )
    return enrich(fingerprints, labels, ["node"]).select(
        "row",
        col("node").alias("fingerprint"),
        least("row.id", "component_id").alias("component_id"),
    )


def _split_fingerprint(fingerprint: Column, n_blocks: int) -> list[Column]:
    boundaries = [64 * block_no // n_blocks for block_no in range(n_blocks + 1)]
    return [
        shiftrightunsigned(shiftleft(fingerprint, start), 64 - (end - start))
        for start, end in pairwise(boundaries)
    ]


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingles, text_indices = _build_shingles(
            *split_words(pc.ascii_lower(chunk["text"])), shingle_words
        )
        hash_bytes = (
            hash_strings(shingles, _SHINGLE_SEED)
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        # Use a histogram of byte values to count eight bit positions at once.
        bit_counts = [
            np.bincount(text_indices * 256 + byte, minlength=len(chunk) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte in hash_bytes.T
        ]
        majority = (
            2 * np.hstack(bit_counts)
            > np.bincount(text_indices, minlength=len(chunk))[:, None]
        )
        fingerprints = (
            np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        )
        yield pa.record_batch({"row": chunk["row"], "node": fingerprints})


def _build_shingles(
    words: pa.Array, word_counts: np.ndarray, size: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all shingles and the index of the text each one came from."""
    n_shingles = np.maximum(word_counts - size + 1, np.minimum(word_counts, 1))
    text_indices = np.repeat(np.arange(len(word_counts)), n_shingles)
    offsets = lengths_to_offsets(word_counts)
    starts = (
        np.arange(len(text_indices))
        - lengths_to_offsets(n_shingles)[text_indices]
        + offsets[text_indices]
    )
    ends = offsets[text_indices + 1]
    columns = [
        words.take(pa.array(starts + i, mask=starts + i >= ends)) for i in range(size)
    ]
    return (
        pc.binary_join_element_wise(*columns, " ", null_handling="skip"),
        text_indices,
    )


def _compare_tiles(
    left: pa.Table, right: pa.Table, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    right_tiles = list(_iter_tiles(right))
    for left_popcount, left_rows, left_bits in _iter_tiles(left):
        for right_popcount, right_rows, right_bits in right_tiles:
            if abs(left_popcount - right_popcount) > radius:
                continue
            matches = np.flatnonzero(
                np.bitwise_count(left_bits[:, None] ^ right_bits) <= radius
            )
            if len(matches):
                yield left_rows[matches // len(right_rows)], right_rows[
                    matches % len(right_rows)
                ]


def _iter_tiles(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the popcount, row indices and fingerprints of each tile."""
    fingerprints = table["node"].to_numpy().view(np.uint64)
    popcounts = np.bitwise_count(fingerprints)
    for popcount in np.unique(popcounts):
        row_indices = np.flatnonzero(popcounts == popcount)
        for start in range(0, len(row_indices), _TILE_ROWS):
            tile = row_indices[start : start + _TILE_ROWS]
            yield int(popcount), tile, fingerprints[tile]
