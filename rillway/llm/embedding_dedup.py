"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors rank a fixed set of reference points (pivots) by distance in nearly the same order (Chávez,
Figueroa and Navarro, 2008), so they share most of their nearest pivots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rillway.llm.columns import build_output_schema
from rillway.llm.linking import duplicate_aggregates, label_nodes, link_within_groups
from rillway.operators.joins import enrich
from rillway.session import get_shuffle_partitions
from rillway.storage import materialize, scratch_folder
from rillway.tasks import map_batches

_BLOCK_ROWS = 512
# Size limits for splitting long inverted lists: minimum rows and maximum vector components per part.
_MIN_PART_ROWS = 128
_MAX_PART_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class PivotIndex:
    """Indexing and retrieval settings. A higher ``n_lists`` or lower ``min_shared`` increases recall and cost.

    The pivot sample size is twice the square root of the row count, capped at ``max_pivots`` to bound the
    broadcast size. A vector's signature is its ``n_nearest`` pivots, ordered by distance. The vector is added
    to the inverted lists of the first ``n_lists`` of them, and its candidates are the members of those lists
    whose signatures share at least ``min_shared`` pivots with its own.
    """

    max_pivots: int = 16_384
    n_nearest: int = 12
    n_lists: int = 3
    min_shared: int = 5


def embedding_components(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: PivotIndex = PivotIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's id, ``n_links``, ``component_id`` (the minimum id in its component) and ``kept``, which
    flags the rows with that minimum id.

    Two vectors with the same label (any two, if ``label_column`` is None) are linked if the index retrieves the
    pair and their cosine similarity, in double precision, is at least ``min_cosine``. Every row is indexed, and
    inverted lists are never truncated. Exact duplicates are always linked and are indexed only once.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Ids must be integers. Every row is
    returned; duplicate rows count as exact duplicates and get the same result. Empty input produces empty
    output. A component with only null ids has a null ``component_id`` and is kept. Other columns are ignored.
    """
    label = col(label_column) if label_column else lit(0)
    df = embeddings.select(id_column, label, vector_column).toDF(
        "id", "label", "vector"
    )
    digest = struct(
        *[
            xxhash64(lit(seed), "label", "vector").alias(f"hash_{seed}")
            for seed in (0, 1)
        ]
    )
    is_valid = col("label").isNotNull() & _is_finite_nonzero(col("vector"))
    df = df.withColumn("digest", when(is_valid, digest))

    spark = embeddings.sparkSession
    n_rows = embeddings.count()
    n_pivots = min(math.ceil(2 * math.sqrt(n_rows)), index.max_pivots)
    pivots = _choose_pivots(df.where(is_valid), n_pivots, min_cosine)
    with scratch_folder(spark) as folder:
        nodes = (
            df.where(is_valid)
            .groupBy("digest", "label", "vector")
            .agg(*duplicate_aggregates("id"))
        )
        nodes = map_batches(
            nodes,
            _add_signatures,
            build_output_schema(nodes, nodes.columns, "signature array<int>"),
            pivots=spark.sparkContext.broadcast(pivots),
            n_nearest=index.n_nearest,
        )
        nodes = materialize(
            nodes.withColumn("node", monotonically_increasing_id()), folder
        )
        postings = nodes.drop("digest").select(
            "*",
            size("vector").alias("size"),
            explode(F.slice("signature", 1, index.n_lists)).alias("pivot"),
        )
        half_partition_rows = (
            n_rows * index.n_lists // (2 * get_shuffle_partitions(spark))
        )
        part_rows = max(
            min(half_partition_rows, _MAX_PART_COMPONENTS // max(pivots.shape[1], 1)),
            _MIN_PART_ROWS,
        )
        search = partial(_search_inverted_list, index=index, min_cosine=min_cosine)
        forest = link_within_groups(
            postings, ["label", "size", "pivot"], search, part_rows, folder
        )
        linked_nodes = label_nodes(nodes, forest).where("n_links > 0")
        linked_nodes = materialize(
            linked_nodes.select("digest", "n_links", "component_id")
        )

    component_id = least("id", "component_id")
    return enrich(df.select("id", "digest"), linked_nodes, ["digest"]).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _to_normalized_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return the L2-normalized vectors as the rows of a float64 matrix, zero-padding shorter vectors."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    # Rescale first so that squaring very large or very small values does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(df: DataFrame, n_pivots: int, min_cosine: float) -> np.ndarray:
    """Sample pivots deterministically, dropping any within ``3 * acos(min_cosine)`` radians of an earlier point.

    Otherwise a large cluster of near duplicates would supply many pivots, which its members would rank arbitrarily.
    """
    sample = (
        df.orderBy(xxhash64("id", "vector")).limit(n_pivots).select("vector").toArrow()
    )
    points = _to_normalized_matrix(sample["vector"].combine_chunks()).astype(np.float32)
    max_pivot_cosine = math.cos(min(3 * math.acos(min_cosine), math.pi))
    is_separated = np.ones(len(points), bool)
    for start in range(0, len(points), _BLOCK_ROWS):
        end = start + _BLOCK_ROWS
        is_separated[start:end] = ~np.tril(
            points[start:end] @ points[:end].T >= max_pivot_cosine, start - 1
        ).any(axis=1)
    return points[is_separated]


def _add_signatures(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast, n_nearest: int
) -> Iterator[pa.RecordBatch]:
    points = pivots.value
    n_nearest = min(n_nearest, len(points))
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            vectors = _to_normalized_matrix(block["vector"])[
                :, : points.shape[1]
            ].astype(np.float32)
            distances = -vectors @ points[:, : vectors.shape[1]].T
            nearest = np.argpartition(distances, n_nearest - 1, axis=1)[:, :n_nearest]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
            signatures = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            offsets = np.arange(len(block) + 1) * n_nearest
            yield block.append_column(
                "signature", pa.ListArray.from_arrays(offsets, signatures.ravel())
            )


def _search_inverted_list(
    left: pa.Table, right: pa.Table, index: PivotIndex, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pivot = left["pivot"][0].as_py()
    left_signatures, right_signatures = (
        side["signature"].combine_chunks().flatten().to_numpy().reshape(len(side), -1)
        for side in (left, right)
    )
    left_vectors = left["vector"].combine_chunks()
    right_vectors = right["vector"].combine_chunks()
    for i in range(0, len(left), _BLOCK_ROWS):
        for j in range(0, len(right), _BLOCK_ROWS):
            blocks = (
                left_signatures[i : i + _BLOCK_ROWS],
                right_signatures[j : j + _BLOCK_ROWS],
            )
            candidates = _build_candidate_mask(*blocks, pivot, index)
            rows = np.flatnonzero(candidates.any(axis=1))
            columns = np.flatnonzero(candidates.any(axis=0))
            if len(rows):
                cosines = (
                    _to_normalized_matrix(left_vectors.take(i + rows))
                    @ _to_normalized_matrix(right_vectors.take(j + columns)).T
                )
                a, b = np.nonzero(
                    candidates[np.ix_(rows, columns)] & (cosines >= min_cosine)
                )
                yield i + rows[a], j + columns[b]


def _build_candidate_mask(
    left: np.ndarray, right: np.ndarray, pivot: int, index: PivotIndex
) -> np.ndarray:
    """Flag signature pairs that share enough pivots and do not co-occur in an inverted list before ``pivot``'s."""
    unique_pivots, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = codes[: len(left)], codes[len(left) :]
    right_indices = np.arange(len(right))[:, None]
    has_pivot, in_earlier_list = np.zeros((2, len(unique_pivots), len(right)), np.uint8)
    has_pivot[right, right_indices] = 1
    indexed_codes = right[:, : index.n_lists]
    in_earlier_list[indexed_codes, right_indices] = unique_pivots[indexed_codes] < pivot

    n_shared = sum(has_pivot[column] for column in left.T)
    n_earlier_lists = sum(in_earlier_list[column] for column in left.T[: index.n_lists])
    return (n_shared >= min(index.min_shared, left.shape[1])) & (n_earlier_lists == 0)
