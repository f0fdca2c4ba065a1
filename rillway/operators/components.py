"""Connected components of a graph, using randomized contraction.

In each iteration, every task finds the components of its local edges and emits one node of each as a root
candidate. Candidates for the same node are linked, and those edges form the next graph. Roots are chosen at
random in each iteration, so the graph shrinks geometrically regardless of its topology. Even a long chain
spread across all tasks converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    least,
    size,
    sort_array,
    struct,
)

from rillway.operators.joins import enrich
from rillway.session import session_settings
from rillway.storage import materialize, scratch_folder
from rillway.tasks import map_batches


def connected_components(edges: DataFrame, edges_in_memory: int = 500_000) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component`` label.

    ``edges`` must have two non-null bigint endpoint columns. A component's label is its minimum node ID or,
    if there is a third bigint column, the minimum of that column over its edges. A task holds at most
    ``edges_in_memory`` edges at a time, and every iteration is materialized to shared storage.
    """
    src, dst, *label_columns = edges.columns
    edges = edges.select(src, dst, *(label_columns or [least(src, dst)])).toDF(
        "a", "b", "component"
    )
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_in_memory)}
    with scratch_folder(edges.sparkSession) as scratch_dir, session_settings(
        edges.sparkSession, arrow_conf
    ):
        steps: list[DataFrame] = []
        while not steps or not edges.isEmpty():
            steps.append(
                materialize(
                    _aggregate_root_candidates(edges, seed=len(steps)), scratch_dir
                )
            )
            edges = _build_root_edges(steps[-1])

        labels = steps.pop().select("node", "component")
        for step in reversed(steps):
            root_labels = materialize(
                labels.toDF("root", "root_component"), scratch_dir
            )
            labels = enrich(step.drop("rivals"), root_labels, ["root"]).select(
                "node", least("component", "root_component").alias("component")
            )
        return materialize(labels)


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of ``a[i]`` and ``b[i]`` for all i. ``roots`` maps each index to its set's minimum."""
    roots = roots.copy()
    while True:
        a, b = roots[a], roots[b]
        disjoint = a != b
        if not disjoint.any():
            return roots
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents


def _aggregate_root_candidates(edges: DataFrame, seed: int) -> DataFrame:
    """Select the ``root`` with the minimum ``component`` per ``node``, listing other candidates in ``rivals``.

    Regardless of its degree, a node gets one candidate from each batch that contains any of its edges.
    """
    candidates = map_batches(
        edges,
        _emit_root_candidates,
        "node bigint, component bigint, root bigint",
        seed=seed,
    )
    ranked = sort_array(collect_set(struct("component", "root")))
    return candidates.groupBy("node").agg(
        ranked[0]["root"].alias("root"),
        ranked[0]["component"].alias("component"),
        F.slice(ranked["root"], 2, size(ranked)).alias("rivals"),
    )


def _emit_root_candidates(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    multiplier = np.random.default_rng(seed).integers(
        1 << 64, dtype=np.uint64
    ) | np.uint64(1)
    for batch in batches:
        src, dst, labels = (column.to_numpy() for column in batch.columns)
        endpoints = np.concatenate([src, dst])
        # Both hash operations are bijective, so all tasks put the nodes in the same random order.
        hashes = endpoints.view(np.uint64) * multiplier
        hashes = (hashes ^ (hashes >> np.uint64(32))) * multiplier
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = union_sets(
            np.arange(len(nodes)), inverse[: len(src)], inverse[len(src) :]
        )
        min_labels = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(min_labels, roots[inverse[: len(src)]], labels)
        yield pa.record_batch(
            {"node": nodes, "component": min_labels[roots], "root": nodes[roots]}
        )


def _build_root_edges(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        col("root").alias("a"), explode("rivals").alias("b"), "component"
    )
