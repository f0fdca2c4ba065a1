"""Pairwise comparison within groups of any size, and connected-component labeling of the resulting links."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from rillway.operators.components import connected_components, union_sets
from rillway.operators.joins import enrich
from rillway.storage import materialize
from rillway.tasks import ship_library

# Takes two tables and yields the (left, right) indices of linked rows in batches of bounded size.
FindLinks = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]]

_NO_ID = np.iinfo(np.int64).max


def duplicate_aggregates(id_column: str) -> list[Column]:
    """Return the ``first_id`` and ``n_copies`` aggregates used to collapse exact duplicates into one node."""
    return [
        coalesce(F.min(id_column), lit(_NO_ID)).alias("first_id"),
        count("*").alias("n_copies"),
    ]


def link_within_groups(
    members: DataFrame,
    keys: Sequence[str],
    find_links: FindLinks,
    rows_per_part: int,
    folder: str,
) -> DataFrame:
    """Compare each pair of ``members`` (``node``, :func:`duplicate_aggregates`, ...) sharing ``keys`` exactly once.

    Groups larger than ``rows_per_part`` are hash-partitioned into parts of roughly that size. Each pair of parts
    is compared separately, so no task holds a large group. Instead of emitting pairs, a task returns one row per
    linked node, with its link count and its ``root`` in a spanning forest that has the same connectivity.
    """
    large_groups = (
        members.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_part).alias("n_parts"))
        .where("n_parts > 1")
    )
    n_parts = coalesce("n_parts", lit(1))
    replicated = (
        enrich(members, materialize(large_groups, folder), keys)
        .withColumn("part", pmod(xxhash64("node"), n_parts))
        .withColumn("other", explode(sequence(lit(0), n_parts - 1)))
        .withColumns({"low": least("part", "other"), "high": greatest("part", "other")})
        .drop("n_parts", "other")
    )

    def compare_parts(rows: pa.Table) -> pa.Table:
        return _build_spanning_forest(rows.combine_chunks(), find_links)

    ship_library(members.sparkSession)
    schema = "node bigint, root bigint, first_id bigint, n_links bigint"
    return materialize(
        replicated.groupBy(*keys, "low", "high").applyInArrow(compare_parts, schema),
        folder,
    )


def _build_spanning_forest(rows: pa.Table, find_links: FindLinks) -> pa.Table:
    nodes, first_ids, n_copies, part, low, high = (
        rows[name].to_numpy()
        for name in ("node", "first_id", "n_copies", "part", "low", "high")
    )
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    roots = np.arange(len(rows))
    n_links = np.zeros(len(rows), np.int64)
    for left_idx, right_idx in (
        find_links(rows.take(left), rows.take(right))
        if len(left) and len(right)
        else ()
    ):
        a, b = left[left_idx], right[right_idx]
        if low[0] == high[0]:
            a, b = a[a < b], b[a < b]
        np.add.at(n_links, a, n_copies[b])
        np.add.at(n_links, b, n_copies[a])
        roots = union_sets(roots, a, b)
    forest = pa.table(
        {"node": nodes, "root": nodes[roots], "first_id": first_ids, "n_links": n_links}
    )
    return forest.filter(n_links > 0)


def label_nodes(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """Add ``component_id`` (the minimum id in the node's component) and ``n_links`` (the link count per duplicate)."""
    link_counts = forest.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(forest.select("node", "root", "first_id"))
    output_columns = {
        "n_links": col("n_copies") - 1 + zeroifnull("n_links"),
        "component_id": nullif(least("first_id", "component"), lit(_NO_ID)),
    }
    return (
        nodes.join(components.join(link_counts, "node"), "node", "left")
        .withColumns(output_columns)
        .drop("component")
    )
