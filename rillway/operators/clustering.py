"""Deterministic k-means clustering that never produces empty clusters."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    var_pop,
    when,
)

Point = tuple[float, ...]

# Offset in standard deviations. Two centroids this far either side of a mean split their points at that mean.
_CENTROID_PERTURBATION = 1e-3


@dataclass(frozen=True)
class _Cluster:
    size: int
    newcomers: int
    mean: Point
    variance: Point

    @property
    def cost(self) -> float:
        return self.size * sum(self.variance)

    def cut(self, axes: Sequence[int]) -> list[Point]:
        """Return centroids that split this cluster at its mean along each of ``axes``."""
        coordinates = [[value] for value in self.mean]
        for axis in axes:
            offset = _CENTROID_PERTURBATION * math.sqrt(self.variance[axis])
            coordinates[axis] = [self.mean[axis] - offset, self.mean[axis] + offset]
        return list(itertools.product(*coordinates))


def with_cluster(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    output_column: str,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> DataFrame:
    """Add a cluster ID from 0 to ``k - 1``. With fewer than ``k`` distinct points, each is its own cluster.

    Clusters are initialized by splitting features at their means. While there are fewer than ``k``, the
    highest-cost cluster is split along its highest-variance feature. Lloyd's algorithm runs until an
    iteration would reassign at most a ``tolerance`` fraction of the rows. Each iteration aggregates ``df``
    once, so it should be cheap to read.
    """
    previous_centroids: list[Point] = [(0.0,) * len(features)]
    clusters = _compute_cluster_stats(
        df, features, previous_centroids, previous_centroids
    )
    if not clusters:
        return df.withColumn(output_column, lit(0))
    n_rows = clusters[0].size
    centroids = clusters[0].cut(range(min(len(features), int(math.log2(k)))))
    refining = False
    for _ in range(max_passes):
        clusters = _compute_cluster_stats(df, features, centroids, previous_centroids)
        if (
            refining
            and sum(cluster.newcomers for cluster in clusters) <= tolerance * n_rows
        ):
            return df.withColumn(
                output_column, _nearest_centroid(features, previous_centroids)
            )
        worst_cluster = max(clusters, key=lambda cluster: cluster.cost)
        splitting_done = len(clusters) == k or worst_cluster.cost == 0
        refining = splitting_done and len(clusters) == len(centroids)
        previous_centroids = centroids
        centroids = [cluster.mean for cluster in clusters]
        if not splitting_done:
            centroids.remove(worst_cluster.mean)
            centroids += worst_cluster.cut(
                [worst_cluster.variance.index(max(worst_cluster.variance))]
            )
    raise RuntimeError(f"the clusters did not settle within {max_passes} passes")


def _nearest_centroid(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(features, centroid)
        )

    distances = f"array({', '.join(map(squared_distance_sql, centroids))})"
    return expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def _compute_cluster_stats(
    df: DataFrame,
    features: Sequence[str],
    centroids: Sequence[Point],
    previous_centroids: Sequence[Point],
) -> list[_Cluster]:
    """Return the statistics of each non-empty cluster, in the order of ``centroids``."""

    def variance(name: str) -> Column:
        return when(F.min(name) < F.max(name), var_pop(name)).otherwise(0.0)

    clusters = (
        df.withColumns(
            {
                "_now": _nearest_centroid(features, centroids),
                "_before": _nearest_centroid(features, previous_centroids),
            }
        )
        .groupBy("_now")
        .agg(
            count("*"),
            count_if(col("_now") != col("_before")),
            array(*map(avg, features)),
            array(*map(variance, features)),
        )
    )
    return [
        _Cluster(size, n_reassigned, tuple(means), tuple(variances))
        for _, size, n_reassigned, means, variances in sorted(clusters.collect())
    ]
