"""k-means with multiple restarts that share each pass over the data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One list of centroids per restart.
Centroids = list[list[list[float]]]

# Sum in fixed point so that results do not depend on row order.
_FIXED_POINT_SCALE = 2**30


def with_cluster_id(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    restarts: int = 32,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add `cluster_id`, assigning points to `k` non-empty clusters (fewer if there are fewer distinct points).

    Features should have a magnitude of at most about 1. Each iteration scans `points` once for all restarts
    and collects only their centroids, whereas MLlib would scan once per restart. Also unlike MLlib, the
    clusters do not depend on partitioning. Iteration stops when no restart improves its cost by more than
    the relative `tolerance`; costs are integers, so termination is guaranteed.
    """
    centroids = _init_centroids(points, feature_cols, k, restarts)
    k = len(centroids[0])
    if k < 2:
        return points.withColumn("cluster_id", F.lit(0).cast("bigint"))

    sum_exprs = [
        F.expr(f"sum(bigint({name} * {_FIXED_POINT_SCALE}))")
        for name in ("nearest", *feature_cols)
    ]
    best_cost, best_centroids, costs = math.inf, centroids[0], [math.inf] * restarts
    while True:
        cluster_stats = (
            _assign_clusters(points, feature_cols, centroids)
            .groupBy("restart", "cluster_id")
            .agg(F.count("*"), *sum_exprs)
        )
        updated_centroids = [list(restart_centroids) for restart_centroids in centroids]
        previous_costs, costs, cluster_counts = costs, [0] * restarts, [0] * restarts
        for restart, cluster, size, cost, *totals in cluster_stats.collect():
            updated_centroids[restart][cluster] = [
                total / size / _FIXED_POINT_SCALE for total in totals
            ]
            costs[restart] += cost
            cluster_counts[restart] += 1
        for restart, cost in enumerate(costs):
            if cluster_counts[restart] == k and cost < best_cost:
                best_cost = cost
                best_centroids = centroids[restart]
        if all(
            cost >= previous_cost * (1 - tolerance)
            for cost, previous_cost in zip(costs, previous_costs)
        ):
            break
        centroids = updated_centroids
    return _assign_clusters(points, feature_cols, [best_centroids]).select(
        *points.columns, "cluster_id"
    )


def _init_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int, restarts: int
) -> Centroids:
    """Initialize with k-means++: sample each centroid weighted by squared distance to the nearest existing one."""
    centroids: Centroids = [[] for _ in range(restarts)]
    point = F.array(*feature_cols)
    for step in range(k):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(step), "restart", point), 12) + 1
        ) / 2.0**52
        weighted_sample = F.min(
            F.struct(-F.log(uniform) / F.col("nearest"), point.alias("point"))
        )["point"]
        candidates = _assign_clusters(points, feature_cols, centroids).filter(
            "nearest > 0"
        )
        for restart, centroid in (
            candidates.groupBy("restart").agg(weighted_sample).collect()
        ):
            centroids[restart].append(centroid)
    return centroids


def _assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Return one row per point and `restart`, with the closest `cluster_id` and its squared distance as `nearest`."""
    # One column per centroid and feature keeps the generated code small enough for the JVM to compile.
    centroid_cols = [
        [f"centre{cluster}_{axis}" for axis in feature_cols]
        for cluster in range(len(centroids[0]))
    ]
    literals = (
        [str(restart), *(f"{value!r}D" for value in chain(*restart_centroids))]
        for restart, restart_centroids in enumerate(centroids)
    )
    restarts_sql = ", ".join(f"struct({', '.join(fields)})" for fields in literals)
    exploded = points.select(
        "*",
        F.expr(f"inline(array({restarts_sql}))").alias(
            "restart", *chain(*centroid_cols)
        ),
    )
    squared_distances = (
        " + ".join(
            f"pow({axis} - {name}, 2)" for axis, name in zip(feature_cols, centroid)
        )
        for centroid in centroid_cols
    )
    return (
        exploded.withColumn(
            "distances", F.expr(f"array({', '.join(squared_distances) or '1D'})")
        )
        .withColumn("nearest", F.array_min("distances"))
        .withColumn("cluster_id", F.expr("array_position(distances, nearest) - 1"))
    )
