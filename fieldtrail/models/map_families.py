"""K-means clustering of mappings by size and structure."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.operators import wiring
from fieldtrail.operators.relational import cached, add_columns, aggregate_by
from fieldtrail.runtime.concurrency import run_concurrently

NUM_CLUSTERS = 8
NUM_RESTARTS = 4

_SIZE_FEATURES = {
    "transformations": "array_size(steps)",
    "links": "array_size(wires)",
    "physical_fields": "aggregate(steps, 0, (total, step) -> total + array_size(step.fields))",
    "ports": "aggregate(steps, 0, (total, step) -> total + array_size(step.ports))",
    "manual_mappings": "array_size(array_compact(flatten(steps.assignments).toField.ID))",
}


def map_sizes(current_docs: DataFrame) -> DataFrame:
    """Return each map's five entity counts and ``point``, their log1p-scaled feature vector."""
    sizes = add_columns(
        wiring.resolve_step_links(current_docs), **_SIZE_FEATURES
    ).select("map_id", *_SIZE_FEATURES)
    return add_columns(
        sizes, point=f"array({', '.join(f'log1p({name})' for name in _SIZE_FEATURES)})"
    )


def assign_clusters(
    sizes: DataFrame, num_clusters: int = NUM_CLUSTERS, num_restarts: int = NUM_RESTARTS
) -> DataFrame:
    """Add a ``cluster`` column to materialized map sizes, using the lowest-cost k-means run."""
    centroids = [
        row.point
        for row in sizes.select("point").distinct().limit(num_clusters + 1).collect()
    ]
    if not centroids:
        return add_columns(sizes, cluster="0")
    if len(centroids) > num_clusters:
        with cached(
            sizes.select(array_to_vector("point").alias("features"))
        ) as features:
            estimators = [
                KMeans(k=num_clusters, seed=seed, maxIter=100)
                for seed in range(num_restarts)
            ]
            models = run_concurrently(
                sizes.sparkSession,
                *(partial(kmeans.fit, features) for kmeans in estimators),
            )
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    distances_expr = f"array({', '.join(_euclidean_distance(_array_literal(centroid)) for centroid in centroids)})"
    with_distances = add_columns(sizes, distances=distances_expr)
    nearest_cluster_expr = "int(array_position(distances, array_min(distances))) - 1"
    return add_columns(with_distances, cluster=nearest_cluster_expr).drop("distances")


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size (``maps``) and centroid (``mean``)."""
    centroid_expr = (
        f"array({', '.join(f'avg(point[{i}])' for i in range(len(_SIZE_FEATURES)))})"
    )
    return aggregate_by(assignments, ["cluster"], maps="count(*)", mean=centroid_expr)


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return each map with its cluster and its Euclidean distance from the cluster's centroid."""
    # Safe to broadcast: there is one row per cluster, regardless of the number of maps.
    joined = assignments.join(F.broadcast(centroids), "cluster")
    return joined.selectExpr(
        "map_id",
        *_SIZE_FEATURES,
        "cluster",
        f"{_euclidean_distance('mean')} AS distance",
    )


def _array_literal(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def _euclidean_distance(centroid: str) -> str:
    squared_diffs = (
        f"pow(point[{i}] - {centroid}[{i}], 2)" for i in range(len(_SIZE_FEATURES))
    )
    return f"sqrt({' + '.join(squared_diffs)})"
