"""Operating regimes: clusters of ticks with similar lag, delay and replica count."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    greatest,
    lit,
    log1p,
    max_by,
    sqrt,
)

from eventlens.functions.numbers import is_finite
from eventlens.operators.scaling import distinct_ticks, running_replicas
from eventlens.policy import DEPLOYED_POLICY, Policy
from eventlens.session import materialize

FEATURE_NAMES = ("lag", "delay", "size")

# Clustering has converged when at most this fraction of ticks is closer to another cluster's centroid.
CONVERGENCE_TOLERANCE = 0.002

Centroids = Sequence[Sequence[float]]


def cluster_load_regimes(
    ticks: DataFrame,
    num_clusters: int = 4,
    policy: Policy = DEPLOYED_POLICY,
    seed: int = 1,
) -> DataFrame:
    """Return each measured tick's k-means cluster (``regime``), numbered by ascending lag, and ``distance`` to its centroid."""
    measured_ticks = ticks.where(is_finite("consumer_lag") & is_finite("p95_delay_ms"))
    points = materialize(
        distinct_ticks(
            measured_ticks, "consumer_lag", "p95_delay_ms", "replicas"
        ).select(
            "service",
            "tick_at",
            log1p(greatest("consumer_lag", lit(0.0)) / policy.lag_target).alias("lag"),
            (col("p95_delay_ms") / policy.delay_target_ms).alias("delay"),
            (running_replicas() / policy.max_replicas).alias("size"),
        )
    )
    assignments, centroids = _assign_clusters(
        points, _fit_centroids(points, num_clusters, seed)
    )
    # MLlib stops when the centroids move less than a fixed distance, which is unreliable for tightly packed points,
    # so continue with Lloyd's iterations. If a cluster becomes empty, reseed it with the farthest point.
    while centroids:
        is_misassigned = (
            array_min(_centroid_distances(centroids)) < col("distance") - 1e-12
        )
        misassigned_fraction, max_distance, farthest_point = assignments.agg(
            avg(is_misassigned.cast("double")),
            F.max("distance"),
            max_by(array(*FEATURE_NAMES), "distance"),
        ).first()
        new_centroids = (
            [farthest_point]
            if len(centroids) < num_clusters and max_distance >= 1e-12
            else []
        )
        if not new_centroids and misassigned_fraction <= CONVERGENCE_TOLERANCE:
            break
        assignments, centroids = _assign_clusters(points, [*centroids, *new_centroids])
    return assignments.select("service", "tick_at", "regime", "distance")


def _fit_centroids(points: DataFrame, num_clusters: int, seed: int) -> Centroids:
    if points.isEmpty():
        return [[0.0] * len(FEATURE_NAMES)]
    vectors = points.select(array_to_vector(array(*FEATURE_NAMES)).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-3).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _assign_clusters(
    points: DataFrame, centroids: Centroids
) -> tuple[DataFrame, Centroids]:
    """Assign points to their nearest centroid. Return them with ``regime`` and ``distance``, plus the updated centroids."""
    distances = _centroid_distances(centroids)
    assignments = points.withColumn(
        "nearest", array_position(distances, array_min(distances))
    )
    clusters = (
        assignments.groupBy("nearest")
        .agg(array(*map(avg, FEATURE_NAMES)).alias("mean"))
        .collect()
    )
    clusters.sort(key=lambda cluster: cluster.mean)
    updated_centroids = [cluster.mean for cluster in clusters]
    regime = (
        array_position(
            lit([cluster.nearest for cluster in clusters]).cast("array<bigint>"),
            col("nearest"),
        )
        - 1
    )
    labeled = assignments.withColumn("regime", regime.cast("int"))
    return (
        labeled.withColumn(
            "distance", get(_centroid_distances(updated_centroids), col("regime"))
        ),
        updated_centroids,
    )


def _centroid_distances(centroids: Centroids) -> Column:
    squared_distances = (
        sum(
            (col(feature) - value) ** 2
            for feature, value in zip(FEATURE_NAMES, centroid)
        )
        for centroid in centroids
    )
    return array(*map(sqrt, squared_distances)).cast("array<double>")
