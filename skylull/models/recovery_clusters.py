"""Cluster airports by their quarterly traffic profile over the study period."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    floor,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from skylull.analyses.trends import build_departure_series
from skylull.functions.times import months_since
from skylull.sources.scratch import materialize_with_metrics
from skylull.study import DEFAULT_STUDY, Study

MAX_ITERATIONS = 1000
MAX_ATTEMPTS = 50


def cluster_recovery_profiles(
    tracked_df: DataFrame,
    study: Study = DEFAULT_STUDY,
    num_clusters: int = 4,
    min_flights: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Cluster origins with at least ``min_flights`` by their quarterly traffic shares.

    Returns each origin's ``profile``, k-means cluster and distance to the centroid.
    """
    quarter = floor(
        months_since(study.first_day.replace(month=1), "firstseen") / 3
    ).cast("int")
    total_flights = aggregate(
        "counts", lit(0).cast("long"), lambda acc, count: acc + count
    )
    profiles_df, airport_count = materialize_with_metrics(
        build_departure_series(tracked_df, quarter, 4 * len(study.years))
        .withColumn("flights", total_flights)
        .where(col("flights") >= min_flights)
        .withColumn(
            "profile", transform("counts", lambda count: count / col("flights"))
        )
        .drop("counts"),
        F.count("*"),
    )
    centroids = (
        _fit_centroids(profiles_df, num_clusters, seed) if airport_count else [[0.0]]
    )
    nearest = array_min(
        transform(
            lit(centroids),
            lambda centroid, label: struct(
                _euclidean_distance(col("profile"), centroid).alias("distance"),
                label.alias("cluster"),
            ),
        )
    )
    return profiles_df.withColumn("nearest", nearest).select(
        "origin", "flights", "profile", "nearest.cluster", "nearest.distance"
    )


def _fit_centroids(
    profiles_df: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Return sorted, converged centroids, retrying with a new seed if any cluster is empty."""
    distinct = [
        row.profile
        for row in profiles_df.select("profile").distinct().take(num_clusters + 1)
    ]
    if len(distinct) <= num_clusters:
        return sorted(distinct)
    features_df = profiles_df.select(array_to_vector("profile").alias("features"))
    for attempt in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, tol=1e-12, maxIter=MAX_ITERATIONS, seed=seed + attempt
        )
        model = kmeans.fit(features_df)
        if all(model.summary.clusterSizes):
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_ATTEMPTS} attempts"
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
