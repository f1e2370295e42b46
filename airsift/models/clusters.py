"""Cluster stations by daily profile into types such as traffic, evening or night-time sites.

MLlib's k-means initialization depends on partitioning and may leave clusters empty. These clusters must be reproducible
and non-empty, so Lloyd's algorithm is implemented as plain aggregations with deterministic initialization.
"""

import json
import math
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from airsift.functions import aliased_columns
from airsift.sources.tables import read_table
from airsift.storage.scratch import cached, materialize

Centroids = list[list[float]]

_HOURS = range(24)
_ROUNDING_ERROR = 1e-12


def daily_profiles(curated: DataFrame) -> DataFrame:
    """Return each station's 24 hour-of-day index means divided by their average, if all exist and it is positive."""
    means = ", ".join(f"max(IF(hour = {hour}, index_mean, NULL))" for hour in _HOURS)
    return (
        curated.groupBy(
            "station_name", *aliased_columns(hour="hour(last_updated_datetime)")
        )
        .agg(*aliased_columns(index_mean="avg(air_index)"))
        .groupBy("station_name")
        .agg(*aliased_columns(means=f"array({means})"))
        .selectExpr(
            "*",
            f"aggregate(means, 0D, (total, mean) -> total + mean) / {len(_HOURS)} AS average",
        )
        .filter("average > 0")
        .selectExpr(
            "station_name", "transform(means, mean -> mean / average) AS profile"
        )
    )


def cluster_profiles(profiles: DataFrame, count: int = 4) -> DataFrame:
    """Run k-means to convergence and add each station's ``cluster_no`` and ``centre_distance``.

    Produces ``count`` clusters, capped at the number of distinct profiles and numbered by their minimum station name.
    """
    profiles = materialize(profiles)
    seeds = (
        profiles.select("profile")
        .distinct()
        .selectExpr("profile", "xxhash64(profile) AS lot")
    )
    centroids = [seed.profile for seed in seeds.orderBy("lot", "profile").take(count)]
    visited = []
    with cached(profiles):
        while centroids not in visited:
            visited.append(centroids)
            clusters = _summarise_clusters(
                _assign_clusters(profiles, centroids)
            ).collect()
            centroids = _next_centres(
                profiles,
                centroids,
                {cluster.cluster_no: cluster.mean for cluster in clusters},
            )
    if centroids != visited[-1]:
        raise ArithmeticError(
            f"k-means is caught in a cycle of {len(visited) - visited.index(centroids)} steps"
        )
    cluster_order = ", ".join(
        str(cluster.cluster_no)
        for cluster in sorted(clusters, key=attrgetter("first_name"))
    )
    cluster_no_expr = f"int(array_position(CAST(array({cluster_order}) AS ARRAY<INT>), cluster_no)) - 1"
    return _assign_clusters(profiles, centroids).selectExpr(
        *profiles.columns, f"{cluster_no_expr} AS cluster_no", "centre_distance"
    )


def _next_centres(
    profiles: DataFrame, centroids: Centroids, means: dict[int, list[float]]
) -> Centroids:
    """Update centroids to their cluster means, reseeding empty clusters with the profile farthest from any centroid.

    Updates within rounding error are skipped; otherwise two nearly equal profiles could swap clusters indefinitely.
    """
    new_centroids = [
        (
            centroids[cluster_no]
            if math.dist(centroids[cluster_no], mean) <= _ROUNDING_ERROR
            else mean
        )
        for cluster_no, mean in sorted(means.items())
    ]
    while len(new_centroids) < len(centroids):
        new_centroids.append(
            _assign_clusters(profiles, new_centroids)
            .selectExpr("max(struct(centre_distance, profile)).profile")
            .first()[0]
        )
    return new_centroids


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign each profile to its nearest centroid. Passing centroids as one JSON literal avoids repeated codegen."""
    distance = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x))"
    distances = f"transform(from_json('{json.dumps(centroids)}', 'array<array<double>>'), centre -> {distance})"
    return profiles.selectExpr("*", f"{distances} AS distances").selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
        "array_min(distances) AS centre_distance",
    )


def _summarise_clusters(assignments: DataFrame) -> DataFrame:
    """Return each cluster's minimum station name and mean profile. Decimal sums make the mean order-independent."""
    means = ", ".join(
        f"double(sum(CAST(profile[{hour}] AS DECIMAL(38, 14)))) / count(*)"
        for hour in _HOURS
    )
    return assignments.groupBy("cluster_no").agg(
        *aliased_columns(first_name="min(station_name)", mean=f"array({means})")
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily pollution profile."""
    return cluster_profiles(
        daily_profiles(read_table(spark, data_dir, "curated_store"))
    )
