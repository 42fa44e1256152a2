"""Cluster stations by the shape of their seasonal level pattern."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    get,
    lit,
    log,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from riverstage.functions.times import utc_date
from riverstage.reports.rollups import (
    comparable_mean,
    select_series,
    summarise,
    drop_null_values,
)
from riverstage.scratch import materialize

MONTHS = 12

# Profiles are stored as fixed-point integers. Integer sums do not depend on the order in which
# tasks finish, so the clustering is deterministic.
Z_SCORE_SCALE = 1_000_000_000

Centroid = list[float]


def seasonal_profiles(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's peak month and its twelve monthly mean levels as z-scores.

    The z-scores are multiplied by ``Z_SCORE_SCALE``. Stations with a missing month or constant
    monthly means have no seasonal profile and are excluded.
    """
    month = F.month(utc_date("measured_at")).alias("month")
    means = col("means")

    def average(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x) / MONTHS

    def to_z_score(deviation: Column) -> Column:
        return F.round(deviation / col("spread") * Z_SCORE_SCALE).cast("bigint")

    return (
        summarise(drop_null_values(select_series(facts)), "station_id", month)
        .withColumn("mean", comparable_mean())
        .groupBy("station_id")
        .agg(sort_array(collect_list(struct("month", "mean")))["mean"].alias("means"))
        .filter((size(means) == MONTHS) & (array_min(means) < array_max(means)))
        .withColumn("centre", average(means))
        .withColumn("deviations", transform(means, lambda mean: mean - col("centre")))
        .withColumn("spread", sqrt(average(transform("deviations", lambda d: d * d))))
        .join(stations, "station_id")
        .select(
            "code",
            array_position(means, array_max(means)).cast("int").alias("peak_month"),
            transform("deviations", to_z_score).alias("profile"),
        )
    )


def station_regime_clusters(
    facts: DataFrame,
    stations: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.004,
) -> DataFrame:
    """Cluster the seasonal profiles with k-means and add each one's distance to its centroid.

    Iteration stops once no centroid moves by more than ``tolerance``. At that point, no other
    centroid is closer to a station than its own by more than twice the tolerance. Unlike MLlib's
    k-means, the result is independent of partitioning, and empty clusters are reseeded as long as
    there are enough distinct profiles.
    """
    profiles = materialize(seasonal_profiles(facts, stations))
    new_centroids: list[Centroid] = []
    while True:
        centroids = _seed_missing_centroids(new_centroids, profiles, num_clusters)
        distances = _centroid_distances(centroids)
        nearest = (array_position(distances, array_min(distances)) - 1).cast("int")
        assigned = profiles.withColumn("cluster", nearest)
        new_centroids = _compute_centroids(assigned)
        shifts = map(math.dist, centroids, new_centroids)
        if len(new_centroids) == len(centroids) and all(
            shift <= tolerance * Z_SCORE_SCALE for shift in shifts
        ):
            distance = (
                get(_centroid_distances(new_centroids), "cluster") / Z_SCORE_SCALE
            )
            return assigned.select(
                "code", "peak_month", "cluster", distance.alias("distance")
            )


def _centroid_distances(centroids: list[Centroid]) -> Column:
    """Return the Euclidean distance from ``profile`` to each centroid."""

    def euclidean_distance(centroid: Column) -> Column:
        squares = zip_with("profile", centroid, lambda x, y: F.pow(x - y, 2))
        return sqrt(aggregate(squares, lit(0.0), lambda acc, x: acc + x))

    return transform(lit(centroids).cast("array<array<double>>"), euclidean_distance)


def _seed_missing_centroids(
    centroids: list[Centroid], profiles: DataFrame, num_clusters: int
) -> list[Centroid]:
    """Add centroids with k-means++, sampling deterministically by a hash of the station code."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        weight = (
            F.pow(array_min(_centroid_distances(centroids)), 2)
            if centroids
            else lit(1.0)
        )
        uniform = (
            pmod(xxhash64("code", lit(len(centroids))), lit(Z_SCORE_SCALE)) + 0.5
        ) / Z_SCORE_SCALE
        # Weighted sampling: a profile scores highest with probability proportional to its weight.
        score = weight / -log(uniform)
        sampled = (
            profiles.filter(weight > 0)
            .orderBy(score.desc(), "code")
            .select("profile")
            .first()
        )
        if sampled is None:
            break
        centroids.append([float(value) for value in sampled.profile])
    return centroids


def _compute_centroids(assigned: DataFrame) -> list[Centroid]:
    means = array(
        *[F.sum(col("profile")[month]) / count("*") for month in range(MONTHS)]
    )
    return [
        centroid
        for _, centroid in sorted(assigned.groupBy("cluster").agg(means).collect())
    ]
