"""Flood crest detection and tracking of flood waves across linked stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    explode,
    struct,
    unix_micros,
)

from riverstage.domain import SECONDS_PER_HOUR, WARNING_THRESHOLD
from riverstage.functions.numbers import floor_div
from riverstage.functions.times import MICROS_PER_SECOND
from riverstage.operators.graph import connected_components
from riverstage.operators.joins import join_lookup
from riverstage.operators.sequences import local_maxima
from riverstage.reports.rollups import select_series, filter_good_quality
from riverstage.scratch import materialize_as_parquet

CREST_WINDOW_HOURS = 72
MAX_TRAVEL_HOURS = 48
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def detect_flood_crests(
    facts: DataFrame, stations: DataFrame, crest_hours: int = CREST_WINDOW_HOURS
) -> DataFrame:
    """Return good-quality levels above the warning level that are maxima within ``crest_hours``.

    Ties are broken by earliest timestamp, then lowest id. Readings at or below the warning level
    cannot outrank a crest, so they are filtered out in the scan.
    """
    reading_cols = ["station_id", "id", "measured_at", "value_cm"]
    levels = filter_good_quality(select_series(facts)).select(*reading_cols)
    thresholds = stations.select("station_id", "code", WARNING_THRESHOLD).dropna()
    exceedances = materialize_as_parquet(
        join_lookup(levels, thresholds, ["station_id"], spread_by=["id"])
        .filter(col("value_cm") > col(WARNING_THRESHOLD))
        .select(*reading_cols, "code")
    )
    epoch_micros = unix_micros("measured_at")
    sort_key = struct("value_cm", -epoch_micros, bitwise_not("id"))
    return local_maxima(
        exceedances,
        ["station_id"],
        sort_key,
        epoch_micros,
        crest_hours * MICROS_PER_HOUR,
    )


def track_flood_waves(
    facts: DataFrame,
    stations: DataFrame,
    links: DataFrame,
    crest_hours: int = CREST_WINDOW_HOURS,
    travel_hours: int = MAX_TRAVEL_HOURS,
) -> DataFrame:
    """Return each crest with its wave id, hours since the wave began and the wave's station count.

    A crest is linked to a crest at a station directly upstream if it occurs at most
    ``travel_hours`` later. A wave is a connected component of linked crests, identified by the id
    of its earliest crest.
    """
    crests = materialize_as_parquet(detect_flood_crests(facts, stations, crest_hours))
    components = connected_components(
        _link_downstream_crests(crests, links, travel_hours * MICROS_PER_HOUR)
    )
    labelled_crests = materialize_as_parquet(
        crests.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        ).withColumn("component", coalesce("component", "id"))
    )
    waves = materialize_as_parquet(
        labelled_crests.groupBy("component").agg(
            F.min(struct("measured_at", "id")).alias("first"),
            count_distinct("station_id").alias("wave_stations"),
        )
    )
    elapsed_micros = unix_micros("measured_at") - unix_micros("first.measured_at")
    return join_lookup(labelled_crests, waves, ["component"], spread_by=["id"]).select(
        "id",
        "code",
        "measured_at",
        "value_cm",
        col("first.id").alias("wave_id"),
        (elapsed_micros / MICROS_PER_HOUR).alias("travel_hours"),
        "wave_stations",
    )


def _link_downstream_crests(
    crests: DataFrame, links: DataFrame, max_travel_micros: int
) -> DataFrame:
    """Return edges from each crest to those directly downstream within ``max_travel_micros``.

    The range join is bucketed by time: a match can only be in the same bucket or the next.
    """
    crest_times = crests.select("code", "id", unix_micros("measured_at"))
    upstream = crest_times.toDF("upstream_code", "origin", "left_at")
    downstream = crest_times.toDF("downstream_code", "target", "arrived_at")
    origin_bucket, target_bucket = (
        floor_div(name, max_travel_micros + 1) for name in ("left_at", "arrived_at")
    )
    return (
        join_lookup(upstream, links.distinct(), ["upstream_code"], spread_by=["origin"])
        .withColumn("block", explode(array(origin_bucket, origin_bucket + 1)))
        .join(
            downstream.withColumn("block", target_bucket), ["downstream_code", "block"]
        )
        .filter((col("arrived_at") - col("left_at")).between(0, max_travel_micros))
        .select("origin", "target")
    )
