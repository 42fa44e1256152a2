"""Station network reports: river connectivity, proximity, weir levels and propagation lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    regexp_replace,
    sequence,
    struct,
    substring_index,
)

from riverstage.domain import SECONDS_PER_HOUR
from riverstage.functions.geo import cartesian_km, great_circle_km
from riverstage.functions.numbers import exact_ratio
from riverstage.functions.times import month_label, time_bucket, utc_month
from riverstage.operators.correlation import lagged_correlations
from riverstage.operators.dedup import first_per_key
from riverstage.operators.graph import (
    connected_components,
    nearest_source,
    shortest_paths,
)
from riverstage.operators.joins import join_lookup, salted_join
from riverstage.operators.pairs import paired_differences
from riverstage.reports.rollups import (
    comparable_mean,
    round_for_report,
    select_series,
    summarise,
    filter_good_quality,
    drop_null_values,
)
from riverstage.reports.thresholds import filter_exceedance_days
from riverstage.scratch import materialize

LINK_KEY = ("upstream_code", "downstream_code")

# Station code suffixes that identify a weir's two gauges.
UPSTREAM_WEIR_SUFFIX = "boven"
DOWNSTREAM_WEIR_SUFFIX = "beneden"

# Join cost per grid cell is quadratic in its station count, so dense cells need many salt buckets.
NEIGHBOUR_SALT_BUCKETS = 10_000


def compute_downstream_reachability(links: DataFrame) -> DataFrame:
    """Return every code reachable downstream of each code, with the minimum hop count."""
    return shortest_paths(_links_to_edges(links)).select(
        col("origin").alias("upstream_code"),
        col("target").alias("downstream_code"),
        "hops",
    )


def find_alarm_reference_stations(
    stations: DataFrame, links: DataFrame, alarms: DataFrame
) -> DataFrame:
    """Map each station to the nearest one with official alarm heights, upstream or itself."""
    codes_with_heights = (
        alarms.dropna(subset=["threshold_cm"]).select("code").distinct()
    )
    sources = stations.join(codes_with_heights, "code", "left_semi").select(
        col("code").alias("node")
    )
    nearest = nearest_source(_links_to_edges(links), sources).select(
        col("node").alias("code"), col("source").alias("reference_code"), "hops"
    )
    return stations.select("code").join(nearest, "code", "left")


def summarise_river_systems(
    daily_levels: DataFrame, stations: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each station's river system (connected component) and its exceedance day count.

    A day counts if any station in the system exceeded its threshold.
    """
    components = connected_components(_links_to_edges(links)).withColumnRenamed(
        "node", "code"
    )
    station_components = materialize(
        stations.join(components, "code", "left").withColumn(
            "component", coalesce("component", "code")
        )
    )
    exceedance_counts = (
        filter_exceedance_days(daily_levels, station_components)
        .groupBy("component")
        .agg(count_distinct("full_date").alias("system_days_above"))
    )
    systems = materialize(
        station_components.groupBy("component")
        .agg(F.min("code").alias("system_code"), count("*").alias("system_stations"))
        .join(exceedance_counts, "component", "left")
        .fillna({"system_days_above": 0})
    )
    codes = station_components.select("code", "component")
    return join_lookup(codes, systems, ["component"], spread_by=["code"]).drop(
        "component"
    )


def find_nearby_stations(stations: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Find every pair of stations within ``radius_km`` of each other.

    This is a spatial join on a 3D grid: each station is indexed in one cell and probes the few
    cells within its radius. A chord is never longer than its arc, so no pair is missed, and the
    grid needs no special cases at the poles or the antimeridian. The join is salted to spread the
    probes of a dense cell across tasks.
    """
    located = stations.dropna(subset=["lat", "lon"]).select(
        "code", "river", col("lat").cast("double"), col("lon").cast("double")
    )
    cell_key = ["x", "y", "z"]
    position = cartesian_km(col("lat"), col("lon"))

    def cell_index(coord_km: Column) -> Column:
        return floor(coord_km / (2 * radius_km))

    def explode_cells_in_radius(coord_km: Column) -> Column:
        return explode(
            sequence(cell_index(coord_km - radius_km), cell_index(coord_km + radius_km))
        )

    probes = located.select(struct("*"), *map(explode_cells_in_radius, position)).toDF(
        "a", *cell_key
    )
    grid_index = located.select(struct("*"), *map(cell_index, position)).toDF(
        "b", *cell_key
    )
    a, b = col("a"), col("b")
    return (
        salted_join(
            probes,
            grid_index,
            cell_key,
            spread_by=["a"],
            total_shares=NEIGHBOUR_SALT_BUCKETS,
        )
        .filter(a["code"] < b["code"])
        .select(
            a["code"].alias("code_a"),
            b["code"].alias("code_b"),
            great_circle_km(a["lat"], a["lon"], b["lat"], b["lon"]).alias(
                "distance_km"
            ),
            coalesce(a["river"] == b["river"], lit(False)).alias("same_river"),
        )
        .filter(col("distance_km") <= radius_km)
    )


def compute_weir_level_difference(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarise the differences between simultaneous levels above and below each weir by month."""
    gauges = stations.filter(col("code").contains(".")).select(
        "station_id",
        regexp_replace("code", r"\.[^.]*\z", "").alias("weir"),
        substring_index("code", ".", -1).alias("side"),
    )
    weir_gauges = gauges.filter(
        col("side").isin(UPSTREAM_WEIR_SUFFIX, DOWNSTREAM_WEIR_SUFFIX)
    )
    readings = drop_null_values(select_series(facts)).select(
        "station_id", "measured_at", "value_cm"
    )
    levels = join_lookup(
        readings, weir_gauges, ["station_id"], spread_by=["measured_at"]
    )
    is_upstream = col("side") == UPSTREAM_WEIR_SUFFIX
    return (
        paired_differences(
            levels, ["weir", "measured_at"], "value_cm", is_left=is_upstream
        )
        .groupBy("weir", utc_month("measured_at").alias("month"))
        .agg(
            F.sum("pairs").alias("pairs"),
            round_for_report(exact_ratio(F.sum("total"), F.sum("pairs"))).alias(
                "avg_difference_cm"
            ),
            F.min("lowest").alias("min_difference_cm"),
            F.max("highest").alias("max_difference_cm"),
        )
        .withColumn("month", month_label("month"))
    )


def estimate_propagation_lag(
    facts: DataFrame,
    stations: DataFrame,
    links: DataFrame,
    max_lag_hours: int = 24,
    min_matches: int = 24,
) -> DataFrame:
    """For each link, find the lag at which the two stations' hourly levels correlate best."""
    correlations = compute_lag_correlations(
        facts, stations, links, max_lag_hours, min_matches
    )
    # Round so that floating-point noise does not break ties between equally good lags.
    scored = correlations.withColumn("misfit", -F.round("correlation", 9))
    return first_per_key(scored, LINK_KEY, ["misfit", "lag_hours"]).drop("misfit")


def compute_lag_correlations(
    facts: DataFrame,
    stations: DataFrame,
    links: DataFrame,
    max_lag_hours: int = 7 * 24,
    min_matches: int = 24,
) -> DataFrame:
    """Cross-correlate the upstream and downstream hourly levels for each link and lag.

    A lag is included if the series overlap for at least ``min_matches`` hours and neither is
    constant. A flat profile, or a peak beyond the first day, suggests that a link's best lag is
    unreliable.
    """
    hour = time_bucket("measured_at", SECONDS_PER_HOUR).alias("time")
    hourly_levels = (
        summarise(filter_good_quality(select_series(facts)), "station_id", hour)
        .join(stations, "station_id")
        .select(col("code").alias("node"), "time", comparable_mean().alias("value"))
    )
    edges = _links_to_edges(links).distinct().filter(col("origin") != col("target"))
    return (
        lagged_correlations(hourly_levels, edges, max_lag_hours)
        .toDF(*LINK_KEY, "lag_hours", "correlation", "matched_hours")
        .filter(col("correlation").isNotNull() & (col("matched_hours") >= min_matches))
    )


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select(
        col("upstream_code").alias("origin"), col("downstream_code").alias("target")
    )
