"""Frequency and duration of threshold exceedances per station.

Threshold comparisons are strict. Official alarms, whose thresholds are inclusive, are in
``riverstage.reports.alarms``. ``daily_summary`` is the daily level summary described in
``riverstage.reports.rollups``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    desc,
    struct,
    unix_date,
    when,
    year,
)

from riverstage.domain import HIGH_THRESHOLDS, LOW_THRESHOLD, WARNING_THRESHOLD
from riverstage.functions.columns import explode_literals
from riverstage.functions.times import in_flood_season, utc_date
from riverstage.operators.joins import fits_broadcast, join_lookup
from riverstage.operators.ranking import top_per_group
from riverstage.operators.sequences import with_run_number
from riverstage.reports.rollups import (
    summarise_daily_levels,
    avg_and_max_columns,
    rollup_aggregates,
    filter_observed,
    select_series,
)


def is_above(threshold_col: str = WARNING_THRESHOLD) -> Column:
    """Return whether a summary row's maximum level exceeds the value in ``threshold_col``."""
    return col("max_cm") > col(threshold_col)


def count_days(condition: Column, threshold_col: str) -> Column:
    """Count a station's daily rows matching ``condition``; null if its threshold is not set."""
    return when(count(threshold_col) > 0, count_if(condition))


def summarise_daily_high_levels(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarise daily levels for reports that only count exceedance days.

    Use it in place of ``summarise_daily_levels`` as input to ``filter_exceedance_days``. If the
    warning levels are small enough to broadcast, readings that do not exceed theirs are dropped
    in the scan, so most days are never shuffled. Otherwise summarising all days first is cheaper.
    """
    thresholds = stations.select(
        col("station_id").alias("_id"), WARNING_THRESHOLD
    ).dropna()
    if fits_broadcast(thresholds):
        join_condition = [
            col("station_id") == col("_id"),
            col("value_cm") > col(WARNING_THRESHOLD),
        ]
        facts = facts.join(broadcast(thresholds), join_condition, "left_semi")
    return summarise_daily_levels(facts)


def filter_exceedance_days(daily_summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the daily summary rows above the warning level, joined with their station."""
    return _join_observed_days(daily_summary, stations).filter(is_above())


def threshold_days(daily_summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Count days above the warning level per station and UTC year, omitting years with none."""
    return (
        filter_exceedance_days(daily_summary, stations)
        .groupBy("station_id", "code", _year_column(), "name", "river")
        .agg(count("*").alias("days_above"))
        .drop("station_id")
    )


def build_yearly_overview(daily_summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the reading count, maximum level and exceedance days per station and year."""
    return (
        daily_summary.join(stations, "station_id")
        .groupBy("station_id", "code", _year_column(), "name", "river")
        .agg(*rollup_aggregates(), count_if(is_above()).alias("days_above"))
        .select("code", "year", "name", "river", "readings", "max_cm", "days_above")
    )


def find_threshold_exceedances(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each level reading above its station's warning level, with the excess."""
    excess = (col("value_cm") - col("threshold_cm")).alias("excess_cm")
    return _filter_readings_above_threshold(facts, stations).select(
        "id", "code", "measured_at", "value_cm", "threshold_cm", excess
    )


def compute_breach_rate(daily_summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the yearly fraction of observed days above the warning level; null if it is unset."""
    return (
        _join_observed_days(daily_summary, stations)
        .groupBy("station_id", "code", _year_column())
        .agg(count("*").alias("days_observed"), _count_days_above().alias("days_above"))
        .withColumn("breach_rate", col("days_above") / col("days_observed"))
        .drop("station_id")
    )


def rank_breaching_stations(
    daily_summary: DataFrame, stations: DataFrame, overall: int = 10, per_river: int = 3
) -> DataFrame:
    """Return the top stations by days above the warning level, overall and per river."""
    is_river_scope = col("scope") == "river"
    candidates = (
        filter_exceedance_days(daily_summary, stations)
        .groupBy("station_id", "code", "name", "river")
        .agg(count("*").alias("days_above"))
        .withColumn("scope", explode_literals(["overall", "river"]))
        .filter(~is_river_scope | col("river").isNotNull())
        .withColumn("league", when(is_river_scope, col("river")))
    )
    order_by = [desc("days_above"), "code"]
    return (
        top_per_group(
            candidates, "place", order_by, ["scope", "league"], max(overall, per_river)
        )
        .filter(col("place") <= when(is_river_scope, per_river).otherwise(overall))
        .select("scope", "code", "place", "name", "river", "days_above")
    )


def build_threshold_matrix(daily_summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Count each station's days below the low threshold and above each high threshold."""
    days_below = count_days(col("min_cm") < col(LOW_THRESHOLD), LOW_THRESHOLD)
    return (
        stations.join(filter_observed(daily_summary), "station_id", "left")
        .groupBy("station_id", "code", "name")
        .agg(
            count("full_date").alias("days_observed"),
            days_below.alias(f"days_below_{LOW_THRESHOLD}"),
            *[
                _count_days_above(name).alias(f"days_above_{name}")
                for name in HIGH_THRESHOLDS
            ],
        )
        .drop("station_id")
    )


def summarise_flood_seasons(daily_summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarise levels per station and flood season, labelled by the year the season ends."""
    season_year = year(add_months("full_date", 6)).alias("season_year")
    return (
        _join_observed_days(daily_summary, stations)
        .filter(in_flood_season("full_date"))
        .groupBy("station_id", "code", season_year)
        .agg(
            *rollup_aggregates(),
            count("*").alias("days_observed"),
            _count_days_above().alias("days_above"),
        )
        .select(
            "code", "season_year", *avg_and_max_columns(), "days_observed", "days_above"
        )
    )


def find_flood_episodes(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's runs of consecutive days above the warning level, with their peaks."""
    # The minimum of this struct is the highest level, with ties broken by earliest timestamp.
    peak_sort_key = struct((-col("value_cm")).alias("negated_cm"), "measured_at")
    daily_peaks = (
        _filter_readings_above_threshold(facts, stations)
        .groupBy("station_id", "code", utc_date("measured_at").alias("full_date"))
        .agg(F.min(peak_sort_key).alias("peak"))
    )
    epoch_day = unix_date("full_date")
    return (
        with_run_number(daily_peaks, ["station_id"], epoch_day, epoch_day, max_gap=1)
        .groupBy("station_id", "run_no", "code")
        .agg(
            F.min("full_date").alias("start_date"),
            F.max("full_date").alias("end_date"),
            count("*").cast("int").alias("days_above"),
            (-F.min("peak")["negated_cm"]).alias("peak_cm"),
            F.min("peak")["measured_at"].alias("peak_at"),
        )
        .drop("station_id", "run_no")
    )


def compute_threshold_change_impact(
    daily_summary: DataFrame, stations: DataFrame, proposed_registry: DataFrame
) -> DataFrame:
    """Compare yearly days above the warning level before and after loading a proposed registry."""
    old_col = "old_threshold_cm"
    new_col = "new_threshold_cm"
    changed_stations = (
        stations.select("station_id", "code", col(WARNING_THRESHOLD).alias(old_col))
        .join(
            proposed_registry.select("code", col(WARNING_THRESHOLD).alias(new_col)),
            "code",
        )
        .filter(~col(old_col).eqNullSafe(col(new_col)))
    )
    return (
        _join_observed_days(daily_summary, changed_stations)
        .groupBy("station_id", "code", _year_column(), old_col, new_col)
        .agg(
            count_if(is_above(old_col)).alias("days_before"),
            count_if(is_above(new_col)).alias("days_after"),
        )
        .withColumn("days_change", col("days_after") - col("days_before"))
        .drop("station_id")
    )


def _join_observed_days(daily_summary: DataFrame, stations: DataFrame) -> DataFrame:
    return filter_observed(daily_summary).join(stations, "station_id")


def _filter_readings_above_threshold(
    facts: DataFrame, stations: DataFrame
) -> DataFrame:
    thresholds = stations.select(
        "station_id", "code", col(WARNING_THRESHOLD).alias("threshold_cm")
    )
    readings = join_lookup(
        select_series(facts), thresholds, ["station_id"], spread_by=["measured_at"]
    )
    return readings.filter(col("value_cm") > col("threshold_cm"))


def _count_days_above(threshold_col: str = WARNING_THRESHOLD) -> Column:
    return count_days(is_above(threshold_col), threshold_col)


def _year_column() -> Column:
    return year("full_date").alias("year")
