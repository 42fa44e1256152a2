"""Compare water levels with the official alarm thresholds. Thresholds are inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from riverstage.domain import ALARMS
from riverstage.functions.columns import case_when
from riverstage.functions.numbers import null_to_zero
from riverstage.functions.times import calendar_parts, in_flood_season, utc_date
from riverstage.operators.joins import join_lookup
from riverstage.reports.rollups import (
    avg_and_max_columns,
    rollup_aggregates,
    select_series,
    drop_null_values,
)
from riverstage.reports.thresholds import count_days


def alarm_heights(alarms: DataFrame) -> DataFrame:
    """Pivot thresholds to one row per station code, with year-round and winter columns per alarm.

    Codes without any threshold are dropped. If an alarm has several thresholds, the lowest is used
    as the most conservative.
    """

    def min_threshold(alarm: str, season: str | None) -> Column:
        is_match = (col("alarm") == alarm) & col("season").eqNullSafe(season)
        return F.min(when(is_match, col("threshold_cm")))

    return (
        alarms.filter(col("threshold_cm").isNotNull())
        .groupBy("code")
        .agg(
            *[min_threshold(alarm, None).alias(alarm) for alarm in ALARMS],
            *[
                min_threshold(alarm, "winter").alias(f"winter_{alarm}")
                for alarm in ALARMS
            ],
        )
    )


def alarm_days(
    daily_levels: DataFrame,
    stations: DataFrame,
    alarms: DataFrame,
    by: Sequence[str] = ("code", "year"),
) -> DataFrame:
    """Count the days per group on which any station reached its year-round yellow or orange alarm.

    ``by`` accepts station columns and ``year``, ``month`` or ``season``. A count is null if no
    station in the group has that threshold.
    """
    alarm_names = ("yellow", "orange")
    # Each flag is 1 if the day reaches the alarm, 0 if not, and null if there is no threshold.
    flags = {
        alarm: when(_reaches_alarm(alarm), 1).when(col(alarm).isNotNull(), 0)
        for alarm in alarm_names
    }
    flagged = (
        daily_levels.withColumns(calendar_parts("full_date"))
        .join(stations.join(alarm_heights(alarms), "code", "left"), "station_id")
        .withColumns(flags)
    )
    if not {"station_id", "code"} & set(by):
        max_flags = [F.max(alarm).alias(alarm) for alarm in alarm_names]
        flagged = flagged.groupBy(*by, "full_date").agg(*max_flags)
    return flagged.groupBy(*by).agg(
        *[F.sum(alarm).alias(f"days_{alarm}") for alarm in alarm_names]
    )


def station_overview(
    daily_levels: DataFrame, stations: DataFrame, alarms: DataFrame
) -> DataFrame:
    """Return each station's coordinates, level statistics and yellow alarm day count for a map."""
    station_cols = ["code", "name", "river", "lat", "lon"]
    total_measurements = null_to_zero("readings").alias("total_measurements")
    return (
        stations.join(alarm_heights(alarms), "code", "left")
        .join(daily_levels, "station_id", "left")
        .groupBy("station_id", *station_cols)
        .agg(
            *rollup_aggregates(),
            count_days(_reaches_alarm("yellow"), "yellow").alias("days_yellow"),
        )
        .select(
            *station_cols, total_measurements, *avg_and_max_columns(), "days_yellow"
        )
    )


def alarm_level(facts: DataFrame, stations: DataFrame, alarms: DataFrame) -> DataFrame:
    """Label each level reading with the highest alarm it reaches.

    Stations without alarm thresholds are excluded. During the flood season, a winter threshold
    overrides the year-round threshold where one is defined.
    """
    thresholds = stations.select("station_id", "code").join(
        alarm_heights(alarms), "code"
    )
    readings = join_lookup(
        drop_null_values(select_series(facts)), thresholds, ["station_id"], ["id"]
    )
    is_flood_season = in_flood_season(utc_date("measured_at"))
    effective_thresholds = {
        alarm: coalesce(when(is_flood_season, col(f"winter_{alarm}")), alarm)
        for alarm in ALARMS
    }
    cases = [(col("value_cm") >= col(alarm), alarm) for alarm in reversed(ALARMS)]
    return readings.withColumns(effective_thresholds).select(
        "id",
        "code",
        "measured_at",
        "value_cm",
        case_when(cases).otherwise("none").alias("alarm"),
        case_when((condition, col(alarm)) for condition, alarm in cases).alias(
            "threshold_cm"
        ),
    )


def _reaches_alarm(alarm: str) -> Column:
    return col("max_cm") >= col(alarm)
