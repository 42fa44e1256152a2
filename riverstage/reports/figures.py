"""The monthly summary that feeds the whole dashboard, and the station metrics derived from it.

The summary stores daily peaks instead of exceedance day counts, and omits station names. It
therefore stays valid when thresholds or stations change; only new facts make a month stale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    create_map,
    date_format,
    explode,
    flatten,
    inline,
    lit,
    size,
    struct,
    trunc,
    when,
)

from riverstage.domain import DISCHARGE, LEVEL, MEASURED, WARNING_THRESHOLD
from riverstage.functions.times import month_label, utc_date
from riverstage.reports.dashboard import (
    DISCHARGES,
    STATION_SUMMARY,
    THRESHOLD_DAYS,
    WATER_LEVELS,
)
from riverstage.reports.rollups import (
    decimal_mean,
    rollup_aggregates,
    round_for_report,
    summarise,
)

MONTHLY_SUMMARY_SCHEMA = """
    station_id BIGINT, grootheid STRING, first_day DATE, last_day DATE, readings BIGINT,
    valued BIGINT, sum_cm DECIMAL(28,3), min_cm DECIMAL(18,3), max_cm DECIMAL(18,3),
    peaks ARRAY<STRUCT<full_date: DATE, max_cm: DECIMAL(18,3)>>
"""
METRIC_KEY = ("section", "code", "period", "measure")


def summarise_by_month(facts: DataFrame) -> DataFrame:
    """Aggregate measured levels and discharges per station, quantity and UTC month."""
    is_dashboard_series = col("grootheid").isin(LEVEL, DISCHARGE) & (
        col("proces_type") == MEASURED
    )
    series_key = ["station_id", "grootheid"]
    day = utc_date("measured_at").alias("full_date")
    return (
        summarise(facts.filter(is_dashboard_series), *series_key, day)
        .groupBy(*series_key, trunc("full_date", "month").alias("month"))
        .agg(
            F.min("full_date").alias("first_day"),
            F.max("full_date").alias("last_day"),
            *rollup_aggregates(),
            collect_list(struct("full_date", "max_cm")).alias("peaks"),
        )
        .drop("month")
    )


def enrich_monthly_summary(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station attributes and exceedance dates (``high_days``), dropping unknown stations."""
    threshold = col(WARNING_THRESHOLD).alias("threshold_cm")
    exceedance_days = F.filter(
        "peaks", lambda peak: peak["max_cm"] > col("threshold_cm")
    )["full_date"]
    station_attributes = stations.select(
        "station_id", "code", "name", "river", threshold
    )
    return (
        summary.join(station_attributes, "station_id")
        .withColumns(
            {"month": trunc("first_day", "month"), "high_days": exceedance_days}
        )
        .withColumn("days_above", size("high_days").cast("bigint"))
        .drop("peaks")
    )


def compute_station_metrics(enriched_summary: DataFrame) -> DataFrame:
    """Compute one dashboard ``value`` per ``METRIC_KEY`` from ``enrich_monthly_summary`` output."""

    def entry_struct(section: str, period: Column) -> Column:
        return struct(lit(section).alias("section"), period.alias("period"))

    level_entries = array(
        entry_struct(WATER_LEVELS.name, month_label("month")),
        entry_struct(THRESHOLD_DAYS.name, date_format("month", "yyyy")),
        entry_struct(STATION_SUMMARY.name, lit("all")),
    )
    discharge_entries = array(entry_struct(DISCHARGES.name, month_label("month")))
    is_threshold_section = col("section") == THRESHOLD_DAYS.name
    exceedance_days = array_distinct(
        flatten(collect_list(when(is_threshold_section, col("high_days"))))
    )
    day_metrics = create_map(lit("days"), size("high_days").cast("double"))
    value_metrics = create_map(
        lit("avg"),
        round_for_report(decimal_mean()),
        lit("max"),
        round_for_report("max_cm"),
    )
    entries = when(col("grootheid") == LEVEL, level_entries).otherwise(
        discharge_entries
    )
    measures = explode(
        when(is_threshold_section, day_metrics).otherwise(value_metrics)
    ).alias("measure", "value")
    return (
        enriched_summary.select("*", inline(entries))
        .groupBy("section", "code", "period")
        .agg(*rollup_aggregates(), exceedance_days.alias("high_days"))
        .select("section", "code", "period", measures)
        .filter(~is_threshold_section | (col("value") > 0))
    )


def find_changed_metrics(
    before: DataFrame, after: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the metrics that are new (even if null) or changed in the ``after`` summary."""
    old, new = (
        compute_station_metrics(enrich_monthly_summary(summary, stations))
        for summary in (before, after)
    )
    old = old.withColumnRenamed("value", "old_value").withColumn("existed", lit(True))
    return (
        new.withColumnRenamed("value", "new_value")
        .join(old, list(METRIC_KEY), "left")
        .filter(
            col("existed").isNull() | ~col("old_value").eqNullSafe(col("new_value"))
        )
        .select(*METRIC_KEY, "old_value", "new_value")
    )
