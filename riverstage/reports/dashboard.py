"""The five sections of the dashboard, computed from a single scan of the facts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    day,
    explode,
    expr,
    greatest,
    length,
    lit,
    when,
)

from riverstage.domain import DISCHARGE, LEVEL, MEASURED, WARNING_THRESHOLD
from riverstage.functions.columns import explode_literals, case_when
from riverstage.functions.documents import to_compact_json
from riverstage.functions.numbers import count_distinct_small
from riverstage.functions.times import month_label, utc_date, utc_month
from riverstage.operators.joins import join_lookup
from riverstage.operators.ranking import with_row_number
from riverstage.reports.levels import compute_headline_metrics
from riverstage.reports.rollups import (
    decimal_mean,
    date_range_aggregates,
    summary_aggregates,
    rollup_aggregates,
)
from riverstage.scratch import materialize

# Per-section and total size limits, above which the payload is slow to load in a browser.
SECTION_LIMIT_KB = 80
TOTAL_LIMIT_KB = 100
TOTAL = "total"


@dataclass(frozen=True)
class Section:
    """A payload section, defined by its sort columns and its JSON fields as SQL expressions."""

    name: str
    order: tuple[str, ...]
    fields: tuple[str, ...]


_STATION_COLUMNS = ("name", "river", "code")

SUMMARY = Section(
    "summary",
    (),
    ("total_stations", "total_rivers", "total_measurements", "data_from", "data_to"),
)
WATER_LEVELS = Section(
    "water_levels",
    ("period", "code"),
    (
        "period AS month",
        *_STATION_COLUMNS,
        "avg_value AS avg_cm",
        "max_value AS max_cm",
    ),
)
DISCHARGES = Section(
    "discharge",
    ("period", "code"),
    (
        "period AS month",
        *_STATION_COLUMNS,
        "avg_value AS avg_m3s",
        "max_value AS max_m3s",
    ),
)
THRESHOLD_DAYS = Section(
    "threshold_days",
    ("code", "period"),
    (*_STATION_COLUMNS, "try_cast(period AS INT) AS year", "days_above"),
)
STATION_SUMMARY = Section(
    "station_summary",
    ("river", "name", "code"),
    (*_STATION_COLUMNS, "avg_value AS avg_cm", "max_value AS max_cm", "threshold_cm"),
)
LIST_SECTIONS = (WATER_LEVELS, DISCHARGES, THRESHOLD_DAYS, STATION_SUMMARY)
SECTIONS = (SUMMARY, *LIST_SECTIONS)


def dashboard_entries(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per entry of each ``section``. Columns unused by a section are null."""
    return entries_from_monthly_summaries(_aggregate_station_months(facts, stations))


def entries_from_monthly_summaries(monthly_summaries: DataFrame) -> DataFrame:
    """Build the ``dashboard_entries`` rows from enriched monthly summaries of each series."""
    monthly_summaries = materialize(monthly_summaries)
    monthly_levels = monthly_summaries.filter(col("grootheid") == LEVEL)
    station_cols = ["code", "name", "river"]
    metric_cols = [
        F.round(decimal_mean(), 1).alias("avg_value"),
        F.round("max_cm", 1).alias("max_value"),
    ]

    def section_literal(section: Section) -> Column:
        return lit(section.name).alias("section")

    section_name = when(col("grootheid") == LEVEL, WATER_LEVELS.name).otherwise(
        DISCHARGES.name
    )
    monthly = monthly_summaries.select(
        section_name.alias("section"),
        *station_cols,
        month_label("month").alias("period"),
        *metric_cols,
    )
    all_time = (
        monthly_levels.groupBy("station_id", *station_cols, "threshold_cm")
        .agg(*rollup_aggregates())
        .select(
            section_literal(STATION_SUMMARY),
            *station_cols,
            *metric_cols,
            "threshold_cm",
        )
    )
    yearly = (
        monthly_levels.filter(col("days_above") > 0)
        .groupBy(
            "station_id", *station_cols, date_format("month", "yyyy").alias("period")
        )
        .agg(F.sum("days_above").alias("days_above"))
        .select(section_literal(THRESHOLD_DAYS), *station_cols, "period", "days_above")
    )
    headline = compute_headline_metrics(monthly_levels).select(
        section_literal(SUMMARY), "*"
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [monthly, all_time, yearly, headline],
    )


def with_entry_number(entries: DataFrame) -> DataFrame:
    """Add ``entry_no``, the row number of each entry within its section. Nulls sort last."""
    sort_keys = [
        case_when(
            (col("section") == section.name, col(section.order[key_index]))
            for section in SECTIONS
            if key_index < len(section.order)
        ).asc_nulls_last()
        for key_index in range(max(len(section.order) for section in SECTIONS))
    ]
    numbered = with_row_number(entries, "entry_no", sort_keys, group=["section"])
    return numbered.select("section", "entry_no", *entries.drop("section").columns)


def cast_decimals_to_double(entries: DataFrame) -> DataFrame:
    """Cast the decimal columns to double, matching the values that payload consumers see."""
    decimal_cols = ("avg_value", "max_value", "threshold_cm")
    return entries.withColumns(
        {name: col(name).cast("double") for name in decimal_cols}
    )


def entry_json() -> Column:
    """Serialise an entry as a JSON object with the fields of its section."""
    return case_when(
        (col("section") == section.name, to_compact_json(*map(expr, section.fields)))
        for section in SECTIONS
    )


def payload_sizes(entries: DataFrame) -> DataFrame:
    """Check the compact JSON size of each list section, and their ``total``, against the limits."""
    section_names = entries.sparkSession.range(1).select(
        explode_literals(section.name for section in LIST_SECTIONS).alias("section")
    )
    section_sizes = entries.groupBy("section").agg(
        count("*").alias("entries"), F.sum(length(entry_json())).alias("characters")
    )
    brackets_and_commas = greatest(col("entries") + 1, lit(2))
    limit_kb = when(col("section") == TOTAL, TOTAL_LIMIT_KB).otherwise(SECTION_LIMIT_KB)
    return (
        section_names.join(section_sizes, "section", "left")
        .fillna(0)
        .withColumn("section", explode(array("section", lit(TOTAL))))
        .groupBy("section")
        .agg(
            F.sum("entries").alias("entries"),
            F.sum(col("characters") + brackets_and_commas).alias("json_chars"),
        )
        .withColumn("size_kb", col("json_chars") / 1024)
        .withColumn("too_large", col("size_kb") > limit_kb)
    )


def _aggregate_station_months(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the aggregates needed by all sections, per station, quantity and month."""
    measurements = facts.filter(
        col("grootheid").isin(LEVEL, DISCHARGE) & (col("proces_type") == MEASURED)
    )
    thresholds = stations.select("station_id", WARNING_THRESHOLD)
    exceedance_day = when(
        col("value_cm") > col(WARNING_THRESHOLD), day(utc_date("measured_at"))
    )
    station_attributes = stations.select(
        "station_id",
        "code",
        "name",
        "river",
        col(WARNING_THRESHOLD).alias("threshold_cm"),
    )
    return (
        join_lookup(measurements, thresholds, ["station_id"], spread_by=["measured_at"])
        .groupBy("station_id", "grootheid", utc_month("measured_at").alias("month"))
        .agg(
            *summary_aggregates(),
            count_distinct_small(exceedance_day).alias("days_above"),
            *date_range_aggregates(),
        )
        .join(station_attributes, "station_id")
    )
