"""Level and discharge statistics by station and period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    grouping,
    percentile_approx,
    struct,
    trunc,
    weekofyear,
    when,
)

from riverstage.domain import (
    DISCHARGE,
    HIGH_THRESHOLDS,
    LEVEL,
    LOW_THRESHOLD,
    WARNING_THRESHOLD,
)
from riverstage.functions.numbers import null_to_zero
from riverstage.functions.times import (
    calendar_parts,
    iso_year,
    month_label,
    utc_date,
    utc_month,
)
from riverstage.reports.rollups import (
    decimal_mean,
    date_range_aggregates,
    avg_and_max_columns,
    summary_aggregates,
    rollup_aggregates,
    round_for_report,
    select_series,
    summarise,
    filter_good_quality,
    drop_null_values,
)


def summarise_monthly_levels(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the mean and maximum measured level per station and UTC month."""
    return _summarise_monthly_quantity(facts, stations, LEVEL, "cm")


def summarise_monthly_discharge(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the mean and maximum measured discharge per station and UTC month."""
    return _summarise_monthly_quantity(facts, stations, DISCHARGE, "m3s")


def station_summary(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each measured station's all-time mean and maximum level and its warning threshold."""
    threshold = round_for_report(WARNING_THRESHOLD).alias("threshold_cm")
    return (
        summarise(select_series(facts), "station_id")
        .join(stations, "station_id")
        .select("code", "name", "river", *avg_and_max_columns(), threshold)
    )


def summarise_dataset(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return a single row with the station, river and level reading counts and the date range."""
    station_stats = (
        select_series(facts)
        .groupBy("station_id")
        .agg(*summary_aggregates(), *date_range_aggregates())
    )
    return compute_headline_metrics(station_stats.join(stations, "station_id"))


def compute_headline_metrics(station_stats: DataFrame) -> DataFrame:
    """Aggregate station statistics into dataset-wide totals.

    Requires the columns ``station_id``, ``river``, ``readings``, ``first_day`` and ``last_day``.
    """
    return station_stats.agg(
        count_distinct("station_id").alias("total_stations"),
        count_distinct("river").alias("total_rivers"),
        null_to_zero(F.sum("readings")).alias("total_measurements"),
        F.min("first_day").alias("data_from"),
        F.max("last_day").alias("data_to"),
    )


def build_level_cube(
    facts: DataFrame,
    stations: DataFrame,
    by: Sequence[str] = ("river", "year", "season"),
) -> DataFrame:
    """Compute mean level, maximum level and reading count for every subset of the ``by`` columns.

    ``by`` may contain station columns and ``year``, ``month`` or ``season``. ``grain`` names the
    grouping set, which distinguishes a subtotal's null from a station without a river.
    """
    monthly = summarise(
        select_series(facts), "station_id", utc_month("measured_at").alias("day")
    )
    grain = concat_ws("+", *[when(grouping(name) == 0, name) for name in by])
    return (
        monthly.withColumns(calendar_parts("day"))
        .join(stations, "station_id")
        .cube(*by)
        .agg(grain.alias("grain"), *rollup_aggregates())
        .select(
            when(col("grain") == "", "total").otherwise(col("grain")).alias("grain"),
            *by,
            decimal_mean().cast("double").alias("avg_level_cm"),
            col("max_cm").alias("max_level_cm"),
            col("readings").alias("total_measurements"),
        )
    )


def compute_yoy_avg_delta(
    facts: DataFrame, stations: DataFrame, by: Sequence[str] = ("code",)
) -> DataFrame:
    """Compute the yearly mean level and its year-over-year change per ``by`` station columns."""
    year = F.year(utc_date("measured_at")).alias("year")
    # A range frame yields null after a missing year, whereas ``lag`` would use an earlier year.
    previous_year_window = Window.partitionBy(*by).orderBy("year").rangeBetween(-1, -1)
    return (
        summarise(select_series(facts), "station_id", year)
        .join(stations, "station_id")
        .groupBy(*by, "year")
        .agg(*rollup_aggregates())
        .withColumn("mean", decimal_mean())
        .withColumn("previous", F.max("mean").over(previous_year_window))
        .select(
            *by,
            "year",
            round_for_report("mean", 3).alias("avg_cm"),
            round_for_report("previous", 3).alias("previous_avg_cm"),
            round_for_report(col("mean") - col("previous"), 3).alias("delta_cm"),
        )
    )


def find_annual_extremes(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Find each station's yearly high and low good-quality level, and when each first occurred."""
    year = F.year(utc_date("measured_at")).alias("year")
    # The minimum struct holds the extreme value, with ties broken by the earliest timestamp.
    high = F.min(struct((-col("value_cm")).alias("negated_cm"), "measured_at"))
    low = F.min(struct("value_cm", "measured_at"))
    extremes = {
        "high_cm": -high["negated_cm"],
        "high_at": high["measured_at"],
        "low_cm": low["value_cm"],
        "low_at": low["measured_at"],
    }
    return (
        filter_good_quality(select_series(facts))
        .groupBy("station_id", year)
        .agg(*[value.alias(name) for name, value in extremes.items()])
        .join(stations, "station_id")
        .select("code", "year", *extremes)
    )


def build_weekly_heatmap(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the mean level per station and ISO week, omitting weeks without a non-null value."""
    week_start = trunc(utc_date("measured_at"), "week").alias("monday")
    return (
        summarise(drop_null_values(select_series(facts)), "station_id", week_start)
        .join(stations, "station_id")
        .select(
            "code",
            iso_year("monday").alias("iso_year"),
            weekofyear("monday").alias("iso_week"),
            "readings",
            round_for_report(decimal_mean()).alias("avg_cm"),
        )
    )


def build_trend_with_thresholds(
    daily_levels: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the daily mean and maximum level, with the station's thresholds on every row."""
    return daily_levels.join(stations, "station_id").select(
        "code",
        "full_date",
        col("valued").alias("readings"),
        *avg_and_max_columns(),
        LOW_THRESHOLD,
        *HIGH_THRESHOLDS,
    )


def estimate_level_percentiles(
    facts: DataFrame,
    stations: DataFrame,
    percentiles: Sequence[int] = (5, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate level percentiles per station using a mergeable sketch.

    Each estimate is an observed value with a rank error of at most ``readings / accuracy``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    sketch = percentile_approx(col("value_cm").cast("double"), quantiles, accuracy)
    columns = [
        col("levels")[i].alias(f"p{percentile:02d}_cm")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        drop_null_values(select_series(facts))
        .groupBy("station_id")
        .agg(count("*").alias("readings"), sketch.alias("levels"))
        .join(stations, "station_id")
        .select("code", "readings", *columns)
    )


def _summarise_monthly_quantity(
    facts: DataFrame, stations: DataFrame, quantity: str, unit: str
) -> DataFrame:
    month = utc_month("measured_at").alias("month")
    return (
        summarise(select_series(facts, quantity), "station_id", month)
        .join(stations, "station_id")
        .select(
            month_label("month").alias("month"),
            "code",
            "name",
            "river",
            *avg_and_max_columns(unit),
        )
    )
