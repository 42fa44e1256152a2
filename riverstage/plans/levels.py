"""Queries for water level and discharge statistics."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.plans import sql_parts as sql
from riverstage.reports import levels
from riverstage.reports.rollups import summarise_daily_levels
from riverstage.sources.tables import Tables


def monthly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum water level per station and month."""
    tables = Tables(spark, data_dir)
    return levels.summarise_monthly_levels(tables.facts(), tables.stations())


MONTHLY_LEVELS_SQL = f"""
WITH {sql.LEVELS}
SELECT month, code, name, river, {sql.mean()} AS avg_cm, {sql.PEAK} AS max_cm
FROM levels GROUP BY month, code, name, river
"""


def monthly_discharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum discharge per station and month."""
    tables = Tables(spark, data_dir)
    return levels.summarise_monthly_discharge(tables.facts(), tables.stations())


MONTHLY_DISCHARGE_SQL = f"""
WITH {sql.LEVELS}
SELECT month, code, name, river, {sql.mean()} AS avg_m3s, {sql.PEAK} AS max_m3s
FROM measured WHERE grootheid = 'Q' GROUP BY month, code, name, river
"""


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's all-time mean and maximum level, and its warning level."""
    tables = Tables(spark, data_dir)
    return levels.station_summary(tables.facts(), tables.stations())


STATION_SUMMARY_SQL = f"""
WITH {sql.LEVELS}
SELECT code, name, river, {sql.mean()} AS avg_cm, {sql.PEAK} AS max_cm,
       licht_verhoogd::DOUBLE AS threshold_cm
FROM levels GROUP BY code, name, river, licht_verhoogd
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stations, rivers and level readings, and the date range covered."""
    tables = Tables(spark, data_dir)
    return levels.summarise_dataset(tables.facts(), tables.stations())


DATASET_SUMMARY_SQL = f"""
WITH {sql.LEVELS}
SELECT count(DISTINCT station_id) AS total_stations, count(DISTINCT river) AS total_rivers,
       count(*) AS total_measurements, min(full_date) AS data_from, max(full_date) AS data_to
FROM levels
"""


def level_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of mean level, maximum level and reading count by river, year and season."""
    tables = Tables(spark, data_dir)
    return levels.build_level_cube(tables.facts(), tables.stations())


LEVEL_MEASURES_SQL = f"""
WITH {sql.LEVELS}
SELECT ['river+year+season', 'river+year', 'river+season', 'river', 'year+season', 'year',
        'season', 'total'][grouping(river, year, season) + 1] AS grain,
       river, year, season, avg(value_cm) AS avg_level_cm, max(value_cm) AS max_level_cm,
       count(*) AS total_measurements
FROM (SELECT *, {sql.season("full_date")} AS season FROM levels)
GROUP BY CUBE (river, year, season) HAVING count(*) > 0
"""


def yoy_avg_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's annual mean level and its year-over-year change."""
    tables = Tables(spark, data_dir)
    return levels.compute_yoy_avg_delta(tables.facts(), tables.stations())


YOY_AVG_DELTA_SQL = f"""
WITH {sql.LEVELS},
years AS (
    SELECT code, year, (sum(value_cm) * 1000)::HUGEINT AS s, count(value_cm)::HUGEINT AS n
    FROM levels GROUP BY code, year)
SELECT a.code, a.year, {sql.rounded_ratio("a.s", "(1000 * a.n)", 3)} AS avg_cm,
       {sql.rounded_ratio("b.s", "(1000 * b.n)", 3)} AS previous_avg_cm,
       {sql.rounded_ratio("(a.s * b.n - b.s * a.n)", "(1000 * a.n * b.n)", 3)} AS delta_cm
FROM years a LEFT JOIN years b ON b.code = a.code AND b.year = a.year - 1
"""


def annual_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's annual maximum and minimum good-quality level, with timestamps."""
    tables = Tables(spark, data_dir)
    return levels.find_annual_extremes(tables.facts(), tables.stations())


ANNUAL_EXTREMES_SQL = f"""
WITH {sql.LEVELS}
SELECT code, year, max(value_cm) AS high_cm,
       first(measured_at ORDER BY value_cm DESC, measured_at) AS high_at,
       min(value_cm) AS low_cm, first(measured_at ORDER BY value_cm, measured_at) AS low_at
FROM valued WHERE quality_code = 0 GROUP BY code, year
"""


def week_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean level per station and ISO week, to show seasonality."""
    tables = Tables(spark, data_dir)
    return levels.build_weekly_heatmap(tables.facts(), tables.stations())


WEEK_HEATMAP_SQL = f"""
WITH {sql.LEVELS}
SELECT code, isoyear(full_date)::INT AS iso_year, week(full_date)::INT AS iso_week,
       count(*) AS readings, {sql.mean()} AS avg_cm
FROM valued GROUP BY code, iso_year, iso_week
"""


def trend_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily mean and maximum level alongside its thresholds."""
    tables = Tables(spark, data_dir)
    daily_levels_df = summarise_daily_levels(tables.facts())
    return levels.build_trend_with_thresholds(daily_levels_df, tables.stations())


TREND_WITH_THRESHOLDS_SQL = f"""
WITH {sql.LEVELS}
SELECT code, full_date, count(value_cm) AS readings, {sql.mean()} AS avg_cm, {sql.PEAK} AS max_cm,
       verlaagd, licht_verhoogd, verhoogd, hoogwater, extreem_hoogwater
FROM levels GROUP BY ALL
"""


def approx_level_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate level percentiles per station, as a reference where thresholds are missing."""
    tables = Tables(spark, data_dir)
    return levels.estimate_level_percentiles(tables.facts(), tables.stations())
