"""Queries for the dashboard payload, filters, tables and charts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riverstage.jobs import publish, refresh
from riverstage.plans import sql_parts as sql
from riverstage.plans.levels import (
    DATASET_SUMMARY_SQL,
    MONTHLY_DISCHARGE_SQL,
    MONTHLY_LEVELS_SQL,
    STATION_SUMMARY_SQL,
)
from riverstage.plans.thresholds import THRESHOLD_DAYS_SQL
from riverstage.reports import charts, dashboard, levels
from riverstage.reports.thresholds import summarise_daily_high_levels
from riverstage.scratch import new_scratch_path
from riverstage.sources.tables import Tables


def _grid_sql(
    source: str, period: str, value_col: str, axis: str, hole: str = "NULL"
) -> str:
    return f"""
WITH source AS (FROM ({source}) WHERE name IS NOT NULL),
sliced AS (
    SELECT '' AS river_filter, * FROM source
    UNION ALL SELECT river, * FROM source WHERE river <> ''),
cells AS (
    FROM sliced QUALIFY code = max(code) OVER (PARTITION BY river_filter, name, {period})),
grid AS (
    SELECT DISTINCT names.river_filter, name, {period}
    FROM (SELECT DISTINCT river_filter, name FROM sliced) AS names
    JOIN (SELECT DISTINCT river_filter, {period} FROM sliced) AS axis ON axis.river_filter = {axis})
SELECT river_filter, name, {period}, coalesce({value_col}, {hole}) AS {value_col}
FROM grid LEFT JOIN cells USING (river_filter, name, {period})
"""


def build_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five dashboard sections as one JSON payload and return its entries."""
    output_path = new_scratch_path(spark, "dashboard")
    today = datetime.now(UTC).date()
    return publish.build_dashboard(
        Tables(spark, data_dir).warehouse, today, output_path
    )


BUILD_DASHBOARD_SQL = f"""
SELECT 'water_levels' AS section, row_number() OVER (ORDER BY month, code) AS entry_no,
       code, name, river, month AS period, avg_cm AS avg_value, max_cm AS max_value
FROM ({MONTHLY_LEVELS_SQL})
UNION ALL BY NAME
SELECT 'discharge' AS section, row_number() OVER (ORDER BY month, code) AS entry_no,
       code, name, river, month AS period, avg_m3s AS avg_value, max_m3s AS max_value
FROM ({MONTHLY_DISCHARGE_SQL})
UNION ALL BY NAME
SELECT 'station_summary' AS section, row_number() OVER (ORDER BY river, name, code) AS entry_no,
       code, name, river, avg_cm AS avg_value, max_cm AS max_value, threshold_cm
FROM ({STATION_SUMMARY_SQL})
UNION ALL BY NAME
SELECT 'threshold_days' AS section, row_number() OVER (ORDER BY code, year) AS entry_no,
       code, name, river, year::VARCHAR AS period, days_above
FROM ({THRESHOLD_DAYS_SQL})
UNION ALL BY NAME
SELECT 'summary' AS section, 1 AS entry_no, * FROM ({DATASET_SUMMARY_SQL})
"""


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots, refresh the dashboard and return the station metrics that changed."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "dashboard")
    polled_df = tables.polled_readings()
    today = datetime.now(UTC).date()
    return refresh.refresh_dashboard(
        polled_df, tables.trial_warehouse(), today, output_path
    )


REFRESH_DASHBOARD_SQL = f"""
WITH {sql.inserted(sql.ACCEPTED_POLLS, "row_id")},
measured AS (
    SELECT is_after, code, grootheid, measured_at, value_cm, licht_verhoogd
    FROM (SELECT *, unnest([false, true]) AS is_after FROM facts
          UNION ALL BY NAME SELECT *, true AS is_after FROM inserted)
    JOIN dim_station USING (station_id)
    WHERE proces_type = 'meting' AND grootheid IN ('WATHTE', 'Q')),
placed AS (
    SELECT *, if(grootheid = 'Q', 'discharge', 'water_levels') AS section,
           strftime(measured_at, '%Y-%m') AS period FROM measured
    UNION ALL SELECT *, 'station_summary', 'all' FROM measured WHERE grootheid = 'WATHTE'),
figures(is_after, section, code, period, measure, value) AS (
    SELECT is_after, section, code, period, 'avg', {sql.mean()} FROM placed GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT is_after, section, code, period, 'max', {sql.PEAK} FROM placed GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT is_after, 'threshold_days', code, strftime(measured_at, '%Y'), 'days',
           count(DISTINCT measured_at::DATE)
    FROM measured WHERE grootheid = 'WATHTE' AND value_cm > licht_verhoogd GROUP BY 1, 2, 3, 4)
SELECT section, code, period, measure,
       max(value) FILTER (NOT is_after) AS old_value, max(value) FILTER (is_after) AS new_value
FROM figures GROUP BY 1, 2, 3, 4 HAVING count(*) = 1 OR old_value IS DISTINCT FROM new_value
"""


def payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON size of each dashboard section, flagging those over the size limit."""
    tables = Tables(spark, data_dir)
    return dashboard.payload_sizes(
        dashboard.dashboard_entries(tables.facts(), tables.stations())
    )


def _section_size_sql(section: str, source: str) -> str:
    return f"""SELECT '{section}' AS section, count(*) AS entries,
       length(coalesce(to_json(list(entry))::VARCHAR, '[]')) AS json_chars, 80 AS limit_kb
FROM ({source}) AS entry"""


PAYLOAD_SIZES_SQL = f"""
WITH sections AS (
    {_section_size_sql("water_levels", MONTHLY_LEVELS_SQL)}
    UNION ALL {_section_size_sql("discharge", MONTHLY_DISCHARGE_SQL)}
    UNION ALL {_section_size_sql("threshold_days", THRESHOLD_DAYS_SQL)}
    UNION ALL {_section_size_sql("station_summary", STATION_SUMMARY_SQL)})
SELECT section, entries, json_chars, json_chars / 1024 AS size_kb, size_kb > limit_kb AS too_large
FROM (FROM sections
      UNION ALL SELECT 'total', sum(entries)::BIGINT, sum(json_chars)::BIGINT, 100 FROM sections)
"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's river filter options and the station names for each."""
    tables = Tables(spark, data_dir)
    return charts.filter_options(tables.facts(), tables.stations())


FILTER_OPTIONS_SQL = f"""
WITH {sql.LEVELS},
choices AS (
    SELECT '' AS river_filter, name FROM levels
    UNION SELECT river, name FROM levels WHERE river <> '')
SELECT river_filter, name, dense_rank() OVER (ORDER BY river_filter) - 1 AS river_no,
       row_number() OVER (PARTITION BY river_filter ORDER BY name) AS name_no
FROM choices WHERE name IS NOT NULL
"""


def sort_station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the station table's rows by each sortable column, ascending and descending."""
    tables = Tables(spark, data_dir)
    return charts.sort_station_table(
        levels.station_summary(tables.facts(), tables.stations())
    )


SORT_STATION_TABLE_SQL = f"WITH summary AS ({STATION_SUMMARY_SQL})" + "UNION ALL".join(
    f"""
SELECT '{column}' AS sort_column, '{direction}' AS direction, code,
       row_number() OVER (ORDER BY coalesce({column}, {fill_value}) {direction}, code) AS sort_rank,
       name, river, avg_cm, max_cm, threshold_cm
FROM summary
"""
    for columns, fill_value in (
        (charts.SORTABLE_TEXT_COLUMNS, "''"),
        (charts.SORTABLE_NUMERIC_COLUMNS, "0"),
    )
    for column in columns
    for direction in ("asc", "desc")
)


def level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return level chart data per river filter, as a dense grid of station name by month."""
    tables = Tables(spark, data_dir)
    return charts.level_series(tables.facts(), tables.stations())


LEVEL_SERIES_SQL = _grid_sql(
    MONTHLY_LEVELS_SQL, "month", "avg_cm", axis="names.river_filter"
)


def discharge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discharge chart data per river filter, with one month axis shared by all filters."""
    tables = Tables(spark, data_dir)
    return charts.discharge_series(tables.facts(), tables.stations())


DISCHARGE_SERIES_SQL = _grid_sql(MONTHLY_DISCHARGE_SQL, "month", "avg_m3s", axis="''")


def threshold_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for days per year above the warning level, per river filter."""
    tables = Tables(spark, data_dir)
    daily_high_df = summarise_daily_high_levels(tables.facts(), tables.stations())
    return charts.threshold_series(daily_high_df, tables.stations())


THRESHOLD_SERIES_SQL = _grid_sql(
    THRESHOLD_DAYS_SQL, "year", "days_above", axis="names.river_filter", hole="0"
)
