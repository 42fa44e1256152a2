"""Query plans that compare water levels with station thresholds and official alarm thresholds."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.plans import sql_parts as sql
from riverstage.reports import alarms, thresholds
from riverstage.reports.rollups import summarise_daily_levels
from riverstage.sources.tables import Tables


def _count_days_sql(operator: str, threshold: str) -> str:
    day_count = f"count(DISTINCT full_date) FILTER (value_cm {operator} {threshold})"
    return f"CASE WHEN max({threshold}) IS NOT NULL THEN {day_count} END"


_ALL_YEAR_HEIGHTS = """heights AS (
    SELECT code, min(threshold_cm) FILTER (alarm = 'yellow') AS yellow,
           min(threshold_cm) FILTER (alarm = 'orange') AS orange
    FROM alarm_levels WHERE season IS NULL GROUP BY code)"""


def threshold_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days above the warning level per station and year."""
    tables = Tables(spark, data_dir)
    stations = tables.stations()
    daily_highs = thresholds.summarise_daily_high_levels(tables.facts(), stations)
    return thresholds.threshold_days(daily_highs, stations)


THRESHOLD_DAYS_SQL = f"""
WITH {sql.LEVELS}
SELECT code, year, name, river, count(DISTINCT full_date) AS days_above
FROM levels WHERE value_cm > licht_verhoogd GROUP BY code, year, name, river
"""


def threshold_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find level readings that exceed their station's warning level."""
    tables = Tables(spark, data_dir)
    return thresholds.find_threshold_exceedances(tables.facts(), tables.stations())


THRESHOLD_EXCEEDANCES_SQL = f"""
WITH {sql.LEVELS}
SELECT id, code, measured_at, value_cm, licht_verhoogd AS threshold_cm,
       (value_cm - licht_verhoogd)::DECIMAL(19,3) AS excess_cm
FROM levels WHERE value_cm > licht_verhoogd
"""


def breach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of observed days above the warning level per station and year."""
    tables = Tables(spark, data_dir)
    daily_levels = summarise_daily_levels(tables.facts())
    return thresholds.compute_breach_rate(daily_levels, tables.stations())


BREACH_RATE_SQL = f"""
WITH {sql.LEVELS}
SELECT code, year, count(DISTINCT full_date) AS days_observed,
       {_count_days_sql(">", "licht_verhoogd")} AS days_above, days_above / days_observed AS breach_rate
FROM valued GROUP BY code, year
"""


def top_breaching_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by days above the warning level: the top 10 overall and top 3 per river."""
    tables = Tables(spark, data_dir)
    daily_highs = thresholds.summarise_daily_high_levels(
        tables.facts(), tables.stations()
    )
    return thresholds.rank_breaching_stations(daily_highs, tables.stations())


TOP_BREACHING_STATIONS_SQL = f"""
WITH {sql.LEVELS},
totals AS (
    SELECT code, name, river, {sql.DAYS_ABOVE} AS days_above
    FROM levels GROUP BY code, name, river HAVING days_above > 0)
SELECT 'overall' AS scope, code, (row_number() OVER (ORDER BY days_above DESC, code))::INT AS place,
       name, river, days_above
FROM totals QUALIFY place <= 10
UNION ALL
SELECT 'river', code,
       (row_number() OVER (PARTITION BY river ORDER BY days_above DESC, code))::INT AS place,
       name, river, days_above
FROM totals WHERE river IS NOT NULL QUALIFY place <= 3
"""


def threshold_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's days below its low threshold and above each high threshold."""
    tables = Tables(spark, data_dir)
    daily_levels = summarise_daily_levels(tables.facts())
    return thresholds.build_threshold_matrix(daily_levels, tables.stations())


THRESHOLD_MATRIX_SQL = f"""
WITH {sql.LEVELS}
SELECT code, name, count(DISTINCT full_date) AS days_observed,
       {_count_days_sql("<", "verlaagd")} AS days_below_verlaagd,
       {_count_days_sql(">", "licht_verhoogd")} AS days_above_licht_verhoogd,
       {_count_days_sql(">", "verhoogd")} AS days_above_verhoogd,
       {_count_days_sql(">", "hoogwater")} AS days_above_hoogwater,
       {_count_days_sql(">", "extreem_hoogwater")} AS days_above_extreem_hoogwater
FROM dim_station LEFT JOIN (SELECT station_id, full_date, value_cm FROM valued) USING (station_id)
GROUP BY code, name
"""


def flood_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise levels and days above the warning level per station and flood season (Nov-Mar)."""
    tables = Tables(spark, data_dir)
    daily_levels = summarise_daily_levels(tables.facts())
    return thresholds.summarise_flood_seasons(daily_levels, tables.stations())


FLOOD_SEASON_SUMMARY_SQL = f"""
WITH {sql.LEVELS}
SELECT code, year + (month(full_date) >= 11)::INT AS season_year, {sql.mean()} AS avg_cm,
       {sql.PEAK} AS max_cm, count(DISTINCT full_date) AS days_observed,
       {_count_days_sql(">", "licht_verhoogd")} AS days_above
FROM valued WHERE month(full_date) NOT BETWEEN 4 AND 10 GROUP BY code, season_year
"""


def flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days above a station's warning level, with duration and peak."""
    tables = Tables(spark, data_dir)
    return thresholds.find_flood_episodes(tables.facts(), tables.stations())


FLOOD_EPISODES_SQL = f"""
WITH {sql.LEVELS},
high AS (
    SELECT *, full_date - (dense_rank() OVER (PARTITION BY code ORDER BY full_date))::INT AS episode
    FROM valued WHERE value_cm > licht_verhoogd)
SELECT code, min(full_date) AS start_date, max(full_date) AS end_date,
       count(DISTINCT full_date)::INT AS days_above, max(value_cm) AS peak_cm,
       first(measured_at ORDER BY value_cm DESC, measured_at) AS peak_at
FROM high GROUP BY code, episode
"""


def threshold_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how loading the threshold registry would change yearly exceedance day counts."""
    tables = Tables(spark, data_dir)
    daily_levels = summarise_daily_levels(tables.facts())
    return thresholds.compute_threshold_change_impact(
        daily_levels, tables.stations(), tables.threshold_registry()
    )


THRESHOLD_CHANGE_IMPACT_SQL = f"""
WITH {sql.LEVELS}
SELECT code, year, v.licht_verhoogd AS old_threshold_cm, r.licht_verhoogd AS new_threshold_cm,
       count(DISTINCT full_date) FILTER (value_cm > v.licht_verhoogd) AS days_before,
       count(DISTINCT full_date) FILTER (value_cm > r.licht_verhoogd) AS days_after,
       days_after - days_before AS days_change
FROM valued v JOIN threshold_registry r USING (code)
WHERE v.licht_verhoogd IS DISTINCT FROM r.licht_verhoogd
GROUP BY code, year, v.licht_verhoogd, r.licht_verhoogd
"""


def alarm_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days at or above the official yellow and orange thresholds per station and year."""
    tables = Tables(spark, data_dir)
    daily_levels = summarise_daily_levels(tables.facts())
    return alarms.alarm_days(daily_levels, tables.stations(), tables.alarm_levels())


ALARM_DAYS_SQL = f"""
WITH {sql.LEVELS}, {_ALL_YEAR_HEIGHTS}
SELECT code, year, {_count_days_sql(">=", "yellow")} AS days_yellow,
       {_count_days_sql(">=", "orange")} AS days_orange
FROM levels LEFT JOIN heights USING (code) GROUP BY code, year
"""


def station_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's coordinates, level statistics and yellow alarm day count."""
    tables = Tables(spark, data_dir)
    daily_levels = summarise_daily_levels(tables.facts())
    return alarms.station_overview(
        daily_levels, tables.stations(), tables.alarm_levels()
    )


STATION_OVERVIEW_SQL = f"""
WITH {sql.LEVELS}, {_ALL_YEAR_HEIGHTS}
SELECT code, name, river, lat, lon, count(full_date) AS total_measurements,
       {sql.mean()} AS avg_cm, {sql.PEAK} AS max_cm, {_count_days_sql(">=", "yellow")} AS days_yellow
FROM dim_station LEFT JOIN heights USING (code)
LEFT JOIN (SELECT station_id, full_date, value_cm FROM levels) USING (station_id)
GROUP BY code, name, river, lat, lon
"""


def alarm_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each level reading with the highest official alarm reached for its season."""
    tables = Tables(spark, data_dir)
    return alarms.alarm_level(tables.facts(), tables.stations(), tables.alarm_levels())


ALARM_LEVEL_SQL = f"""
WITH {sql.LEVELS},
heights AS (FROM alarm_levels WHERE threshold_cm IS NOT NULL),
applying AS (
    SELECT id, value_cm, alarm, list_position(['yellow', 'orange', 'red'], alarm) AS severity,
           coalesce(
               min(threshold_cm) FILTER (
                   season = 'winter' AND month(full_date) IN (11, 12, 1, 2, 3)),
               min(threshold_cm) FILTER (season IS NULL)) AS height
    FROM valued JOIN heights USING (code) GROUP BY id, value_cm, alarm),
reached AS (
    SELECT id, arg_max(alarm, severity) AS alarm, arg_max(height, severity) AS threshold_cm
    FROM applying WHERE value_cm >= height GROUP BY id)
SELECT id, code, measured_at, value_cm, coalesce(alarm, 'none') AS alarm, threshold_cm
FROM valued LEFT JOIN reached USING (id) WHERE code IN (SELECT code FROM heights)
"""
