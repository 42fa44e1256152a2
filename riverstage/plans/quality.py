"""Query plans for data completeness and forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.jobs import publish
from riverstage.plans import sql_parts as sql
from riverstage.reports import forecasts, quality
from riverstage.scratch import new_scratch_path
from riverstage.sources.tables import Tables

_STATION_DAYS = f"""{sql.LEVELS}, {sql.calendar("2026-03-31")},
station_days AS (
    SELECT code, full_date, count(id) AS readings, count(value_cm) > 0 AS observed
    FROM (SELECT code, unnest((SELECT list(full_date) FROM calendar)) AS full_date FROM dim_station)
    LEFT JOIN levels USING (code, full_date) GROUP BY code, full_date)"""

_FORECAST_ERRORS = f"""{sql.FACTS},
errors AS (
    SELECT station_id, grootheid, measured_at, f.value_cm - m.value_cm AS error
    FROM facts f JOIN facts m USING (station_id, grootheid, measured_at)
    WHERE f.proces_type = 'verwachting' AND m.proces_type = 'meting' AND error IS NOT NULL)"""

_ERROR_MEASURES = """count(*) AS pairs, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(pow(error, 2))) AS rmse"""


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than ten minutes in each measured series."""
    return quality.find_reading_gaps(Tables(spark, data_dir).facts())


GAP_REPORT_SQL = f"""
WITH {sql.FACTS}
SELECT *, ceil(epoch(gap_end - gap_start) / 600)::BIGINT - 1 AS missing_slots
FROM (SELECT station_id, grootheid,
             lag(measured_at) OVER (PARTITION BY station_id, grootheid ORDER BY measured_at)
                 AS gap_start,
             measured_at AS gap_end
      FROM facts WHERE proces_type = 'meting' AND value_cm IS NOT NULL)
WHERE missing_slots > 0
"""


def level_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-reading level spikes, which could be mistaken for floods or low water."""
    return quality.detect_level_spikes(Tables(spark, data_dir).facts())


LEVEL_SPIKES_SQL = f"""
WITH {sql.FACTS}
SELECT id, station_id, measured_at, value_cm, quality_code,
       lag(value_cm) OVER in_time AS before_cm, lead(value_cm) OVER in_time AS after_cm,
       (value_cm - (before_cm + after_cm) / 2)::DOUBLE AS deviation_cm
FROM facts WHERE grootheid = 'WATHTE' AND proces_type = 'meting' AND value_cm IS NOT NULL
WINDOW in_time AS (PARTITION BY station_id ORDER BY measured_at, id)
QUALIFY value_cm NOT BETWEEN least(before_cm, after_cm) - 50 AND greatest(before_cm, after_cm) + 50
    AND lag(measured_at) OVER in_time >= measured_at - INTERVAL 30 MINUTE
    AND lead(measured_at) OVER in_time <= measured_at + INTERVAL 30 MINUTE
"""


def clean_level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid levels on a ten-minute grid, with short gaps interpolated and flagged."""
    output_path = new_scratch_path(spark, "clean")
    return publish.publish_clean_levels(Tables(spark, data_dir).warehouse, output_path)


CLEAN_LEVEL_SERIES_SQL = f"""
WITH {sql.FACTS},
readings AS (
    SELECT station_id, epoch_us(measured_at) AS t, (value_cm * 1000)::HUGEINT AS v, quality_code
    FROM facts WHERE grootheid = 'WATHTE' AND proces_type = 'meting' AND value_cm IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY station_id, measured_at)),
good AS (
    FROM readings WINDOW w AS (PARTITION BY station_id ORDER BY t)
    QUALIFY quality_code = 0 AND (
        t - lag(t) OVER w <= 3600000000 AND lead(t) OVER w - t <= 3600000000
        AND (v - greatest(lag(v) OVER w, lead(v) OVER w) > 50000
             OR least(lag(v) OVER w, lead(v) OVER w) - v > 50000)) IS NOT TRUE),
gaps AS (
    SELECT *, lead(t) OVER w AS next_t, lead(v) OVER w AS next_v
    FROM good WINDOW w AS (PARTITION BY station_id ORDER BY t) QUALIFY next_t - t <= 3600000000),
points AS (
    SELECT station_id, t AS grid, v, false AS interpolated FROM good WHERE t % 600000000 = 0
    UNION ALL
    SELECT station_id, grid, sign(total) * ((2 * abs(total) + span) // (2 * span)), true
    FROM (SELECT *, v * (next_t - grid) + next_v * (grid - t) AS total, next_t - t AS span
          FROM (SELECT *, unnest(range(t - t % 600000000, next_t, 600000000)) AS grid FROM gaps))
    WHERE grid > t)
SELECT station_id, make_timestamp(grid) AS grid_at,
       (v::DECIMAL(18,0) * 0.001)::DECIMAL(18,3) AS level_cm, interpolated
FROM points
"""


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days in the backfill period on which a station has no non-null level."""
    tables = Tables(spark, data_dir)
    return quality.find_missing_days(tables.facts(), tables.stations())


MISSING_DAYS_SQL = f"""
WITH {_STATION_DAYS}
SELECT code, full_date, readings AS null_readings FROM station_days WHERE NOT observed
"""


def active_station_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's active status in the catalogue and the continuity of its levels."""
    tables = Tables(spark, data_dir)
    return quality.compute_station_reliability(
        tables.facts(), tables.stations(), tables.series_catalogue()
    )


ACTIVE_STATION_RELIABILITY_SQL = f"""
WITH {_STATION_DAYS},
outages AS (
    SELECT *, full_date - coalesce(
        max(full_date) FILTER (observed) OVER (PARTITION BY code ORDER BY full_date),
        DATE '2022-12-31') AS days_out
    FROM station_days)
SELECT code,
       EXISTS (FROM series_catalogue c WHERE c.code = outages.code AND grootheidcode = 'WATHTE'
               AND tijdstip_laatste_meting[:4] IN ('2025', '2026')) AS active,
       count(*) FILTER (observed) AS days_observed,
       max(full_date) FILTER (observed) AS last_observed, max(days_out)::INT AS longest_outage_days
FROM outages GROUP BY code
"""


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null values, suspect quality codes and time slot coverage per series and month."""
    return quality.profile_data_quality(Tables(spark, data_dir).facts())


QUALITY_PROFILE_SQL = f"""
WITH {sql.FACTS}
SELECT station_id, grootheid, month, count(*) AS row_count,
       count(*) - count(value_cm) AS null_values, count(*) FILTER (quality_code <> 0) AS flagged,
       count(*) - count(quality_code) AS no_quality,
       count(DISTINCT time_bucket(INTERVAL 10 MINUTE, measured_at)) FILTER (value_cm IS NOT NULL)
           AS slots_filled,
       day(last_day(min(full_date))) * 144 AS slots_expected,
       100 * slots_filled / slots_expected AS coverage_pct
FROM facts WHERE proces_type = 'meting' GROUP BY station_id, grootheid, month
"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's forecast bias, MAE and RMSE against readings at the same timestamp."""
    tables = Tables(spark, data_dir)
    return forecasts.compute_forecast_accuracy(tables.facts(), tables.stations())


FORECAST_ACCURACY_SQL = f"""
WITH {_FORECAST_ERRORS}
SELECT code, grootheid, {_ERROR_MEASURES}
FROM errors JOIN dim_station USING (station_id) GROUP BY code, grootheid
"""


def forecast_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate level forecast errors across all stations by hour of day and by season."""
    return forecasts.profile_forecast_errors(Tables(spark, data_dir).facts())


FORECAST_ERROR_PROFILE_SQL = f"""
WITH {_FORECAST_ERRORS}
SELECT 'hour' AS profile, strftime(measured_at, '%H') AS bucket, {_ERROR_MEASURES}
FROM errors WHERE grootheid = 'WATHTE' GROUP BY bucket
UNION ALL
SELECT 'season', {sql.season("measured_at")} AS bucket, {_ERROR_MEASURES}
FROM errors WHERE grootheid = 'WATHTE' GROUP BY bucket
"""
