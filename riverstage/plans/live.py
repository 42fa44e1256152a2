"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.plans import sql_parts as sql
from riverstage.scratch import new_scratch_path
from riverstage.sources import schemas
from riverstage.sources.tables import Tables
from riverstage.streaming import boards, crossings, dedup, forecasts, ingest, spells
from riverstage.streaming.running import read_stream

_FIRST_ARRIVALS = f"""{sql.POLLED},
timely AS (
    FROM polled
    WHERE measured_at BETWEEN polled_at - INTERVAL 192 HOUR AND polled_at
      AND proces_type IS NOT NULL AND {sql.ACCEPTED_DATUM}),
firsts AS (
    FROM timely
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY station_code, measured_at, grootheid, proces_type)),
live_levels AS (
    FROM firsts JOIN dim_station ON code = station_code
    WHERE grootheid = 'WATHTE' AND proces_type = 'meting' AND value IS NOT NULL)"""


def _read_polled_stream(tables: Tables) -> DataFrame:
    return read_stream(
        tables.spark, tables.path("polled_readings"), schemas.POLLED_READINGS_SCHEMA
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into the fact table and return the inserted rows."""
    tables = Tables(spark, data_dir)
    responses_df = read_stream(
        spark, tables.path("api_responses"), schemas.RESPONSES_SCHEMA
    )
    return (
        ingest.stream_ingest(responses_df, tables.trial_warehouse()).finish().drop("id")
    )


STREAM_INGEST_SQL = f"""
WITH {sql.POINTS}, {sql.inserted("points", "request_id, series_no, point_no")} FROM inserted
"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed readings across polls."""
    polled_df = _read_polled_stream(Tables(spark, data_dir))
    return dedup.stream_dedup(polled_df, new_scratch_path(spark, "dedup")).finish()


STREAM_DEDUP_SQL = f"""
WITH {_FIRST_ARRIVALS}
SELECT station_code, measured_at, grootheid, proces_type, polled_at, value AS value_cm FROM firsts
"""


def stream_daily_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily maximum from the stream, flagged if above the warning level."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "daily")
    return boards.stream_daily_exceedance(
        _read_polled_stream(tables), tables.stations(), output_path
    ).finish()


STREAM_DAILY_EXCEEDANCE_SQL = f"""
WITH {_FIRST_ARRIVALS}
SELECT station_code, measured_at::DATE AS full_date, count(*) AS readings, max(value) AS max_cm,
       licht_verhoogd AS threshold_cm, coalesce(max_cm > licht_verhoogd, false) AS above
FROM live_levels GROUP BY station_code, full_date, licht_verhoogd
"""


def stream_latest_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest level from the stream, with its threshold band."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "latest")
    return boards.stream_latest_levels(
        _read_polled_stream(tables), tables.stations(), output_path
    ).finish()


STREAM_LATEST_LEVELS_SQL = f"""
WITH {_FIRST_ARRIVALS}
SELECT station_code, measured_at, value AS value_cm, CASE
    WHEN value > extreem_hoogwater THEN 'extreem_hoogwater'
    WHEN value > hoogwater THEN 'hoogwater'
    WHEN value > verhoogd THEN 'verhoogd'
    WHEN value > licht_verhoogd THEN 'licht_verhoogd'
    WHEN value < verlaagd THEN 'verlaagd'
    ELSE 'normaal' END AS band
FROM live_levels QUALIFY measured_at = max(measured_at) OVER (PARTITION BY station_code)
"""


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each streamed forecast's error once the reading for the same timestamp arrives."""
    polled_df = _read_polled_stream(Tables(spark, data_dir))
    return forecasts.stream_forecast_errors(
        polled_df, new_scratch_path(spark, "errors")
    ).finish()


STREAM_FORECAST_ERRORS_SQL = f"""
WITH {_FIRST_ARRIVALS}
SELECT station_code, measured_at, f.value AS forecast_cm, m.value AS reading_cm,
       f.value - m.value AS error_cm
FROM firsts f JOIN firsts m USING (station_code, measured_at, grootheid)
WHERE grootheid = 'WATHTE' AND f.proces_type = 'verwachting' AND m.proces_type = 'meting'
  AND error_cm IS NOT NULL
"""


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a station's level crosses the warning level in either direction."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "crossings")
    return crossings.stream_threshold_crossings(
        _read_polled_stream(tables), tables.stations(), output_path
    ).finish()


STREAM_THRESHOLD_CROSSINGS_SQL = f"""
WITH {_FIRST_ARRIVALS}
SELECT station_code, measured_at, if(value > licht_verhoogd, 'up', 'down') AS direction,
       value AS value_cm, lag(measured_at) OVER in_time AS previous_at
FROM live_levels
WINDOW in_time AS (PARTITION BY station_code ORDER BY measured_at)
QUALIFY (value > licht_verhoogd) <> lag(value > licht_verhoogd) OVER in_time
"""


def stream_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's readings into sessions, splitting on gaps of more than an hour."""
    polled_df = _read_polled_stream(Tables(spark, data_dir))
    return spells.stream_reporting_spells(
        polled_df, new_scratch_path(spark, "spells")
    ).finish()


STREAM_REPORTING_SPELLS_SQL = f"""
WITH {_FIRST_ARRIVALS},
instants AS (
    SELECT DISTINCT station_code, measured_at FROM timely
    WHERE grootheid = 'WATHTE' AND proces_type = 'meting' AND value IS NOT NULL),
breaks AS (
    SELECT *, measured_at - lag(measured_at) OVER (PARTITION BY station_code ORDER BY measured_at)
              > INTERVAL 60 MINUTE AS after_break
    FROM instants),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY station_code ORDER BY measured_at)
              AS spell
    FROM breaks)
SELECT station_code, min(measured_at) AS first_at, max(measured_at) AS last_at, count(*) AS readings
FROM numbered GROUP BY station_code, spell
"""
