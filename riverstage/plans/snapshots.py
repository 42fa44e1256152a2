"""Query plans for the raw polled snapshots."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.jobs import publish
from riverstage.plans import sql_parts as sql
from riverstage.reports import snapshots
from riverstage.scratch import new_scratch_path
from riverstage.sources.tables import Tables

_NUMBER = "CASE WHEN NOT isnan(value_cm) THEN value_cm END"


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each snapshot per station and quantity: process type counts, first and last row."""
    return snapshots.profile_snapshots(Tables(spark, data_dir).polled_readings())


SNAPSHOT_PROFILE_SQL = f"""
WITH {sql.POLLED}
SELECT polled_at, station_code, grootheid, count(*) AS total_rows,
       count(*) FILTER (proces_type = 'meting') AS meting_rows,
       count(*) FILTER (proces_type = 'verwachting') AS verwachting_rows,
       first(ts_text ORDER BY row_id) AS first_ts_text,
       first({_NUMBER} ORDER BY row_id) AS first_value,
       last(ts_text ORDER BY row_id) AS last_ts_text, last({_NUMBER} ORDER BY row_id) AS last_value
FROM polled GROUP BY polled_at, station_code, grootheid
"""


def snapshot_head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first 100 rows of each snapshot as a sample."""
    polled = Tables(spark, data_dir).polled_readings()
    return publish.publish_snapshot_sample(polled, new_scratch_path(spark, "sample"))


SNAPSHOT_HEAD_SAMPLE_SQL = f"""
WITH {sql.POLLED}
SELECT polled_at, (row_number() OVER (PARTITION BY polled_at ORDER BY row_id))::INT AS sample_no,
       row_id, station_code, ts_text, {_NUMBER} AS value_cm, grootheid, proces_type, hoedanigheid,
       quality_code, status
FROM polled QUALIFY sample_no <= 100
"""


def datum_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset between the TAW and NAP datums for stations that publish both."""
    return snapshots.compute_datum_offsets(Tables(spark, data_dir).polled_readings())


DATUM_OFFSETS_SQL = f"""
WITH {sql.POLLED},
firsts AS (
    FROM polled WHERE grootheid = 'WATHTE' AND proces_type = 'meting'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY station_code, measured_at, hoedanigheid)),
offsets AS (
    SELECT station_code, taw.value - nap.value AS cm
    FROM firsts nap JOIN firsts taw USING (station_code, measured_at)
    WHERE nap.hoedanigheid = 'NAP' AND taw.hoedanigheid = 'TAW' AND cm IS NOT NULL)
SELECT station_code, count(*) AS pairs, median(cm) AS median_offset_cm, min(cm) AS min_offset_cm,
       max(cm) AS max_offset_cm
FROM offsets GROUP BY station_code
"""


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose value changed in a later poll."""
    return snapshots.find_reading_revisions(Tables(spark, data_dir).polled_readings())


READING_REVISIONS_SQL = f"""
WITH {sql.POLLED}
SELECT station_code, measured_at, grootheid, proces_type, hoedanigheid, count(*) AS copies,
       count(DISTINCT value) + bool_or(value IS NULL)::INT AS distinct_values,
       first(value ORDER BY row_id) AS first_value, last(value ORDER BY row_id) AS last_value,
       last(polled_at ORDER BY row_id) AS last_polled_at
FROM polled
WHERE measured_at IS NOT NULL AND proces_type IS NOT NULL AND hoedanigheid IS NOT NULL
GROUP BY station_code, measured_at, grootheid, proces_type, hoedanigheid
HAVING distinct_values > 1
"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by the delay, in days, between measurement and first arrival in a poll."""
    return snapshots.compute_arrival_delays(Tables(spark, data_dir).polled_readings())


ARRIVAL_DELAYS_SQL = f"""
WITH {sql.POLLED},
readings AS (
    SELECT station_code, floor(epoch(min(polled_at))) - floor(epoch(measured_at)) AS age
    FROM polled
    WHERE measured_at IS NOT NULL AND proces_type IS NOT NULL AND hoedanigheid IS NOT NULL
    GROUP BY station_code, measured_at, grootheid, proces_type, hoedanigheid)
SELECT floor(age / 86400)::BIGINT AS age_days, count(*) AS readings,
       count(DISTINCT station_code) AS stations
FROM readings GROUP BY age_days
"""


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct readings to measure overlap between polls."""
    return snapshots.estimate_distinct_readings(
        Tables(spark, data_dir).polled_readings()
    )
