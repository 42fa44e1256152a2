"""Warehouse integrity checks and reconciliation against the archive."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.jobs import verify
from riverstage.plans import sql_parts as sql
from riverstage.scratch import new_scratch_path
from riverstage.sources.tables import Tables


def verify_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each uniqueness, referential integrity and load rule."""
    output_path = new_scratch_path(spark, "verification")
    return verify.verify_warehouse(Tables(spark, data_dir).warehouse, output_path)


_BROKEN_WHEN = [
    ("repeated_key", "counted_facts", "copies > 1"),
    (
        "unknown_station",
        "counted_facts",
        "station_id NOT IN (SELECT station_id FROM dim_station)",
    ),
    (
        "outside_calendar",
        "counted_facts",
        "date_id NOT IN (SELECT date_id FROM calendar)",
    ),
    ("wrong_date", "counted_facts", "date_id <> strftime(full_date, '%Y%m%d')::INT"),
    ("sentinel_value", "counted_facts", "value_cm >= 999999"),
    ("wrong_datum", "counted_facts", f"({sql.ACCEPTED_DATUM}) IS NOT TRUE"),
    ("repeated_code", "counted_stations", "copies > 1"),
    (
        "missing_field",
        "counted_stations",
        "(code > '' AND name > '' AND river > '') IS NOT TRUE",
    ),
]

VERIFY_WAREHOUSE_SQL = f"""
WITH {sql.FACTS}, {sql.calendar()},
counted_facts AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, measured_at, proces_type, grootheid) AS copies
    FROM facts),
counted_stations AS (
    SELECT *, station_id AS id, count(code) OVER (PARTITION BY code) AS copies FROM dim_station)
""" + "UNION ALL".join(
    f"""
SELECT '{rule}' AS rule, count(*) AS rows_checked, count(*) FILTER (broken) AS violations,
       min(id) FILTER (broken) AS first_id
FROM (SELECT id, {condition} AS broken FROM {table})
""" for rule, table, condition in _BROKEN_WHEN
)


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts that a restore from the CSV archive would keep, change, add or lose."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "reconciliation")
    return verify.reconcile_archive_lines(
        tables.archive_lines(), tables.warehouse, output_path
    )


RECONCILE_ARCHIVE_SQL = f"""
WITH {sql.FACTS}, {sql.ARCHIVE}, {sql.first_readings_cte("archive", "file_name, line_no")},
archived AS (FROM winners JOIN dim_station ON code = station_code),
stored AS (
    FROM facts
    QUALIFY id = min(id) OVER (PARTITION BY station_id, measured_at, proces_type, grootheid)),
compared AS (
    SELECT station_id, grootheid, id, line_no,
           CASE WHEN id IS NOT NULL AND line_no IS NOT NULL
                THEN a.value_cm IS NOT DISTINCT FROM s.value_cm END AS same
    FROM archived a FULL JOIN stored s USING (station_id, measured_at, proces_type, grootheid))
SELECT station_id, grootheid, count(*) FILTER (same) AS same_value,
       count(*) FILTER (NOT same) AS other_value, count(*) FILTER (id IS NULL) AS archive_only,
       count(*) FILTER (line_no IS NULL) AS stored_only
FROM compared GROUP BY station_id, grootheid
"""
