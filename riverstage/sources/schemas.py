"""Explicit schemas in Spark DDL. The library never relies on schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from riverstage.domain import THRESHOLDS
from riverstage.operators.merge import with_missing_columns

THRESHOLD_FIELDS = ", ".join(f"{name} DECIMAL(8,1)" for name in THRESHOLDS)

# Star schema. Despite its name, ``value_cm`` stores each quantity in that quantity's own unit.
FACTS_SCHEMA = """
    id BIGINT, station_id BIGINT, date_id INT, measured_at TIMESTAMP, value_cm DECIMAL(18,3),
    grootheid STRING, proces_type STRING, hoedanigheid STRING, quality_code SMALLINT, status STRING
"""
STATIONS_SCHEMA = f"""
    station_id BIGINT, code STRING, name STRING, river STRING, region STRING,
    {THRESHOLD_FIELDS}, lat DECIMAL(9,6), lon DECIMAL(9,6)
"""
CALENDAR_SCHEMA = """
    date_id INT, full_date DATE, year INT, month INT, week INT, day_of_week INT, season STRING
"""
RETIRED_IDS_SCHEMA = "station_id BIGINT, code STRING"

# Raw feeds in the landing zone.
RESPONSES_SCHEMA = """
    request_id BIGINT, run_kind STRING, station_code STRING, grootheid STRING,
    period_start TIMESTAMP, period_end TIMESTAMP, fetched_at TIMESTAMP, http_status INT, body STRING
"""
FAILED_RESPONSES_SCHEMA = """
    request_id BIGINT, station_code STRING, grootheid STRING, period_start TIMESTAMP,
    period_end TIMESTAMP, http_status INT, reason STRING
"""
ARCHIVE_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"
POLLED_READINGS_SCHEMA = """
    row_id BIGINT, polled_at TIMESTAMP, station_code STRING, ts_text STRING, value_cm DOUBLE,
    grootheid STRING, proces_type STRING, hoedanigheid STRING, quality_code STRING, status STRING
"""

# Manually maintained reference data.
STATION_REGISTRY_SCHEMA = """
    entry_no BIGINT, code STRING, name STRING, river STRING, region STRING, notes STRING
"""
THRESHOLD_REGISTRY_SCHEMA = f"code STRING, naam STRING, {THRESHOLD_FIELDS}"
ALARM_LEVELS_SCHEMA = (
    "code STRING, alarm STRING, season STRING, threshold_cm DECIMAL(8,1)"
)
STATION_LINKS_SCHEMA = "upstream_code STRING, downstream_code STRING"
SEARCH_TERMS_SCHEMA = "term STRING"

# Observation service catalogues.
SERIES_CATALOGUE_SCHEMA = """
    code STRING, naam STRING, grootheidcode STRING, compartimentcode STRING,
    hoedanigheidcode STRING, waarde_laatste_meting STRING, tijdstip_laatste_meting STRING
"""
LOCATION_PAGES_SCHEMA = "page_no BIGINT, body STRING"


def conform(rows: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``rows`` to match ``schema``; missing columns become null."""
    fields = StructType.fromDDL(schema)
    padded_df = with_missing_columns(rows, fields)
    return padded_df.select(*[col(field.name).cast(field.dataType) for field in fields])


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the columns in ``schema``, ignoring any other data or partition columns."""
    fields = StructType.fromDDL(schema)
    return spark.read.schema(fields).parquet(path).selectExpr(*fields.names)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform(spark.range(0).select(), schema).filter(lit(False))
