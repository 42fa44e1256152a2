"""Queries for the station and calendar dimensions and their source registries."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.domain import THRESHOLDS
from riverstage.ingest import stations
from riverstage.jobs import dimensions, retire
from riverstage.plans import sql_parts as sql
from riverstage.reports import catalogue, lists
from riverstage.reports.warehouse import count_facts_per_day
from riverstage.scratch import materialize, new_scratch_path
from riverstage.sources.tables import Tables
from riverstage.sources.warehouse import Warehouse


def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing required field in the station registry."""
    return dimensions.validate_registry(Tables(spark, data_dir).station_registry())


VALIDATE_REGISTRY_SQL = """
SELECT entry_no, field, coalesce(code, '???') AS code
FROM (SELECT *, unnest(['code', 'name', 'river']) AS field, unnest([code, name, river]) AS value
      FROM station_registry)
WHERE value IS NULL OR value = ''
"""


def stations_per_river(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station registry entries per river."""
    return catalogue.stations_per_river(Tables(spark, data_dir).station_registry())


STATIONS_PER_RIVER_SQL = """
SELECT coalesce(river, 'Unknown') AS river, count(*) AS stations FROM station_registry GROUP BY 1
"""


def seed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new stations from the registry and return the resulting station dimension."""
    tables = Tables(spark, data_dir)
    seeded_df = dimensions.seed_stations(
        tables.station_registry(), tables.trial_warehouse()
    )
    return seeded_df.select("station_id", "code", "name", "river", "region", "inserted")


SEED_STATIONS_SQL = """
WITH complete AS (
    FROM station_registry WHERE code <> '' AND name <> '' AND river <> ''
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY code))
SELECT station_id, code, name, river, region, false AS inserted FROM dim_station
UNION ALL
SELECT (SELECT coalesce(max(station_id), 0) FROM dim_station)
           + row_number() OVER (ORDER BY entry_no),
       code, name, river, region, true
FROM complete ANTI JOIN dim_station USING (code)
"""


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored stations whose registry entry was removed or differs in name, river or region."""
    tables = Tables(spark, data_dir)
    return lists.detect_registry_drift(tables.station_registry(), tables.stations())


REGISTRY_DRIFT_SQL = f"""
WITH {sql.LISTED}
FROM (SELECT code, unnest(['name', 'river', 'region']) AS field,
             unnest([s.name, s.river, s.region]) AS stored,
             unnest([r.name, r.river, r.region]) AS listed
      FROM dim_station s JOIN listed r USING (code))
WHERE stored IS DISTINCT FROM listed
UNION ALL
SELECT code, 'code', code, NULL FROM dim_station ANTI JOIN listed USING (code)
"""


def seed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the calendar dimension and count the fact rows for each date."""
    warehouse = Tables(spark, data_dir).trial_warehouse()
    return count_facts_per_day(warehouse.facts(), dimensions.seed_dates(warehouse))


SEED_DATES_SQL = f"""
WITH {sql.calendar()}
SELECT calendar.*, count(id) AS fact_rows
FROM calendar LEFT JOIN fact_measurements USING (date_id) GROUP BY ALL
"""


def load_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the threshold registry into the station dimension and return the result."""
    tables = Tables(spark, data_dir)
    updated_df = dimensions.load_thresholds(
        tables.threshold_registry(), tables.trial_warehouse()
    )
    return updated_df.select("station_id", "code", *THRESHOLDS, "updated")


LOAD_THRESHOLDS_SQL = f"""
SELECT station_id, code, {", ".join(THRESHOLDS)}, true AS updated
FROM (SELECT station_id, code FROM dim_station) JOIN threshold_registry USING (code)
UNION ALL
SELECT station_id, code, {", ".join(THRESHOLDS)}, false
FROM dim_station ANTI JOIN threshold_registry USING (code)
"""


def add_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge location catalogue coordinates into the station dimension and return the result."""
    tables = Tables(spark, data_dir)
    updated_df = dimensions.add_coordinates(
        tables.location_pages(),
        tables.station_registry(),
        tables.trial_warehouse(),
        strict=False,
    )
    return updated_df.select("station_id", "code", "lat", "lon", "updated")


ADD_COORDINATES_SQL = f"""
WITH {sql.LOCATIONS},
winners AS (
    FROM located SEMI JOIN station_registry USING (code)
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY page_no DESC, entry_no DESC) = 1)
SELECT station_id, code, w.lat::VARCHAR::DECIMAL(9,6) AS lat, w.lon::VARCHAR::DECIMAL(9,6) AS lon,
       true AS updated
FROM dim_station JOIN winners w USING (code)
UNION ALL
SELECT station_id, code, lat, lon, false FROM dim_station ANTI JOIN winners USING (code)
"""


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry stations without coordinates and dimension updates that match no station."""
    tables = Tables(spark, data_dir)
    registry_df = tables.station_registry()
    locations_df = stations.parse_catalogue_locations(tables.location_pages())
    coordinates_df = materialize(stations.match_coordinates(locations_df, registry_df))
    return stations.find_unmatched_codes(
        registry_df, coordinates_df, tables.threshold_registry(), tables.stations()
    )


UNMATCHED_CODES_SQL = f"""
WITH {sql.LISTED}, {sql.LOCATIONS}
SELECT 'no_coordinates' AS reason, code FROM listed ANTI JOIN located USING (code)
UNION ALL
SELECT 'coordinates_without_station', code
FROM listed SEMI JOIN located USING (code) ANTI JOIN dim_station USING (code)
UNION ALL
SELECT 'thresholds_without_station', code FROM threshold_registry ANTI JOIN dim_station USING (code)
"""


def retire_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive stations no longer in the registry and count the facts kept and moved per station."""
    tables = Tables(spark, data_dir)
    retired_warehouse = Warehouse(spark, new_scratch_path(spark, "retired"))
    return retire.retire_stations(
        tables.station_registry(), tables.trial_warehouse(), retired_warehouse
    )


RETIRE_STATIONS_SQL = """
WITH stations AS (
    SELECT station_id, code, NOT is_listed AND bool_or(is_listed) OVER () AS leaves
    FROM (SELECT *, EXISTS (FROM station_registry r WHERE r.code = s.code) AS is_listed
          FROM dim_station s))
SELECT station_id, code, coalesce(leaves, false) AS retired,
       count(id) FILTER (leaves IS NOT TRUE) AS facts_kept,
       count(id) FILTER (leaves) AS facts_moved,
       sum(value_cm)::DECIMAL(28,3) AS value_sum, max(measured_at) AS last_at
FROM stations FULL JOIN fact_measurements USING (station_id) GROUP BY 1, 2, 3
"""
