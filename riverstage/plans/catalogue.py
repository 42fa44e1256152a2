"""Queries over the service's series and location catalogues."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.ingest.stations import parse_catalogue_locations
from riverstage.jobs import discover
from riverstage.plans import sql_parts as sql
from riverstage.reports import catalogue, documents
from riverstage.scratch import new_scratch_path
from riverstage.sources.tables import Tables

_TERMS = "terms AS (SELECT DISTINCT term FROM search_terms)"
_TERM_FOUND = "(contains(lower(coalesce(name, '')), term) OR contains(lower(coalesce(code, '')), term))"


def catalogue_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's level, discharge and flow-speed series with an active flag."""
    return catalogue.catalogue_by_quantity(Tables(spark, data_dir).series_catalogue())


CATALOGUE_BY_QUANTITY_SQL = """
SELECT grootheidcode AS grootheid, code, naam AS name, compartimentcode AS compartiment,
       hoedanigheidcode AS hoedanigheid, waarde_laatste_meting AS last_value,
       tijdstip_laatste_meting AS last_time,
       coalesce(last_time LIKE '2025%' OR last_time LIKE '2026%', false) AS active
FROM series_catalogue WHERE grootheidcode IN ('WATHTE', 'Q', 'STROOMV')
"""


def find_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the series catalogue by place name, ranking active stations first."""
    tables = Tables(spark, data_dir)
    return discover.find_stations(tables.series_catalogue(), tables.search_terms())


FIND_STATIONS_SQL = f"""
WITH {_TERMS}, matches AS (FROM ({CATALOGUE_BY_QUANTITY_SQL}) JOIN terms ON {_TERM_FOUND})
SELECT grootheid, term,
       row_number() OVER (
           PARTITION BY grootheid, term
           ORDER BY active DESC, code NULLS FIRST, name NULLS FIRST, last_time NULLS FIRST
       ) AS match_rank,
       code, name, last_time, active
FROM matches
UNION ALL
SELECT 'WATHTE', term, 0, NULL, NULL, NULL, false
FROM terms ANTI JOIN (FROM matches WHERE grootheid = 'WATHTE') USING (term)
"""


def catalogue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue entries in total, per quantity and per search term."""
    tables = Tables(spark, data_dir)
    return catalogue.catalogue_counts(tables.series_catalogue(), tables.search_terms())


CATALOGUE_COUNTS_SQL = f"""
WITH {_TERMS}
SELECT 'total' AS scope, 'all' AS item, count(*) AS entries FROM series_catalogue
UNION ALL
SELECT 'quantity', item, count(grootheidcode)
FROM (SELECT unnest(['WATHTE', 'Q', 'DEBIET', 'STROOMV']) AS item)
LEFT JOIN series_catalogue ON grootheidcode = item GROUP BY item
UNION ALL
SELECT 'term', term, count(grootheid)
FROM terms LEFT JOIN ({CATALOGUE_BY_QUANTITY_SQL}) ON grootheid = 'WATHTE' AND {_TERM_FOUND}
GROUP BY term
"""


def station_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue series that match a stored station's name but are not stored themselves."""
    tables = Tables(spark, data_dir)
    return catalogue.station_namesakes(tables.series_catalogue(), tables.stations())


STATION_NAMESAKES_SQL = f"""
SELECT station_code, code, name, grootheid, active
FROM (FROM ({CATALOGUE_BY_QUANTITY_SQL}) ANTI JOIN dim_station USING (code))
JOIN (SELECT code AS station_code, lower(trim(name, ' ')) AS term FROM dim_station)
    ON term <> '' AND {_TERM_FOUND}
"""


def search_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the location catalogue by place name and return codes and coordinates."""
    tables = Tables(spark, data_dir)
    locations_df = parse_catalogue_locations(tables.location_pages())
    return catalogue.search_locations(locations_df, tables.search_terms())


SEARCH_LOCATIONS_SQL = (
    f"WITH {_TERMS}, {sql.LOCATIONS} FROM terms JOIN locations ON {_TERM_FOUND}"
)


def document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each location page's top-level keys, with the size and first item of each array."""
    return documents.profile_documents(Tables(spark, data_dir).location_pages())


def propose_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate sites for the registry, with the distance to the nearest stored station."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_path(spark, "proposals")
    catalogue_dfs = tables.series_catalogue(), tables.location_pages()
    return discover.propose_stations(
        *catalogue_dfs, tables.station_registry(), tables.warehouse, output_path
    )


PROPOSE_STATIONS_SQL = f"""
WITH {sql.LOCATIONS},
placed AS (
    SELECT code, lat, lon FROM located
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY page_no DESC, entry_no DESC) = 1),
sites AS (
    SELECT code, min(name) AS name, lat, lon
    FROM ({CATALOGUE_BY_QUANTITY_SQL}) ANTI JOIN station_registry USING (code)
    ANTI JOIN dim_station USING (code) LEFT JOIN placed USING (code)
    WHERE active AND code <> ''
      AND grootheid = 'WATHTE' AND compartiment = 'OW' AND hoedanigheid = 'NAP'
    GROUP BY code, lat, lon)
SELECT a.*, b.code AS nearest_code,
       2 * 6371 * asin(sqrt(
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
       )) AS distance_km,
       coalesce(distance_km <= 5, false) AS redundant
FROM sites a LEFT JOIN dim_station b ON a.lat + b.lat + b.lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.code ORDER BY round(distance_km, 6), b.code) = 1
"""
