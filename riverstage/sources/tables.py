"""Access to a data folder: a warehouse plus its source feeds and reference data."""

from pyspark.sql import DataFrame, SparkSession

from riverstage.scratch import new_scratch_path
from riverstage.sources import schemas
from riverstage.sources.files import HadoopFiles
from riverstage.sources.warehouse import Warehouse


class Tables:
    """Read-only access to the tables of a data folder, each stored as ``NAME.parquet``.

    Facts and stations also include any changes that jobs have committed to the folder's warehouse.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        if not HadoopFiles(spark).exists(self.folder):
            raise FileNotFoundError(f"no data folder at {self.folder}")
        self.warehouse = Warehouse(spark, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def trial_warehouse(self) -> Warehouse:
        """Return a sandbox warehouse based on this folder's, writing to a new scratch folder."""
        return Warehouse(
            self.spark, new_scratch_path(self.spark, "trial"), base=self.warehouse
        )

    def facts(self) -> DataFrame:
        return self.warehouse.facts()

    def stations(self) -> DataFrame:
        return self.warehouse.stations()

    def responses(self) -> DataFrame:
        return self._read("api_responses", schemas.RESPONSES_SCHEMA)

    def archive_lines(self) -> DataFrame:
        return self._read("archive_lines", schemas.ARCHIVE_LINES_SCHEMA)

    def polled_readings(self) -> DataFrame:
        return self._read("polled_readings", schemas.POLLED_READINGS_SCHEMA)

    def station_registry(self) -> DataFrame:
        return self._read("station_registry", schemas.STATION_REGISTRY_SCHEMA)

    def threshold_registry(self) -> DataFrame:
        return self._read("threshold_registry", schemas.THRESHOLD_REGISTRY_SCHEMA)

    def alarm_levels(self) -> DataFrame:
        return self._read("alarm_levels", schemas.ALARM_LEVELS_SCHEMA)

    def station_links(self) -> DataFrame:
        return self._read("station_links", schemas.STATION_LINKS_SCHEMA)

    def series_catalogue(self) -> DataFrame:
        return self._read("series_catalogue", schemas.SERIES_CATALOGUE_SCHEMA)

    def location_pages(self) -> DataFrame:
        return self._read("location_pages", schemas.LOCATION_PAGES_SCHEMA)

    def search_terms(self) -> DataFrame:
        return self._read("search_terms", schemas.SEARCH_TERMS_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return schemas.read_parquet(self.spark, self.path(name), schema)
