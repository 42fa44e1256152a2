"""Star schema storage: the fact table, station and date dimensions, and quarantine tables."""

from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, floor, monotonically_increasing_id

from riverstage.functions.times import in_months, utc_date
from riverstage.scratch import materialize
from riverstage.sources import schemas
from riverstage.sources.commits import CommitLog
from riverstage.sources.files import HadoopFiles
from riverstage.sources.partitions import (
    ValidationCheck,
    CommittedTable,
    partition_by_month,
)

FACT_SORT_COLUMNS = ("grootheid", "date_id", "proces_type", "station_id", "measured_at")


class Warehouse:
    """The warehouse tables under one folder.

    Each table is initialized from the Parquet export ``NAME.parquet`` in that folder, if present.
    If ``base`` is given, tables are initialized from that warehouse, which is never modified.
    This allows a dry run of any job against production data without copying it.
    """

    def __init__(
        self, spark: SparkSession, location: str, base: "Warehouse | None" = None
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.base = base

    @cached_property
    def station_table(self) -> CommittedTable:
        initial = self._starting_rows(
            "dim_station", schemas.STATIONS_SCHEMA, Warehouse.stations
        )
        location = f"{self.location}/dim_station"
        return CommittedTable(
            self.spark, location, schemas.STATIONS_SCHEMA, initial=initial
        )

    @cached_property
    def calendar_table(self) -> CommittedTable:
        initial = self._starting_rows(
            "dim_date", schemas.CALENDAR_SCHEMA, Warehouse.calendar
        )
        location = f"{self.location}/dim_date"
        return CommittedTable(
            self.spark, location, schemas.CALENDAR_SCHEMA, initial=initial
        )

    @cached_property
    def fact_table(self) -> CommittedTable:
        initial = self._starting_rows(
            "fact_measurements", schemas.FACTS_SCHEMA, Warehouse.facts
        )
        location = f"{self.location}/fact_measurements"
        partitioning = partition_by_month(utc_date("measured_at"))
        return CommittedTable(
            self.spark,
            location,
            schemas.FACTS_SCHEMA,
            partitioning,
            FACT_SORT_COLUMNS,
            initial,
        )

    @cached_property
    def retired_id_table(self) -> CommittedTable:
        initial = self._starting_rows(
            "retired_ids", schemas.RETIRED_IDS_SCHEMA, Warehouse.retired_ids
        )
        location = f"{self.location}/retired_ids"
        return CommittedTable(
            self.spark, location, schemas.RETIRED_IDS_SCHEMA, initial=initial
        )

    def retired_ids(self) -> DataFrame:
        """Return the ids of deleted stations, which must not be reassigned to other stations."""
        return self.retired_id_table.read()

    def stations(self) -> DataFrame:
        return self.station_table.read()

    def calendar(self) -> DataFrame:
        return self.calendar_table.read()

    def facts(self) -> DataFrame:
        return self.fact_table.read()

    def facts_of_months(self, months: Collection[int] | None) -> DataFrame:
        """Read facts for the given UTC months (YYYYMM), or all if None, with partition pruning."""
        facts_df = self.fact_table.read(months)
        return (
            facts_df
            if months is None
            else facts_df.filter(in_months("measured_at", months))
        )

    def facts_covering(self, days: Collection[date]) -> DataFrame:
        """Read the monthly fact partitions that contain the given UTC days."""
        return self.fact_table.read({day.year * 100 + day.month for day in days})

    def highest_fact_id(self) -> int:
        """Return the max fact id, which each append stores as the table version to avoid a scan."""
        if (version := self.fact_table.contents().version) is not None:
            return version
        return (
            self.base.highest_fact_id()
            if self.base
            else _get_max_id(self.fact_table.initial())
        )

    def create_views(self) -> None:
        """Register the fact and dimension tables as temporary views for ``spark.sql``."""
        self.facts().createOrReplaceTempView("fact_measurements")
        self.stations().createOrReplaceTempView("dim_station")
        self.calendar().createOrReplaceTempView("dim_date")

    def append_facts(
        self, facts_df: DataFrame, check: ValidationCheck | None = None
    ) -> DataFrame:
        """Append facts in one commit and return them. Generate ``id`` if the column is missing.

        Files are partitioned by month and clustered by quantity and day, so Parquet statistics
        prune by quantity, process type and time. Rebalancing splits a week that is too large for
        one task.
        """
        week = floor(dayofmonth(utc_date("measured_at")) / 8)
        cluster_columns = {"_month": self.fact_table.partitioning.key, "_week": week}
        clustered_df = facts_df.withColumns(cluster_columns).hint(
            "rebalance", *cluster_columns
        )
        max_id = self.highest_fact_id()
        if "id" not in facts_df.columns:
            clustered_df = clustered_df.withColumn(
                "id", max_id + 1 + monotonically_increasing_id()
            )
        return self.fact_table.append(
            clustered_df,
            lambda written_df: max(max_id, _get_max_id(written_df)),
            check,
            is_clustered=True,
        )

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Append rejected rows to the quarantine table ``name``, skipping those already stored.

        The first column must identify the row's source, such as a request id or file name. Only
        stored rows where it is null or within the new rows' min/max range are compared.
        """
        source_col = rejected_df.columns[0]
        path = self._quarantine_folder(name)
        table = CommittedTable(
            self.spark, path, rejected_df.schema.toDDL(), order=[source_col]
        )
        if table.newest() is None:
            table.append(rejected_df)
            return
        rejected_df = materialize(rejected_df)
        min_source, max_source = rejected_df.agg(
            F.min(source_col), F.max(source_col)
        ).first()
        is_candidate = (
            col(source_col).between(min_source, max_source) | col(source_col).isNull()
        )
        table.append_if_any(rejected_df.subtract(table.read().filter(is_candidate)))

    def quarantined(self, name: str) -> DataFrame | None:
        """Read the quarantine table ``name``, or return None if it does not exist."""
        path = self._quarantine_folder(name)
        if (latest_commit := CommitLog(self.spark, path).newest()) is None:
            return None
        schema = self.spark.read.parquet(latest_commit.folder).schema
        return CommittedTable(self.spark, path, schema.toDDL()).read()

    def report_location(self, name: str) -> str:
        """Return the output path of the CSV report ``name``."""
        return f"{self.location}/reports/{name}"

    def _quarantine_folder(self, name: str) -> str:
        return f"{self.location}/quarantine/{name}"

    def _starting_rows(
        self, name: str, schema: str, read_table: Callable[["Warehouse"], DataFrame]
    ) -> Callable[[], DataFrame]:
        def load_initial_rows() -> DataFrame:
            if self.base:
                return read_table(self.base)
            export_path = f"{self.location}/{name}.parquet"
            if HadoopFiles(self.spark).exists(export_path):
                return schemas.read_parquet(self.spark, export_path, schema)
            return schemas.empty_table(self.spark, schema)

        return load_initial_rows


def _get_max_id(facts_df: DataFrame) -> int:
    return facts_df.agg(F.max("id")).first()[0] or 0
