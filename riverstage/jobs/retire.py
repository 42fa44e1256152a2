"""Move stations that are no longer in the registry, and their facts, to a separate warehouse."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from riverstage.jobs.findings import CheckFailed, require_same_rows
from riverstage.operators.joins import join_lookup
from riverstage.operators.merge import exclude_existing_keys
from riverstage.scratch import materialize, materialize_as_parquet
from riverstage.sources.files import HadoopFiles
from riverstage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def retire_stations(
    registry: DataFrame, warehouse: Warehouse, retired: Warehouse
) -> DataFrame:
    """Move stations missing from the registry to ``retired`` and return a storage summary.

    ``retired`` is a regular warehouse, so all reports work on it. Rows are deleted only after their
    copy is validated, and facts are deleted before their station, so a rerun completes an
    interrupted run. Only month partitions with affected facts are rewritten. Retired station ids
    stay reserved, so seeding never reuses them.

    A registry that matches none of the stored stations is assumed to be wrong; nothing is moved.
    """
    files = HadoopFiles(warehouse.spark)
    if files.qualified(retired.location) == files.qualified(warehouse.location):
        raise CheckFailed("retired rows need a folder of their own")
    stations = warehouse.stations()
    stations_to_retire = materialize(
        exclude_existing_keys(stations, registry.select("code").distinct(), ["code"])
    )
    count = stations_to_retire.count()
    if count and count == stations.count():
        logger.warning(
            "the registry lists none of the %d stored stations; all of them stay", count
        )
    elif count:
        _copy_stations(stations_to_retire, retired)
        _move_facts(stations_to_retire.select("station_id"), warehouse, retired)
        unreserved = exclude_existing_keys(
            stations_to_retire, warehouse.retired_ids(), ["station_id"]
        )
        warehouse.retired_id_table.append_if_any(unreserved)
        warehouse.station_table.replace(
            exclude_existing_keys(stations, stations_to_retire, ["station_id"])
        )
        logger.info("retired %d stations to %s", count, retired.location)
    return summarise_station_storage(warehouse, retired)


def summarise_station_storage(warehouse: Warehouse, retired: Warehouse) -> DataFrame:
    """Return the code, retired flag and per-warehouse fact counts for every station id."""

    def union_warehouses(read_table: Callable[[Warehouse], DataFrame]) -> DataFrame:
        active = read_table(warehouse).withColumn("is_aside", lit(False))
        return active.unionByName(read_table(retired).withColumn("is_aside", lit(True)))

    stations = (
        union_warehouses(Warehouse.stations)
        .groupBy("station_id")
        .agg(F.max("code").alias("code"), bool_or("is_aside").alias("retired"))
    )
    fact_stats = (
        union_warehouses(Warehouse.facts)
        .groupBy("station_id")
        .agg(
            count_if(~col("is_aside")).alias("facts_kept"),
            count_if("is_aside").alias("facts_moved"),
            F.sum("value_cm").alias("value_sum"),
            F.max("measured_at").alias("last_at"),
        )
    )
    defaults = {"retired": False, "facts_kept": 0, "facts_moved": 0}
    return stations.join(fact_stats, "station_id", "full").fillna(defaults)


def _copy_stations(stations_to_retire: DataFrame, retired: Warehouse) -> None:
    stations = exclude_existing_keys(
        retired.stations(), stations_to_retire, ["station_id"]
    ).unionByName(stations_to_retire)
    retired.station_table.replace(
        stations,
        check=lambda written: require_same_rows(written, stations, "retired stations"),
    )


def _move_facts(
    station_ids: DataFrame, warehouse: Warehouse, retired: Warehouse
) -> None:
    facts_to_move = materialize_as_parquet(
        join_lookup(warehouse.facts(), station_ids, ["station_id"], ["id"], "left_semi")
    )
    months = warehouse.fact_table.partitions_of(facts_to_move)
    join_key = ["id", "station_id"]
    if not months:
        return
    retired.append_facts(
        exclude_existing_keys(facts_to_move, retired.facts_of_months(months), join_key)
    )
    copied_facts = retired.facts_of_months(months).join(
        facts_to_move, join_key, "left_semi"
    )
    require_same_rows(copied_facts, facts_to_move, "retired facts")

    original_facts = warehouse.facts_of_months(months)

    def validate(written: DataFrame) -> None:
        require_same_rows(
            written.unionByName(facts_to_move),
            original_facts,
            "staying and moving facts",
        )

    remaining_facts = join_lookup(
        original_facts, station_ids, ["station_id"], ["id"], "left_anti"
    )
    warehouse.fact_table.replace(remaining_facts, months, check=validate)
