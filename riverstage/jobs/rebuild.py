"""End-to-end pipeline that builds the warehouse from registries and landed responses."""

from pyspark.sql import DataFrame

from riverstage.domain import CALENDAR_PERIOD, DISCHARGE, LEVEL, Period
from riverstage.jobs.backfill import (
    archive_folder,
    backfill_discharge,
    backfill_levels,
    read_failures,
)
from riverstage.jobs.dimensions import (
    add_coordinates,
    load_thresholds,
    seed_dates,
    seed_stations,
)
from riverstage.jobs.load import load_measurements
from riverstage.reports.rollups import summarise_daily_levels
from riverstage.reports.thresholds import build_yearly_overview
from riverstage.sources.warehouse import Warehouse


def rebuild_warehouse(
    responses: DataFrame,
    registry: DataFrame,
    thresholds: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
    *,
    calendar: Period = CALENDAR_PERIOD,
    location_pages: DataFrame | None = None,
    with_discharge: bool = False,
) -> DataFrame:
    """Seed the dimensions, archive the level backfill in ``output_dir`` and load it.

    Adds coordinates if ``location_pages`` is given, and discharge if ``with_discharge`` is set.

    Every stage is idempotent, so an interrupted rebuild can be resumed by rerunning it. Returns
    the yearly overview of the resulting warehouse.
    """
    seed_stations(registry, warehouse)
    load_thresholds(thresholds, warehouse)
    if location_pages is not None:
        add_coordinates(location_pages, registry, warehouse)
    seed_dates(warehouse, calendar)

    backfill_levels(responses, registry, output_dir)
    warehouse.quarantine("responses", read_failures(warehouse.spark, output_dir, LEVEL))
    if with_discharge:
        backfill_discharge(responses, registry, output_dir)
        warehouse.quarantine(
            "responses", read_failures(warehouse.spark, output_dir, DISCHARGE)
        )

    load_measurements(archive_folder(output_dir), warehouse, trust_station_cell=True)
    return build_yearly_overview(
        summarise_daily_levels(warehouse.facts()), warehouse.stations()
    )
