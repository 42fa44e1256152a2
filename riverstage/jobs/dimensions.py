"""Seed and update the station and calendar dimensions of a warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riverstage.domain import CALENDAR_PERIOD, Period
from riverstage.ingest.calendar import calendar_days
from riverstage.ingest.stations import (
    apply_coordinates,
    apply_thresholds,
    parse_catalogue_locations,
    get_registry_codes,
    match_coordinates,
    find_missing_required_fields,
    get_new_stations,
)
from riverstage.jobs.findings import CheckFailed, report_findings, log_findings
from riverstage.operators.merge import exclude_existing_keys
from riverstage.scratch import materialize
from riverstage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def validate_registry(registry: DataFrame) -> DataFrame:
    """Log whether every registry entry has its required fields, and return the missing ones."""
    missing_fields = find_missing_required_fields(registry)
    has_missing_fields = log_findings(
        missing_fields, "required fields are missing", listed_in="the result"
    )
    quantifier = "not all" if has_missing_fields else "all"
    logger.info(
        "the registry has %d entries, and %s are complete", registry.count(), quantifier
    )
    return missing_fields


def seed_stations(registry: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert new registry stations and return the dimension with an ``inserted`` flag.

    Existing stations keep their id and values. Incomplete entries are quarantined.
    """
    missing_fields = find_missing_required_fields(registry)
    description = "required fields are missing, so their entries are not seeded"
    if log_findings(missing_fields, description, listed_in="the quarantine"):
        warehouse.quarantine("registry_entries", missing_fields)
    existing_stations = warehouse.stations()
    new_stations = get_new_stations(
        registry, existing_stations, warehouse.retired_ids()
    )
    inserted_stations = warehouse.station_table.append_if_any(new_stations)
    logger.info("the warehouse holds %d stations", warehouse.stations().count())
    return existing_stations.withColumn("inserted", lit(False)).unionByName(
        inserted_stations.withColumn("inserted", lit(True))
    )


def seed_dates(warehouse: Warehouse, period: Period = CALENDAR_PERIOD) -> DataFrame:
    """Insert the period's missing dates into the calendar dimension and return it."""
    days = calendar_days(warehouse.spark, period)
    warehouse.calendar_table.append_if_any(
        exclude_existing_keys(days, warehouse.calendar(), ["date_id"])
    )
    calendar = warehouse.calendar()
    row_count = calendar.filter(
        col("full_date").between(period.first_day, period.last_day)
    ).count()
    if row_count != period.days:
        raise CheckFailed(
            f"the calendar holds {row_count} rows for a period of {period.days} days"
        )
    logger.info("the calendar holds all %d days of the period", row_count)
    return calendar


def load_thresholds(thresholds: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the registry's thresholds and return the station dimension with an ``updated`` flag.

    Codes that match no station are written to the ``thresholds_without_station`` report.
    """
    existing_stations = warehouse.stations()
    unmatched_codes = exclude_existing_keys(
        thresholds.select("code"), existing_stations, ["code"]
    )
    _report_station_codes(
        unmatched_codes,
        "threshold codes match no station",
        warehouse,
        "thresholds_without_station",
    )
    updated_stations = apply_thresholds(existing_stations, thresholds)
    warehouse.station_table.replace(updated_stations)
    return updated_stations


def add_coordinates(
    pages: DataFrame, registry: DataFrame, warehouse: Warehouse, *, strict: bool = True
) -> DataFrame:
    """Store the registry stations' coordinates and return the dimension with an ``updated`` flag.

    Unmatched codes are written to the warehouse's ``no_coordinates`` and
    ``coordinates_without_station`` reports.

    A catalogue with no usable locations has probably changed its format. In that case nothing is
    written, and a ``CheckFailed`` is raised or, if ``strict`` is false, an error is logged.
    """
    coordinates = materialize(
        match_coordinates(parse_catalogue_locations(pages), registry)
    )
    existing_stations = warehouse.stations()
    updated_stations = apply_coordinates(existing_stations, coordinates)
    if coordinates.isEmpty():
        error_message = (
            "the location catalogue has no coordinates for any listed station"
        )
        if strict:
            raise CheckFailed(error_message)
        logger.error(error_message)
        return updated_stations
    codes_without_coordinates = exclude_existing_keys(
        get_registry_codes(registry), coordinates, ["code"]
    )
    _report_station_codes(
        codes_without_coordinates,
        "listed codes have no coordinates",
        warehouse,
        "no_coordinates",
    )
    unmatched_codes = exclude_existing_keys(coordinates, existing_stations, ["code"])
    _report_station_codes(
        unmatched_codes,
        "located codes match no station",
        warehouse,
        "coordinates_without_station",
    )
    warehouse.station_table.replace(updated_stations)
    return updated_stations


def _report_station_codes(
    codes: DataFrame, description: str, warehouse: Warehouse, report_name: str
) -> None:
    report_findings(
        codes, description, warehouse.report_location(report_name), order=["code"]
    )
