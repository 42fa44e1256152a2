"""Discover the stations and quantities available from the service."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riverstage.domain import PROBED_QUANTITIES, QUANTITIES
from riverstage.ingest.stations import parse_catalogue_locations, get_registry_stations
from riverstage.reports.catalogue import ACTIVE_YEARS, quantity_counts, rank_matches
from riverstage.reports.proposals import station_proposals
from riverstage.reports.responses import check_quantity_availability
from riverstage.scratch import materialize
from riverstage.sources.csv_files import write_report
from riverstage.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def find_stations(
    catalogue: DataFrame,
    search_terms: DataFrame,
    quantities: Sequence[str] = QUANTITIES,
    active_years: Sequence[int] = ACTIVE_YEARS,
) -> DataFrame:
    """Log the total and per-quantity catalogue entry counts, and return the ranked matches."""
    for _, label, entry_count in quantity_counts(catalogue, quantities).collect():
        logger.info("catalogue entries (%s): %d", label, entry_count)
    return rank_matches(catalogue, search_terms, quantities, active_years)


def discover_quantities(
    responses: DataFrame,
    registry: DataFrame,
    output_dir: str,
    quantities: Sequence[str] = PROBED_QUANTITIES,
) -> DataFrame:
    """Return quantity availability per registry station, based on the latest probe responses.

    Stations with data are written to the ``publishing_stations`` CSV report, sorted by quantity
    and registry order.
    """
    availability = materialize(
        check_quantity_availability(responses, registry, quantities)
    )
    publishing_stations = (
        availability.filter("has_data")
        .join(get_registry_stations(registry), "code")
        .select("grootheid", "entry_no", "code")
    )
    write_report(
        publishing_stations,
        f"{output_dir}/reports/publishing_stations",
        ["grootheid", "entry_no"],
    )
    return availability


def propose_stations(
    catalogue: DataFrame,
    location_pages: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
    active_years: Sequence[int] = ACTIVE_YEARS,
) -> DataFrame:
    """Write candidate stations to the ``proposed_stations`` CSV report and return them."""
    known_stations = registry, warehouse.stations()
    proposals = materialize(
        station_proposals(
            catalogue,
            parse_catalogue_locations(location_pages),
            *known_stations,
            active_years,
        )
    )
    write_report(
        proposals, f"{output_dir}/reports/proposed_stations", ["redundant", "code"]
    )
    return proposals
