"""Catalogue sites that are candidates for addition to the station network."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riverstage.domain import LEVEL, LEVEL_DATUM, SURFACE_WATER
from riverstage.functions.columns import is_filled
from riverstage.ingest.stations import get_latest_coordinates
from riverstage.operators.merge import exclude_existing_keys
from riverstage.operators.nearest import nearest_places
from riverstage.reports.catalogue import ACTIVE_YEARS, catalogue_by_quantity
from riverstage.scratch import materialize

REDUNDANT_WITHIN_KM = 5.0


def station_proposals(
    catalogue: DataFrame,
    locations: DataFrame,
    registry: DataFrame,
    stations: DataFrame,
    active_years: Sequence[int] = ACTIVE_YEARS,
) -> DataFrame:
    """Return new sites that actively report surface-water levels in the national datum.

    A site is new if it is neither in the registry nor stored. Each is joined to its nearest stored
    station and flagged as ``redundant`` if that station is within ``REDUNDANT_WITHIN_KM``.
    """
    eligible = catalogue_by_quantity(catalogue, [LEVEL], active_years).filter(
        col("active")
        & is_filled("code")
        & (col("compartiment") == SURFACE_WATER)
        & (col("hoedanigheid") == LEVEL_DATUM)
    )
    known_codes = registry.select("code").union(stations.select("code")).distinct()
    candidates = eligible.groupBy("code").agg(F.min("name").alias("name"))
    new_sites = materialize(
        exclude_existing_keys(candidates, known_codes, ["code"]).join(
            get_latest_coordinates(locations), "code", "left"
        )
    )
    is_redundant = (col("distance_km") <= REDUNDANT_WITHIN_KM).eqNullSafe(True)
    nearest = nearest_places(new_sites, stations)
    return new_sites.join(nearest, "code", "left").withColumn("redundant", is_redundant)
