"""Maintain the station dimension from the registries and the location catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, posexplode, size, when

from riverstage.domain import THRESHOLDS
from riverstage.functions.columns import is_filled, matching_condition_names
from riverstage.functions.documents import parse_json_object
from riverstage.functions.numbers import null_to_zero
from riverstage.operators.dedup import first_per_key, last_per_key
from riverstage.operators.merge import exclude_existing_keys, update_by_key
from riverstage.operators.ranking import with_row_number

REQUIRED_FIELDS = ("code", "name", "river")

# Partial schema of a location catalogue page.
LOCATION_FIELDS = """
    LocatieLijst: ARRAY<STRUCT<Code: STRING, Naam: STRING, Lat: DOUBLE, Lon: DOUBLE>>
"""


def get_registry_codes(registry: DataFrame) -> DataFrame:
    """Return the registry's distinct non-empty codes."""
    return registry.filter(is_filled("code")).select("code").distinct()


def get_registry_stations(registry: DataFrame) -> DataFrame:
    """Return the first registry entry for each non-empty code."""
    return _deduplicate_registry(registry.filter(is_filled("code")))


def label_stations(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up ``name`` and ``river`` by ``code``; unmatched rows get the code and ``?`` instead."""
    is_registered = col("entry_no").isNotNull()
    return df.join(_deduplicate_registry(registry), "code", "left").select(
        *df.columns,
        when(is_registered, col("name")).otherwise(col("code")).alias("name"),
        when(is_registered, col("river")).otherwise("?").alias("river"),
    )


def find_missing_required_fields(registry: DataFrame) -> DataFrame:
    """Return one row for each null or empty required field of each registry entry."""
    return registry.select(
        "entry_no",
        explode(_missing_field_names()).alias("field"),
        coalesce("code", lit("???")).alias("code"),
    )


def get_new_stations(
    registry: DataFrame, stations: DataFrame, retired_ids: DataFrame
) -> DataFrame:
    """Return complete registry entries not yet stored, with sequential ids in registry order.

    New ids start after the highest id in ``stations`` and ``retired_ids``.
    """
    complete_df = _deduplicate_registry(
        registry.filter(size(_missing_field_names()) == 0)
    )
    numbered_df = with_row_number(
        exclude_existing_keys(complete_df, stations, ["code"]), "place", ["entry_no"]
    )
    used_ids = stations.select("station_id").union(retired_ids.select("station_id"))
    max_id = used_ids.agg(null_to_zero(F.max("station_id"))).scalar()
    station_id = (max_id + col("place")).alias("station_id")
    return numbered_df.select(station_id, "code", "name", "river", "region")


def apply_thresholds(stations: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Overwrite all seven thresholds of matched stations; omitted thresholds are set to null."""
    return update_by_key(stations, thresholds.select("code", *THRESHOLDS), ["code"])


def parse_catalogue_locations(pages: DataFrame) -> DataFrame:
    """Explode the parseable catalogue pages into one row per location, with its position."""
    entries = parse_json_object("body", LOCATION_FIELDS)["LocatieLijst"]
    return pages.select(
        "page_no", posexplode(entries).alias("entry_no", "entry")
    ).select(
        "page_no",
        "entry_no",
        col("entry.Code").alias("code"),
        col("entry.Naam").alias("name"),
        col("entry.Lat").alias("lat"),
        col("entry.Lon").alias("lon"),
    )


def get_latest_coordinates(locations: DataFrame) -> DataFrame:
    """Return the raw ``code``, ``lat`` and ``lon`` of the last complete location for each code."""
    complete_df = locations.drop("name").dropna(subset=["code", "lat", "lon"])
    return last_per_key(complete_df, ["code"], ["page_no", "entry_no"]).select(
        "code", "lat", "lon"
    )


def match_coordinates(locations: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the latest coordinates of registry codes, cast to the station dimension's types."""
    return (
        get_latest_coordinates(locations)
        .join(registry.select("code").distinct(), "code", "left_semi")
        .select(
            "code", *[col(axis).try_cast("decimal(9,6)") for axis in ("lat", "lon")]
        )
    )


def apply_coordinates(stations: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Update the coordinates of matched stations and leave the others unchanged."""
    return update_by_key(stations, coordinates.select("code", "lat", "lon"), ["code"])


def find_unmatched_codes(
    registry: DataFrame,
    coordinates: DataFrame,
    thresholds: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Return the codes the coordinate and threshold updates would not match, with a ``reason``."""

    def find_unmatched(
        reason: str, source_df: DataFrame, reference_df: DataFrame
    ) -> DataFrame:
        codes = exclude_existing_keys(
            source_df.select("code").distinct(), reference_df, ["code"]
        )
        return codes.select(lit(reason).alias("reason"), "code")

    return (
        find_unmatched("no_coordinates", get_registry_codes(registry), coordinates)
        .unionByName(
            find_unmatched(
                "coordinates_without_station", get_registry_codes(coordinates), stations
            )
        )
        .unionByName(find_unmatched("thresholds_without_station", thresholds, stations))
    )


def _deduplicate_registry(registry: DataFrame) -> DataFrame:
    entries = registry.select("code", "entry_no", "name", "river", "region")
    return first_per_key(entries, ["code"], ["entry_no"])


def _missing_field_names() -> Column:
    return matching_condition_names(
        {name: ~is_filled(name) for name in REQUIRED_FIELDS}
    )
