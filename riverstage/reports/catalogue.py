"""Search and summarise the service's catalogues and the station registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    substring,
    trim,
    zeroifnull,
)

from riverstage.domain import DISCHARGE, FLOW_SPEED, LEVEL, QUANTITIES
from riverstage.functions.columns import explode_literals, null_to_empty
from riverstage.operators.joins import join_lookup
from riverstage.operators.merge import exclude_existing_keys
from riverstage.operators.ranking import with_row_number
from riverstage.operators.search import match_terms

# A series is active if its latest reading falls in one of these years.
ACTIVE_YEARS = (2025, 2026)

# DEBIET (Dutch for discharge) looks like a valid code but is not; it is counted to show that.
COUNTED_QUANTITIES = (LEVEL, DISCHARGE, "DEBIET", FLOW_SPEED)


def catalogue_by_quantity(
    catalogue: DataFrame,
    quantities: Sequence[str] = QUANTITIES,
    active_years: Sequence[int] = ACTIVE_YEARS,
) -> DataFrame:
    """Filter the catalogue to ``quantities`` and flag series that still report as ``active``."""
    last_reading_year = substring(null_to_empty("tijdstip_laatste_meting"), 1, 4)
    return catalogue.filter(col("grootheidcode").isin(*quantities)).select(
        col("grootheidcode").alias("grootheid"),
        "code",
        col("naam").alias("name"),
        col("compartimentcode").alias("compartiment"),
        col("hoedanigheidcode").alias("hoedanigheid"),
        col("waarde_laatste_meting").alias("last_value"),
        col("tijdstip_laatste_meting").alias("last_time"),
        last_reading_year.isin(*map(str, active_years)).alias("active"),
    )


def rank_matches(
    catalogue: DataFrame,
    terms: DataFrame,
    quantities: Sequence[str] = QUANTITIES,
    active_years: Sequence[int] = ACTIVE_YEARS,
) -> DataFrame:
    """Rank series whose name or code contains a search term, per quantity and term, active first.

    A term that matches no level series gets a placeholder row with rank 0 so it stays visible.
    """
    series = catalogue_by_quantity(catalogue, quantities, active_years)
    detail_cols = ["code", "name", "last_time"]
    matches = match_terms(
        series.select("grootheid", *detail_cols, "active"), terms, ["name", "code"]
    )
    ranked = with_row_number(
        matches,
        "match_rank",
        [desc("active"), *detail_cols],
        group=["grootheid", "term"],
    ).select("grootheid", "term", "match_rank", *detail_cols, "active")
    if LEVEL not in quantities:
        return ranked
    matched_terms = ranked.filter(col("grootheid") == LEVEL).select("term").distinct()
    unmatched_terms = exclude_existing_keys(
        terms.select("term").distinct(), matched_terms, ["term"]
    ).withColumns({"grootheid": lit(LEVEL), "match_rank": lit(0), "active": lit(False)})
    return ranked.unionByName(unmatched_terms, allowMissingColumns=True)


def quantity_counts(
    catalogue: DataFrame, quantities: Sequence[str] = COUNTED_QUANTITIES
) -> DataFrame:
    """Count catalogue ``entries`` in total and per quantity, including quantities with none."""
    per_quantity = catalogue.groupBy(col("grootheidcode").alias("item")).count()
    requested = catalogue.sparkSession.range(1).select(
        explode_literals(quantities).alias("item")
    )
    total = catalogue.agg(lit("all").alias("item"), count("*").alias("count"))
    return _with_scope("total", total).unionByName(
        _with_scope("quantity", requested.join(per_quantity, "item", "left"))
    )


def catalogue_counts(
    catalogue: DataFrame,
    terms: DataFrame,
    quantities: Sequence[str] = COUNTED_QUANTITIES,
) -> DataFrame:
    """Return ``quantity_counts`` plus the number of level entries matching each search term."""
    matches = match_terms(
        catalogue_by_quantity(catalogue, [LEVEL]), terms, ["name", "code"]
    )
    per_term = (
        terms.select("term")
        .distinct()
        .join(matches.groupBy("term").count(), "term", "left")
    )
    return quantity_counts(catalogue, quantities).unionByName(
        _with_scope("term", per_term.withColumnRenamed("term", "item"))
    )


def search_locations(locations: DataFrame, terms: DataFrame) -> DataFrame:
    """Find location catalogue entries whose code or name contains a search term."""
    return match_terms(locations, terms, ["code", "name"]).select(
        "term", *locations.columns
    )


def station_namesakes(catalogue: DataFrame, stations: DataFrame) -> DataFrame:
    """Find untracked series whose name or code contains the name of a stored station.

    Matches are likely other gauges at the same location, or the same station under a new code.
    Matching is case-insensitive and trims station names. There is one search term per station, so
    the search always uses the index instead of inlining the terms.
    """
    term = lower(trim("name"))
    station_terms = (
        stations.filter(term != "").select("code", term).toDF("station_code", "term")
    )
    untracked = exclude_existing_keys(
        catalogue_by_quantity(catalogue), stations, ["code"]
    )
    detail_cols = ["code", "name", "grootheid", "active"]
    matches = match_terms(
        untracked.select(*detail_cols),
        station_terms,
        ["name", "code"],
        max_inline_terms=0,
    )
    return join_lookup(matches, station_terms, ["term"], detail_cols).select(
        "station_code", *detail_cols
    )


def stations_per_river(registry: DataFrame) -> DataFrame:
    """Count registry entries per river, grouping null rivers under ``Unknown``."""
    river = coalesce("river", lit("Unknown")).alias("river")
    return registry.groupBy(river).agg(count("*").alias("stations"))


def _with_scope(scope: str, counts: DataFrame) -> DataFrame:
    entries = zeroifnull("count").alias("entries")
    return counts.select(lit(scope).alias("scope"), "item", entries)
