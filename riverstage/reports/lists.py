"""Validation of manually maintained reference data against the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from riverstage.functions.columns import matching_condition_names
from riverstage.ingest.stations import get_registry_stations
from riverstage.operators.joins import join_lookup

DESCRIPTIVE_FIELDS = ("name", "river", "region")


def detect_registry_drift(registry: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the fields in which a stored station differs from its first registry entry.

    Seeding never updates a stored station, so such registry edits would otherwise go unnoticed. A
    station that is no longer in the registry yields a single row, for its ``code`` field.
    """

    def comparison_struct(field: str) -> Column:
        stored_value = col(f"stored.{field}")
        registry_value = col(f"listed.{field}")
        return struct(
            lit(field).alias("field"),
            stored_value.alias("stored"),
            registry_value.alias("listed"),
        )

    comparisons = when(
        col("listed.code").isNull(), array(comparison_struct("code"))
    ).otherwise(array(*map(comparison_struct, DESCRIPTIVE_FIELDS)))
    join_condition = col("stored.code") == col("listed.code")
    return (
        stations.alias("stored")
        .join(get_registry_stations(registry).alias("listed"), join_condition, "left")
        .select("stored.code", inline(comparisons))
        .filter(~col("stored").eqNullSafe(col("listed")))
    )


def find_link_problems(links: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per link and ``problem``. Network reports tolerate these, but most are typos."""
    endpoint_cols = ["upstream_code", "downstream_code"]
    link_counts = links.groupBy(*endpoint_cols).count()
    reversed_links = link_counts.select(*reversed(endpoint_cols), lit(True)).toDF(
        *endpoint_cols, "has_opposite"
    )
    flagged = link_counts.join(reversed_links, endpoint_cols, "left")
    for endpoint, other_endpoint in (endpoint_cols, reversed(endpoint_cols)):
        known_codes = stations.select("code", lit(True)).toDF(
            endpoint, f"known_{endpoint}"
        )
        flagged = join_lookup(
            flagged, known_codes, [endpoint], spread_by=[other_endpoint], how="left"
        )
    is_self_loop = col("upstream_code") == col("downstream_code")
    problems = {
        "repeated": col("count") > 1,
        "to_itself": is_self_loop,
        "in_both_directions": col("has_opposite") & ~is_self_loop,
        "unknown_upstream": col("known_upstream_code").isNull(),
        "unknown_downstream": col("known_downstream_code").isNull(),
    }
    return flagged.select(
        *endpoint_cols, explode(matching_condition_names(problems)).alias("problem")
    )
