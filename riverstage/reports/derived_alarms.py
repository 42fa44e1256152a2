"""Illustrative alarm heights for the stations that have no official ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    sort_array,
    struct,
)

from riverstage.domain import ALARMS
from riverstage.functions.columns import explode_literals, case_when
from riverstage.operators.graph import nearest_source
from riverstage.operators.joins import join_lookup
from riverstage.reports.alarms import alarm_heights
from riverstage.reports.rollups import summarise_daily_levels, filter_good_quality
from riverstage.scratch import materialize_as_parquet

ALARM_KEY = ["code", "alarm"]


def derive_alarm_heights(
    facts: DataFrame, stations: DataFrame, alarms: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the year-round alarm height and its ``source`` per station code and alarm.

    An ``official`` height is used as is. Otherwise an ``illustrative`` height is derived by
    quantile matching against the nearest upstream station with an official height: over their
    ``shared_days``, the station reaches the derived height as often as that reference reaches its
    own. Only good-quality levels are used. The source is ``none`` if there is no reference, or if
    the reference never reached its height on those days.
    """
    heights = materialize_as_parquet(
        stations.select("code")
        .distinct()
        .join(alarm_heights(alarms), "code", "left")
        .unpivot("code", list(ALARMS), "alarm", "official_cm")
    )
    references = materialize_as_parquet(
        _find_upstream_references(heights.dropna(), links)
    )
    official = col("official_cm")
    illustrative = col("illustrative_cm")
    source_cases = [
        (official.isNotNull(), "official"),
        (illustrative.isNotNull(), "illustrative"),
    ]
    matched = _quantile_matched_heights(facts, stations, references)
    derived = references.join(matched, ALARM_KEY, "left").fillna(
        {"shared_days": 0, "reference_days": 0}
    )
    return heights.join(derived, ALARM_KEY, "left").select(
        *ALARM_KEY,
        case_when(source_cases).otherwise("none").alias("source"),
        coalesce(official, illustrative).cast("decimal(18,3)").alias("threshold_cm"),
        "reference_code",
        "shared_days",
        "reference_days",
    )


def _find_upstream_references(
    official_heights: DataFrame, links: DataFrame
) -> DataFrame:
    """Find the nearest upstream reference and its height for each code and alarm without a height.

    The river graph is replicated per alarm, so a single traversal covers all three alarms.
    """

    def node_struct(code_col: str, alias: str) -> Column:
        return struct(col(code_col).alias("code"), "alarm").alias(alias)

    edges = links.withColumn("alarm", explode_literals(ALARMS)).select(
        node_struct("upstream_code", "origin"), node_struct("downstream_code", "target")
    )
    nearest = (
        nearest_source(edges, official_heights.select(node_struct("code", "node")))
        .filter(col("hops") > 0)
        .select("node.*", col("source.code").alias("reference_code"))
    )
    reference_heights = official_heights.toDF("reference_code", "alarm", "reference_cm")
    return join_lookup(
        nearest, reference_heights, ["reference_code", "alarm"], spread_by=["code"]
    )


def _quantile_matched_heights(
    facts: DataFrame, stations: DataFrame, references: DataFrame
) -> DataFrame:
    """Derive illustrative heights by quantile matching daily peaks against the reference's.

    A station has one peak per day, so the size of the sorted array is bounded by the date range.
    """
    daily_peaks = materialize_as_parquet(
        summarise_daily_levels(filter_good_quality(facts))
        .join(stations, "station_id")
        .groupBy("code", "full_date")
        .agg(F.max("max_cm").alias("peak"))
    )
    reference_peaks = daily_peaks.toDF("reference_code", "full_date", "reference_peak")
    reference_day_count = count_if(col("reference_peak") >= col("reference_cm"))
    peaks_desc = sort_array(collect_list("peak"), asc=False)
    return (
        daily_peaks.join(references, "code")
        .join(reference_peaks, ["reference_code", "full_date"])
        .groupBy(*ALARM_KEY)
        .agg(
            count("*").alias("shared_days"),
            reference_day_count.alias("reference_days"),
            get(peaks_desc, (reference_day_count - 1).cast("int")).alias(
                "illustrative_cm"
            ),
        )
    )
