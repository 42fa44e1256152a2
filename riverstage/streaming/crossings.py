"""Emit events when a live water level crosses the warning threshold in either direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from riverstage.domain import SECONDS_PER_HOUR, WARNING_THRESHOLD
from riverstage.functions.times import time_bucket, utc_date, utc_month
from riverstage.operators.joins import join_lookup
from riverstage.operators.sequences import consecutive_pairs
from riverstage.reports.rollups import drop_null_values
from riverstage.sources.partitions import (
    CommittedTable,
    partition_by_day,
    partition_by_month,
)
from riverstage.streaming.feed import (
    INSTANT_KEY,
    key_by_station_code,
    filter_measured_levels,
)
from riverstage.streaming.memory import DedupStateStore
from riverstage.streaming.running import RunningStream, start

EVENT_SCHEMA = """
    station_code STRING, measured_at TIMESTAMP, direction STRING, value_cm DOUBLE,
    previous_at TIMESTAMP
"""
READING_SCHEMA = "station_code STRING, measured_at TIMESTAMP, value_cm DOUBLE"


def stream_threshold_crossings(
    feed_df: DataFrame, stations: DataFrame, folder: str, interval: str | None = None
) -> RunningStream:
    """Maintain warning threshold crossings in ``events``, evaluated in event-time order.

    Events are emitted immediately. A late reading can fall between two stored readings, so it may
    insert, update or retract events. Its adjacent readings are either in the same month or in
    ``month_ends``, which holds each station's first and last reading per month. Only the batch's
    own months are therefore read in full, regardless of lateness or gaps between readings.
    """
    spark = feed_df.sparkSession
    event_date = utc_date("measured_at")
    dedup_store = DedupStateStore(spark, f"{folder}/seen")
    event_table = CommittedTable(
        spark,
        f"{folder}/events",
        EVENT_SCHEMA,
        partition_by_day(event_date),
        INSTANT_KEY,
    )
    boundary_table = CommittedTable(
        spark,
        f"{folder}/month_ends",
        READING_SCHEMA,
        partition_by_month(event_date),
        INSTANT_KEY,
    )
    thresholds_df = (
        key_by_station_code(stations).select("station_code", WARNING_THRESHOLD).dropna()
    )
    exceeds_threshold = col("value_cm") > col(WARNING_THRESHOLD)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = drop_null_values(dedup_store.remember(batch_df, batch_id))
        affected_months = boundary_table.partitions_of(new_df)
        month_readings_df = drop_null_values(dedup_store.in_months(affected_months))
        other_boundaries_df = boundary_table.read(
            boundary_table.contents().pieces.keys() - affected_months
        )
        readings_df = month_readings_df.unionByName(
            other_boundaries_df, allowMissingColumns=True
        )
        batch_thresholds_df = thresholds_df.join(
            new_df.select("station_code").distinct(), "station_code"
        )
        flagged_df = join_lookup(
            readings_df, batch_thresholds_df, ["station_code"], ["measured_at"]
        ).withColumns(
            {"high": exceeds_threshold, "is_new": col("batch_id").eqNullSafe(batch_id)}
        )
        event_table.upsert(_compute_event_changes(flagged_df), INSTANT_KEY, batch_id)
        boundary_table.replace(
            _get_month_boundary_readings(month_readings_df), affected_months, batch_id
        )

    query = start(
        filter_measured_levels(feed_df), process_batch, f"{folder}/checkpoint", interval
    )
    return RunningStream(query, event_table.read)


def _compute_event_changes(flagged_df: DataFrame) -> DataFrame:
    """Detect crossings at new readings and re-evaluate each old reading that follows a new one."""
    reading = struct("measured_at", "value_cm", "high", "is_new")
    hour_bucket = time_bucket("measured_at", SECONDS_PER_HOUR)
    current = col("current")
    previous = col("previous")
    is_crossing = current["high"] != previous["high"]
    return (
        consecutive_pairs(flagged_df, ["station_code"], reading, hour_bucket)
        .filter(when(current["is_new"], is_crossing).otherwise(previous["is_new"]))
        .select(
            "station_code",
            "current.measured_at",
            when(current["high"], "up").otherwise("down").alias("direction"),
            "current.value_cm",
            previous["measured_at"].alias("previous_at"),
            (~is_crossing).alias("retracted"),
        )
    )


def _get_month_boundary_readings(readings_df: DataFrame) -> DataFrame:
    """Return each station's first and last reading per month, deduplicated if they are the same."""
    first, last = (
        struct(
            time_agg("measured_at").alias("measured_at"),
            value_agg("value_cm", "measured_at"),
        )
        for time_agg, value_agg in ((F.min, min_by), (F.max, max_by))
    )
    return (
        readings_df.groupBy("station_code", utc_month("measured_at"))
        .agg(array_distinct(array(first, last)).alias("ends"))
        .select("station_code", inline("ends").alias("measured_at", "value_cm"))
    )
