"""Live dashboard tables for the station network: daily maxima and latest water levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from riverstage.domain import HIGH_THRESHOLDS, LOW_THRESHOLD, WARNING_THRESHOLD
from riverstage.functions.columns import case_when
from riverstage.functions.times import utc_date
from riverstage.reports.rollups import drop_null_values
from riverstage.sources.partitions import CommittedTable, partition_by_day
from riverstage.streaming.feed import (
    INSTANT_KEY,
    key_by_station_code,
    filter_measured_levels,
)
from riverstage.streaming.memory import DedupStateStore
from riverstage.streaming.running import RunningStream, start

DAILY_SCHEMA = """
    station_code STRING, full_date DATE, readings BIGINT, max_cm DOUBLE,
    threshold_cm DECIMAL(8,1), above BOOLEAN
"""
LATEST_SCHEMA = (
    "station_code STRING, measured_at TIMESTAMP, value_cm DOUBLE, band STRING"
)


def stream_daily_exceedance(
    feed_df: DataFrame, stations: DataFrame, folder: str, interval: str | None = None
) -> RunningStream:
    """Maintain each station's daily maximum in ``days``, flagged if above the warning threshold.

    A day appears with its first reading and is updated by late data. Each micro-batch reads and
    atomically overwrites only the daily partitions that receive new readings.
    """
    spark = feed_df.sparkSession
    group_key = ["full_date", "station_code"]
    dedup_store = DedupStateStore(spark, f"{folder}/seen")
    daily_table = CommittedTable(
        spark, f"{folder}/days", DAILY_SCHEMA, partition_by_day("full_date"), group_key
    )
    threshold = col(WARNING_THRESHOLD)
    exceeds_threshold = coalesce(col("max_cm") > threshold, lit(False))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = drop_null_values(dedup_store.remember(batch_df, batch_id)).select(
            "station_code",
            utc_date("measured_at").alias("full_date"),
            lit(1).alias("readings"),
            col("value_cm").alias("max_cm"),
        )
        affected_partitions = daily_table.partitions_of(new_df)
        merged_df = (
            new_df.unionByName(
                daily_table.read(affected_partitions).select(*new_df.columns)
            )
            .groupBy(*group_key)
            .agg(F.sum("readings").alias("readings"), F.max("max_cm").alias("max_cm"))
            .join(key_by_station_code(stations), "station_code")
            .withColumns({"threshold_cm": threshold, "above": exceeds_threshold})
        )
        daily_table.replace(merged_df, affected_partitions, batch_id)

    query = start(
        filter_measured_levels(feed_df), process_batch, f"{folder}/checkpoint", interval
    )
    return RunningStream(query, daily_table.read)


def stream_latest_levels(
    feed_df: DataFrame, stations: DataFrame, folder: str, interval: str | None = None
) -> RunningStream:
    """Maintain one row per station in ``board`` with its latest level and threshold band."""
    dedup_store = DedupStateStore(feed_df.sparkSession, f"{folder}/seen")
    latest_table = CommittedTable(
        feed_df.sparkSession, f"{folder}/board", LATEST_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = drop_null_values(dedup_store.remember(batch_df, batch_id)).select(
            *INSTANT_KEY, "value_cm"
        )
        latest_df = (
            new_df.unionByName(latest_table.read().select(*new_df.columns))
            .groupBy("station_code")
            .agg(
                *[
                    max_by(name, "measured_at").alias(name)
                    for name in new_df.columns[1:]
                ]
            )
            .join(key_by_station_code(stations), "station_code")
            .withColumn("band", classify_threshold_band(col("value_cm")))
        )
        latest_table.replace(latest_df, version=batch_id)

    query = start(
        filter_measured_levels(feed_df), process_batch, f"{folder}/checkpoint", interval
    )
    return RunningStream(query, latest_table.read)


def classify_threshold_band(level: Column) -> Column:
    """Name the highest threshold exceeded, the low threshold if below it, or else ``normaal``."""
    bands = [(level > col(name), name) for name in reversed(HIGH_THRESHOLDS)]
    bands.append((level < col(LOW_THRESHOLD), LOW_THRESHOLD))
    return case_when(bands).otherwise("normaal")
