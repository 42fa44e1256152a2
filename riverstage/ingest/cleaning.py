"""Validate, normalise and deduplicate raw readings into new fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, xxhash64

from riverstage.domain import FACT_KEY, LEVEL, SECONDS_PER_DAY, SECONDS_PER_HOUR
from riverstage.functions.columns import prevent_inlining, case_when
from riverstage.functions.numbers import parse_quality_code, to_stored_decimal
from riverstage.functions.times import (
    date_key,
    in_dates,
    on_days,
    parse_timestamp,
    time_bucket,
    utc_date,
)
from riverstage.ingest.calendar import join_calendar
from riverstage.operators.bloom import bloom_capacity, apply_bloom_filter
from riverstage.operators.dedup import first_per_key
from riverstage.operators.joins import join_lookup
from riverstage.operators.merge import exclude_existing_keys

# Reasons for rejecting a raw reading, in the order they are checked.
REJECTION_REASONS = (
    "unknown_station",
    "bad_timestamp",
    "missing_key",
    "outside_calendar",
)

# Timestamp granularities, in seconds, available for a load's Bloom filter keys.
KEY_GRAINS = (1, SECONDS_PER_HOUR, SECONDS_PER_DAY)


def with_measured_at(raw_df: DataFrame) -> DataFrame:
    """Add ``measured_at`` by parsing ``ts_text``; invalid timestamps become null."""
    return raw_df.withColumn(
        "measured_at", prevent_inlining(parse_timestamp("ts_text"))
    )


def with_default_quantity(df: DataFrame) -> DataFrame:
    """Default ``grootheid`` to level for legacy data without that column. Never overwrites it."""
    return df if "grootheid" in df.columns else df.withColumn("grootheid", lit(LEVEL))


def validate_readings(
    raw_df: DataFrame, stations: DataFrame, calendar: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``station_id``, ``measured_at``, ``date_id`` and a rejection ``reason`` (null if valid).

    ``order_by`` names the columns that give a raw row's position in its source.
    """
    station_ids = stations.select(col("code").alias("station_code"), "station_id")
    enriched_df = with_measured_at(
        join_lookup(raw_df, station_ids, ["station_code"], order_by, "left")
    ).withColumn("date_id", date_key(utc_date("measured_at")))
    rejection_conditions = (
        col("station_id").isNull(),
        col("measured_at").isNull(),
        col("grootheid").isNull() | col("proces_type").isNull(),
        col("full_date").isNull(),
    )
    reason = case_when(zip(rejection_conditions, REJECTION_REASONS, strict=True))
    return join_calendar(
        enriched_df, calendar.select("date_id", "full_date"), "left"
    ).select(
        *raw_df.columns, "station_id", "measured_at", "date_id", reason.alias("reason")
    )


def get_rejected_readings(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their original columns and the rejection ``reason``."""
    return validated_df.filter(col("reason").isNotNull()).drop(
        "station_id", "measured_at", "date_id"
    )


def normalise_readings(validated_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Convert the valid rows to the fact table schema, preceded by the ``order_by`` columns."""
    return validated_df.filter(col("reason").isNull()).select(
        *order_by,
        "station_id",
        "date_id",
        "measured_at",
        to_stored_decimal("value_cm").alias("value_cm"),
        "grootheid",
        "proces_type",
        "hoedanigheid",
        parse_quality_code("quality_code").alias("quality_code"),
        "status",
    )


def get_candidate_stored_keys(readings: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the stored fact keys that may match a key in ``readings``.

    A load is usually tiny relative to the warehouse, so shuffling every stored key would dominate
    its cost. The scan is pruned to the days in the load, a set bounded by the calendar, and a
    Bloom filter of the load's keys drops non-matching stored keys before any shuffle.

    All days share the capacity of one broadcast. A day whose keys exceed its budget falls back to
    hourly or daily granularity. If neither fits, all stored keys for that day pass the filter.
    """
    date_col = utc_date("measured_at")
    series_key = [name for name in FACT_KEY if name != "measured_at"]
    hashes = [
        xxhash64(*series_key, time_bucket("measured_at", grain)) for grain in KEY_GRAINS
    ]
    coarse_counts = [
        approx_count_distinct(hash_col, rsd=0.2) for hash_col in hashes[1:]
    ]
    daily_counts = (
        readings.groupBy(date_col).agg(F.count("*"), *coarse_counts).collect()
    )
    stored_keys = facts.select(*FACT_KEY).filter(
        on_days("measured_at", [row[0] for row in daily_counts])
    )

    capacity = bloom_capacity(readings.sparkSession)
    used_capacity = 0
    days_by_grain = [[] for _ in KEY_GRAINS]
    for index, (day, *counts) in enumerate(
        sorted(daily_counts, key=lambda row: row[1])
    ):
        day_budget = (capacity - used_capacity) / (len(daily_counts) - index)
        for days, count in zip(days_by_grain, counts, strict=True):
            if count <= day_budget:
                days.append(day)
                used_capacity += count
                break
    if not used_capacity:
        return stored_keys
    key_hash = case_when(
        zip(
            [in_dates(date_col, grain_days) for grain_days in days_by_grain],
            hashes,
            strict=True,
        )
    )
    return apply_bloom_filter(stored_keys, readings, key_hash, used_capacity)


def get_new_facts(
    readings: DataFrame, facts: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate the normalised ``readings`` by fact key and exclude keys already stored.

    The first write wins, even if its value is null: a correction never overwrites a reading.
    """
    deduplicated_df = first_per_key(readings, FACT_KEY, order_by).drop(*order_by)
    return exclude_existing_keys(
        deduplicated_df, get_candidate_stored_keys(readings, facts), FACT_KEY
    )
