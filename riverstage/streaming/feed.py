"""The live feed of polled readings.

Every poll covers the last seven days, so most readings arrive several times. Polls may arrive out
of order and arbitrarily late; ``riverstage.streaming.memory`` deduplicates their readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from riverstage.domain import LEVEL, LEVEL_DATUM, POLL, SECONDS_PER_HOUR
from riverstage.functions.numbers import no_data_to_null
from riverstage.functions.times import add_seconds
from riverstage.ingest.cleaning import with_measured_at
from riverstage.ingest.observations import (
    POINT_ORDER,
    decode_responses,
    flatten_observations,
)
from riverstage.reports.rollups import select_series

# A row is on time if it was measured at most this long before its poll, and not after it.
MAX_LATENESS_SECONDS = 192 * SECONDS_PER_HOUR

INSTANT_KEY = ("station_code", "measured_at")


def build_feed_from_responses(responses_df: DataFrame) -> DataFrame:
    """Flatten poll responses into feed rows. ``row_id`` is a point's position in the responses."""
    decoded_df = decode_responses(responses_df.filter(col("run_kind") == POLL))
    return (
        flatten_observations(decoded_df, carry=["period_end"])
        .withColumnRenamed("period_end", "polled_at")
        .withColumn("row_id", struct(*POINT_ORDER))
        .drop(*POINT_ORDER)
    )


def is_on_time() -> Column:
    """Return whether ``measured_at`` is valid and within the allowed lateness. Never null."""
    polled_at = col("polled_at")
    in_window = col("measured_at").between(
        add_seconds(polled_at, -MAX_LATENESS_SECONDS), polled_at
    )
    return coalesce(in_window, lit(False))


def filter_on_time_readings(readings_df: DataFrame) -> DataFrame:
    """Keep on-time rows and replace "no data" sentinels with null. Requires ``measured_at``."""
    return readings_df.filter(is_on_time()).withColumn(
        "value_cm", no_data_to_null("value_cm")
    )


def filter_on_time_levels(feed_df: DataFrame) -> DataFrame:
    """Return on-time water levels in the national datum, both measured and forecast."""
    is_level = (col("grootheid") == LEVEL) & (col("hoedanigheid") == LEVEL_DATUM)
    return filter_on_time_readings(with_measured_at(feed_df.filter(is_level)))


def filter_measured_levels(feed_df: DataFrame) -> DataFrame:
    """Return on-time water levels that are sensor measurements."""
    return filter_on_time_levels(select_series(feed_df))


def key_by_station_code(stations_df: DataFrame) -> DataFrame:
    """Rename the station dimension's ``code`` column to match the feed's join key."""
    return stations_df.withColumnRenamed("code", "station_code")
