"""Checks on the raw, overlapping seven-day snapshots of polled readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    max_by,
    min_by,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from riverstage.domain import (
    BORDER_DATUM,
    FORECAST,
    LEVEL_DATUM,
    MEASURED,
    SECONDS_PER_DAY,
)
from riverstage.functions.numbers import no_data_to_null, nan_to_null
from riverstage.ingest.cleaning import with_measured_at
from riverstage.operators.ranking import order_statistics, top_per_group
from riverstage.reports.rollups import select_series

# Natural key of a polled reading, shared by all of its duplicates.
READING_KEY = (
    "station_code",
    "measured_at",
    "grootheid",
    "proces_type",
    "hoedanigheid",
)

# 2^14 registers per HyperLogLog sketch: 8 KB, with a standard error under one percent.
SKETCH_PRECISION = 14


def profile_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return counts by process type and first and last rows per snapshot, station and quantity."""
    reading = struct("ts_text", nan_to_null("value_cm").alias("value"))
    boundary_rows = {
        "first": min_by(reading, "row_id"),
        "last": max_by(reading, "row_id"),
    }
    return snapshots.groupBy("polled_at", "station_code", "grootheid").agg(
        count("*").alias("total_rows"),
        count_if(col("proces_type") == MEASURED).alias("meting_rows"),
        count_if(col("proces_type") == FORECAST).alias("verwachting_rows"),
        *[
            row[field].alias(f"{prefix}_{field}")
            for prefix, row in boundary_rows.items()
            for field in ("ts_text", "value")
        ],
    )


def sample_snapshot_head(snapshots: DataFrame, size: int = 100) -> DataFrame:
    """Return the first ``size`` rows of each snapshot in arrival order."""
    return (
        top_per_group(snapshots, "sample_no", ["row_id"], ["polled_at"], size)
        .withColumn("value_cm", nan_to_null("value_cm"))
        .select("polled_at", "sample_no", *snapshots.drop("polled_at").columns)
    )


def compute_datum_offsets(snapshots: DataFrame) -> DataFrame:
    """Compute the offset between the border and national datums at stations that publish both."""

    def first_value(datum: str) -> Column:
        arrival_order = when(col("hoedanigheid") == datum, col("row_id"))
        return min_by(no_data_to_null("value_cm"), arrival_order)

    levels = select_series(snapshots).filter(
        col("hoedanigheid").isin(LEVEL_DATUM, BORDER_DATUM)
    )
    offsets = (
        _filter_complete_keys(levels)
        .groupBy("station_code", "measured_at")
        .agg((first_value(BORDER_DATUM) - first_value(LEVEL_DATUM)).alias("offset"))
    )
    return order_statistics(offsets, ["station_code"], "offset").select(
        "station_code",
        col("count").alias("pairs"),
        *[col(name).alias(f"{name}_offset_cm") for name in ("median", "min", "max")],
    )


def find_reading_revisions(snapshots: DataFrame) -> DataFrame:
    """Return readings redelivered with a different value, which a first-write-wins load ignores."""
    versions = (
        _filter_complete_keys(snapshots)
        .groupBy(*READING_KEY, no_data_to_null("value_cm").alias("value"))
        .agg(
            count("*").alias("copies"),
            F.min("row_id").alias("first_row"),
            F.max("row_id").alias("last_row"),
            max_by("polled_at", "row_id").alias("polled_at"),
        )
    )
    return (
        versions.groupBy(*READING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("distinct_values"),
            min_by("value", "first_row").alias("first_value"),
            max_by("value", "last_row").alias("last_value"),
            max_by("polled_at", "last_row").alias("last_polled_at"),
        )
        .filter(col("distinct_values") > 1)
    )


def compute_arrival_delays(snapshots: DataFrame) -> DataFrame:
    """Count readings and stations by the reading's age, in whole days, when first polled.

    This shows how much late data a streaming job's lateness limit would exclude. A negative age
    indicates a clock error.
    """
    age_seconds = unix_seconds("first_polled_at") - unix_seconds("measured_at")
    return (
        _filter_complete_keys(snapshots)
        .groupBy(*READING_KEY)
        .agg(F.min("polled_at").alias("first_polled_at"))
        .groupBy(floor(age_seconds / SECONDS_PER_DAY).alias("age_days"))
        .agg(
            count("*").alias("readings"),
            count_distinct("station_code").alias("stations"),
        )
    )


def estimate_distinct_readings(snapshots: DataFrame) -> DataFrame:
    """Estimate the number of distinct readings, per snapshot and cumulatively."""
    # Hash the lengths too, so that boundaries between adjacent string columns are unambiguous.
    lengths = [length(name) for name in READING_KEY if name != "measured_at"]
    key_hash = xxhash64(*READING_KEY, *lengths)
    sketches = (
        _filter_complete_keys(snapshots)
        .groupBy("polled_at")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(key_hash, SKETCH_PRECISION).alias("sketch"),
        )
    )
    # The unpartitioned window holds one fixed-size sketch per poll, regardless of station count.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("polled_at"))
    return sketches.select(
        "polled_at",
        "row_count",
        hll_sketch_estimate("sketch").alias("distinct_readings"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def _filter_complete_keys(snapshots: DataFrame) -> DataFrame:
    """Add ``measured_at`` and drop rows with a null in any ``READING_KEY`` column."""
    return with_measured_at(snapshots).dropna(subset=READING_KEY)
