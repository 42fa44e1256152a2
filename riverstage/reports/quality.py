"""Completeness and data quality reports for the stored time series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    day,
    explode,
    greatest,
    lag,
    last_day,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from riverstage.domain import (
    BACKFILL_PERIOD,
    LEVEL,
    MEASURED,
    SECONDS_PER_DAY,
    SLOT_SECONDS,
    SLOTS_PER_DAY,
    Period,
)
from riverstage.functions.columns import ColumnOrName
from riverstage.functions.numbers import count_distinct_small, null_to_zero
from riverstage.functions.times import (
    MICROS_PER_SECOND,
    in_period,
    month_label,
    period_days,
    time_bucket,
    utc_month,
)
from riverstage.operators.sequences import consecutive_pairs
from riverstage.reports.catalogue import catalogue_by_quantity
from riverstage.reports.rollups import (
    summarise_daily_levels,
    select_series,
    drop_null_values,
)
from riverstage.scratch import materialize

# Eight hours of slots fit in a single bigint bitmap, and never cross a day boundary.
SLOTS_PER_BITMAP = 48


def find_reading_gaps(
    facts: DataFrame, cadence_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Return each pair of consecutive non-null measurements further apart than the cadence."""
    series_key = ["station_id", "grootheid"]
    pairs = consecutive_pairs(
        drop_null_values(facts).filter(col("proces_type") == MEASURED),
        series_key,
        item=col("measured_at"),
        block=time_bucket("measured_at", SECONDS_PER_DAY),
    )
    gap_micros = unix_micros("current") - unix_micros("previous")
    cadence_micros = cadence_seconds * MICROS_PER_SECOND
    return pairs.filter(gap_micros > cadence_micros).select(
        *series_key,
        col("previous").alias("gap_start"),
        col("current").alias("gap_end"),
        (ceil(gap_micros / cadence_micros) - 1).alias("missing_slots"),
    )


def detect_level_spikes(
    facts: DataFrame, min_jump_cm: int = 50, within_seconds: int = 3 * SLOT_SECONDS
) -> DataFrame:
    """Return level readings that differ implausibly from both adjacent readings.

    A spike is more than ``min_jump_cm`` above both or below both of its neighbours, each of which
    is at most ``within_seconds`` away. ``deviation_cm`` is its deviation from their mean.
    """
    reading = struct("measured_at", "id", "value_cm", "quality_code")
    pairs = consecutive_pairs(
        drop_null_values(select_series(facts)),
        ["station_id"],
        item=reading,
        block=time_bucket("measured_at", SECONDS_PER_DAY),
    )
    delta_cm = col("current.value_cm") - col("previous.value_cm")
    elapsed = unix_micros("current.measured_at") - unix_micros("previous.measured_at")
    is_jump = (F.abs(delta_cm) > min_jump_cm) & (
        elapsed <= within_seconds * MICROS_PER_SECOND
    )
    jumps = materialize(pairs.filter(is_jump))
    jumps_from_previous = jumps.select(
        "station_id",
        "current.*",
        (delta_cm > 0).alias("upward"),
        col("previous.value_cm").alias("before_cm"),
    )
    jumps_to_next = jumps.select(
        "previous.id",
        (delta_cm < 0).alias("upward"),
        col("current.value_cm").alias("after_cm"),
    )
    deviation = col("value_cm") - (col("before_cm") + col("after_cm")) / 2
    return (
        jumps_from_previous.join(jumps_to_next, ["id", "upward"])
        .withColumn("deviation_cm", deviation.cast("double"))
        .drop("upward")
    )


def find_missing_days(
    facts: DataFrame, stations: DataFrame, period: Period = BACKFILL_PERIOD
) -> DataFrame:
    """Return each station's days in the period with no level value, with their null counts.

    Each station's days are collected into one row, whose size is bounded by the period. This
    avoids building or shuffling a cross join of all stations and days.
    """
    is_observed = col("valued") > 0
    per_station = (
        summarise_daily_levels(facts.filter(in_period("measured_at", period)))
        .groupBy("station_id")
        .agg(
            collect_list(when(is_observed, col("full_date"))).alias("observed"),
            map_from_entries(
                collect_list(when(~is_observed, struct("full_date", "readings")))
            ).alias("nulls_by_day"),
        )
    )
    missing_days = array_except(period_days(period), coalesce("observed", array()))
    null_readings = null_to_zero(try_element_at("nulls_by_day", "full_date"))
    return (
        stations.join(per_station, "station_id", "left")
        .withColumn("full_date", explode(missing_days))
        .select("code", "full_date", null_readings.alias("null_readings"))
    )


def compute_station_reliability(
    facts: DataFrame,
    stations: DataFrame,
    catalogue: DataFrame,
    period: Period = BACKFILL_PERIOD,
) -> DataFrame:
    """Return each station's catalogue ``active`` flag with continuity metrics for its levels."""
    day_before_period = date_sub(lit(period.first_day), 1)

    def days_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
        return datediff(later, coalesce(earlier, day_before_period)) - 1

    previous_date = lag("full_date").over(
        Window.partitionBy("station_id").orderBy("full_date")
    )
    continuity = (
        summarise_daily_levels(
            drop_null_values(facts).filter(in_period("measured_at", period))
        )
        .withColumn("outage", days_between(previous_date, "full_date"))
        .groupBy("station_id")
        .agg(
            count("*").alias("days_observed"),
            F.max("full_date").alias("last_observed"),
            F.max("outage").alias("outage"),
        )
    )
    active_flags = (
        catalogue_by_quantity(catalogue, [LEVEL])
        .groupBy("code")
        .agg(bool_or("active").alias("active"))
    )
    trailing_outage = days_between("last_observed", date_add(lit(period.last_day), 1))
    return (
        stations.join(active_flags, "code", "left")
        .join(continuity, "station_id", "left")
        .fillna({"active": False, "days_observed": 0})
        .withColumn("longest_outage_days", greatest("outage", trailing_outage))
        .select(
            "code", "active", "days_observed", "last_observed", "longest_outage_days"
        )
    )


def profile_data_quality(facts: DataFrame) -> DataFrame:
    """Count nulls, flagged quality codes and filled ten-minute slots per series and month."""
    slot_index = pmod(time_bucket("measured_at", SLOT_SECONDS), lit(SLOTS_PER_BITMAP))
    metrics = {
        "row_count": count("*"),
        "null_values": count_if(col("value_cm").isNull()),
        "flagged": count_if(col("quality_code") != 0),
        "no_quality": count_if(col("quality_code").isNull()),
        "slots_filled": count_distinct_small(
            when(col("value_cm").isNotNull(), slot_index)
        ),
    }
    group_key = ["station_id", "grootheid", "month"]
    return (
        facts.filter(col("proces_type") == MEASURED)
        .withColumn("month", utc_month("measured_at"))
        .groupBy(
            *group_key, time_bucket("measured_at", SLOT_SECONDS * SLOTS_PER_BITMAP)
        )
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .groupBy(*group_key)
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumn(
            "slots_expected", day(last_day("month")).cast("bigint") * SLOTS_PER_DAY
        )
        .withColumn("coverage_pct", 100 * col("slots_filled") / col("slots_expected"))
        .withColumn("month", month_label("month"))
    )
