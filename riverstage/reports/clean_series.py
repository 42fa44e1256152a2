"""Resample water levels to a ten-minute grid, excluding suspect readings and spikes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from riverstage.domain import SECONDS_PER_DAY, SECONDS_PER_HOUR, SLOT_SECONDS
from riverstage.functions.times import MICROS_PER_SECOND
from riverstage.reports.rollups import select_series, drop_null_values

SPIKE_JUMP_CM = 50
SPIKE_NEIGHBOUR_SECONDS = SECONDS_PER_HOUR


def clean_levels(
    facts: DataFrame, max_gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Resample valid readings to one ``level_cm`` per ``grid_at``, interpolating short gaps.

    A reading is valid if it has the normal quality code and is not a spike relative to both
    neighbours. Readings with the same timestamp are deduplicated, keeping the first one stored.
    To mitigate skew, each series is partitioned into blocks of at least a day with minimal
    overlap, which spreads a hot station across many tasks in a single shuffle.
    """
    slot_us, neighbour_us, max_gap_us = (
        seconds * MICROS_PER_SECOND
        for seconds in (SLOT_SECONDS, SPIKE_NEIGHBOUR_SECONDS, max_gap_seconds)
    )
    block_us = max(SECONDS_PER_DAY * MICROS_PER_SECOND, 8 * max_gap_us)
    ts, level = col("at"), col("value_cm")
    # Blocks overlap because each needs the reading before its first row and the reading after the
    # end of its last gap.
    block_ids = sequence(
        _epoch_step_index(ts - max_gap_us - neighbour_us, block_us),
        _epoch_step_index(ts + neighbour_us, block_us),
    )
    window = Window.partitionBy("station_id", "block").orderBy("at", "id")

    level_diffs = [level - lag(level, offset).over(window) for offset in (1, -1)]
    time_diffs = [F.abs(ts - lag(ts, offset).over(window)) for offset in (1, -1)]
    is_outlier = (least(*level_diffs) > SPIKE_JUMP_CM) | (
        greatest(*level_diffs) < -SPIKE_JUMP_CM
    )
    is_spike = (
        is_outlier & (time_diffs[0] <= neighbour_us) & (time_diffs[1] <= neighbour_us)
    ).eqNullSafe(True)

    fill_end_ts = when(col("next_at") - ts <= max_gap_us, col("next_at") - 1).otherwise(
        ts
    )
    first_slot = _epoch_step_index(ts + slot_us - 1, slot_us)
    last_slot = _epoch_step_index(fill_end_ts, slot_us)
    grid_ts = col("slot") * slot_us
    return (
        drop_null_values(select_series(facts))
        .withColumn("at", unix_micros("measured_at"))
        .withColumn("block", explode(block_ids))
        .withColumn("is_repeat", ts.eqNullSafe(lag(ts).over(window)))
        .filter(~col("is_repeat"))
        .withColumn("is_spike", is_spike)
        .filter((col("quality_code") == 0) & ~col("is_spike"))
        .withColumns(
            {"next_at": lead(ts).over(window), "next_cm": lead(level).over(window)}
        )
        .filter(
            (col("block") == _epoch_step_index(ts, block_us))
            & (first_slot <= last_slot)
        )
        .withColumn("slot", explode(sequence(first_slot, last_slot)))
        .select(
            "station_id",
            timestamp_micros(grid_ts).alias("grid_at"),
            when(grid_ts == ts, level)
            .otherwise(_interpolate_level(grid_ts))
            .alias("level_cm"),
            (grid_ts != ts).alias("interpolated"),
        )
    )


def _epoch_step_index(epoch_us: Column, step_us: int) -> Column:
    """Floor-divide epoch microseconds by ``step_us`` using integer arithmetic only."""
    return call_function("div", epoch_us - pmod(epoch_us, step_us), lit(step_us))


def _interpolate_level(target_ts: Column) -> Column:
    """Linearly interpolate the level at ``target_ts`` between a reading and the next.

    The result is exact to three decimals, rounded half away from zero.
    """
    start_level, end_level = (
        (col(name) * 1000).cast("decimal(18,0)") for name in ("value_cm", "next_cm")
    )
    elapsed, remaining = (
        duration.cast("decimal(16,0)")
        for duration in (target_ts - col("at"), col("next_at") - target_ts)
    )
    weighted_sum = start_level * remaining + end_level * elapsed
    duration = elapsed + remaining
    thousandths = call_function("div", 2 * F.abs(weighted_sum) + duration, 2 * duration)
    signed_thousandths = when(weighted_sum < 0, -thousandths).otherwise(thousandths)
    return (signed_thousandths.cast("decimal(18,0)") / 1000).cast("decimal(18,3)")
