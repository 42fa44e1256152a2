"""Mergeable fact aggregates, on which most reports are built.

Reports aggregate the facts to one row per station and day or month before joining the stations.
Partial aggregation runs in the scan tasks, so even a station with a third of all readings causes
no shuffle skew, and no join relies on a broadcast.

Reports that take ``daily_summary`` do not read the facts. Pass ``summarise_daily_levels(facts)``,
or avoid the scan by passing the same summary as stored by ``riverstage.jobs.daily_summary``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from riverstage.domain import LEVEL, MEASURED
from riverstage.functions.columns import ColumnOrName
from riverstage.functions.numbers import exact_ratio
from riverstage.functions.times import utc_date


def select_series(
    facts: DataFrame, quantity: str = LEVEL, process: str = MEASURED
) -> DataFrame:
    """Filter to one quantity and process type, by default the measured levels."""
    return facts.filter(
        (col("grootheid") == quantity) & (col("proces_type") == process)
    )


def drop_null_values(facts: DataFrame) -> DataFrame:
    """Drop rows whose ``value_cm`` is null."""
    return facts.filter(col("value_cm").isNotNull())


def filter_good_quality(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null value and the normal quality code."""
    return drop_null_values(facts).filter(col("quality_code") == 0)


def summarise(facts: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Aggregate the facts to one summary row per group, using ``summary_aggregates``."""
    return facts.groupBy(*group_cols).agg(*summary_aggregates())


def summary_aggregates() -> list[Column]:
    """Return aggregates for row count (``readings``), non-null count (``valued``), sum, min, max."""
    return [
        count("*").alias("readings"),
        count("value_cm").alias("valued"),
        F.sum("value_cm").alias("sum_cm"),
        F.min("value_cm").alias("min_cm"),
        F.max("value_cm").alias("max_cm"),
    ]


def date_range_aggregates() -> list[Column]:
    """Return aggregates for the UTC dates of a group's earliest and latest fact."""
    return [
        utc_date(F.min("measured_at")).alias("first_day"),
        utc_date(F.max("measured_at")).alias("last_day"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll summary rows up to a coarser grain."""
    return [
        F.sum("readings").alias("readings"),
        F.sum("valued").alias("valued"),
        F.sum("sum_cm").cast("decimal(28,3)").alias("sum_cm"),
        F.min("min_cm").alias("min_cm"),
        F.max("max_cm").alias("max_cm"),
    ]


def summarise_daily_levels(facts: DataFrame) -> DataFrame:
    """Summarise measured levels per ``station_id`` and UTC date (``full_date``)."""
    return summarise(
        select_series(facts), "station_id", utc_date("measured_at").alias("full_date")
    )


def filter_observed(summary: DataFrame) -> DataFrame:
    """Keep summary rows with at least one non-null value."""
    return summary.filter(col("max_cm").isNotNull())


def decimal_mean() -> Column:
    """Return the mean of a summary row as a decimal."""
    return exact_ratio("sum_cm", "valued")


def comparable_mean() -> Column:
    """Return the mean of a summary row as a double that is safe to compare for equality.

    Both operands are scaled to integers, so the division yields the double nearest the true mean.
    Without scaling, 0.3 / 3 and 0.1 / 1 would differ.
    """
    return (col("sum_cm") * 1000).cast("double") / (col("valued") * 1000)


def round_for_report(value: ColumnOrName, decimals: int = 1) -> Column:
    """Round a decimal for reporting, with ties away from zero, before casting it to double."""
    return F.round(value, decimals).cast("double")


def avg_and_max_columns(unit: str = "cm") -> list[Column]:
    """Return the rounded ``avg_<unit>`` and ``max_<unit>`` columns for a summary row."""
    return [
        round_for_report(decimal_mean()).alias(f"avg_{unit}"),
        round_for_report("max_cm").alias(f"max_{unit}"),
    ]
