"""Incrementally maintain a daily level summary without rescanning the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riverstage.functions.numbers import null_to_zero
from riverstage.jobs.load import load_snapshots
from riverstage.reports.rollups import summarise_daily_levels, rollup_aggregates
from riverstage.scratch import materialize
from riverstage.sources.commits import APPEND_MARKER, REPLACE_MARKER
from riverstage.sources.partitions import CommittedTable, partition_by_day
from riverstage.sources.warehouse import Warehouse

SUMMARY_KEY = ("full_date", "station_id")

# ``new_readings`` counts the readings merged in after the summary was first written.
SUMMARY_SCHEMA = """
    station_id BIGINT, full_date DATE, readings BIGINT, new_readings BIGINT, valued BIGINT,
    sum_cm DECIMAL(28,3), min_cm DECIMAL(18,3), max_cm DECIMAL(18,3)
"""


def refresh_daily_summary(warehouse: Warehouse) -> DataFrame:
    """Refresh the summary from the stored facts and return it.

    The first call aggregates all facts. Later calls read only newly loaded facts, upsert the
    affected station-days and rewrite only those daily partitions. Months with deleted facts are
    recomputed. The summary's version is the number of the last fact commit it includes, so
    interruptions, reruns and compactions cannot double-count a reading.
    """
    location = f"{warehouse.location}/daily_levels"
    fact_table = warehouse.fact_table
    summary = CommittedTable(
        warehouse.spark,
        location,
        SUMMARY_SCHEMA,
        partition_by_day("full_date"),
        SUMMARY_KEY,
    )
    summary_version = summary.contents().version
    fact_version = fact_table.last_number()
    if summary_version is None:
        daily_levels = summarise_daily_levels(warehouse.facts()).withColumn(
            "new_readings", lit(0)
        )
        summary.replace(daily_levels, version=fact_version)
    elif summary_version < fact_version:
        pending_commits = [
            commit
            for commit in fact_table.history(after=summary_version)
            if commit.marker != REPLACE_MARKER
        ]
        if len(pending_commits) == fact_version - summary_version:
            new_facts = fact_table.read_commits(
                [commit for commit in pending_commits if commit.marker == APPEND_MARKER]
            )
            summary.upsert(
                _merge_affected_days(summary, summarise_daily_levels(new_facts)),
                SUMMARY_KEY,
                fact_version,
            )
        else:
            changed_months = fact_table.changed_since(summary_version)
            daily_levels = summarise_daily_levels(
                warehouse.facts_of_months(changed_months)
            )
            stale_partitions = _list_day_partitions(summary, changed_months)
            summary.replace(
                _with_new_reading_counts(daily_levels, summary.read(stale_partitions)),
                stale_partitions,
                fact_version,
            )
    return summary.read()


def merge_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load one or more snapshots, merge their new readings into the summary, and return it."""
    refresh_daily_summary(warehouse)
    load_snapshots(snapshots, warehouse)
    return refresh_daily_summary(warehouse)


def _list_day_partitions(
    summary: CommittedTable, months: set[int] | None
) -> list[int] | None:
    """List the summary's daily partitions in the given months. None means all partitions."""
    if months is None:
        return None
    return [day for day in summary.contents().pieces if day // 100 in months]


def _merge_affected_days(summary: CommittedTable, increment_df: DataFrame) -> DataFrame:
    increment_df = materialize(increment_df.withColumn("new_readings", col("readings")))
    return (
        summary.read(summary.partitions_of(increment_df))
        .join(increment_df, list(SUMMARY_KEY), "left_semi")
        .unionByName(increment_df)
        .groupBy(*SUMMARY_KEY)
        .agg(*rollup_aggregates(), F.sum("new_readings").alias("new_readings"))
    )


def _with_new_reading_counts(
    daily_levels: DataFrame, stored_summary: DataFrame
) -> DataFrame:
    initial_counts = stored_summary.select(
        *SUMMARY_KEY, (col("readings") - col("new_readings")).alias("at_first")
    )
    new_readings = col("readings") - null_to_zero("at_first")
    return daily_levels.join(initial_counts, list(SUMMARY_KEY), "left").withColumn(
        "new_readings", new_readings
    )
