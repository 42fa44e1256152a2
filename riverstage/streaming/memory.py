"""Deduplication state for streaming jobs, stored in a table instead of Spark's state store.

A watermark would need an upper bound on poll lateness and would drop readings that exceed it.
Here no streaming state is held between batches. Each batch is deduplicated against only the daily
partitions it touches, so cost scales with the batch and other days are neither read nor rewritten.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by

from riverstage.functions.times import utc_date
from riverstage.operators.merge import exclude_existing_keys
from riverstage.scratch import materialize
from riverstage.sources.commits import APPEND_MARKER
from riverstage.sources.partitions import CommittedTable, partition_by_day

DEDUP_KEY = ("station_code", "measured_at", "grootheid", "proces_type")
DEDUP_STATE_SCHEMA = """
    station_code STRING, measured_at TIMESTAMP, grootheid STRING, proces_type STRING,
    polled_at TIMESTAMP, value_cm DOUBLE, batch_id BIGINT
"""


class DedupStateStore:
    """Stores the first occurrence of each reading with its batch id, partitioned by UTC day."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = CommittedTable(
            spark,
            location,
            DEDUP_STATE_SCHEMA,
            partition_by_day(utc_date("measured_at")),
            DEDUP_KEY,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def on_days_of(self, readings_df: DataFrame) -> DataFrame:
        """Return the stored readings for the UTC days present in ``readings_df``."""
        return self.table.read(self.table.partitions_of(readings_df))

    def in_months(self, months: Collection[int]) -> DataFrame:
        """Return the stored readings for the given UTC months (YYYYMM)."""
        return self.table.read(
            [100 * month + day for month in months for day in range(1, 32)]
        )

    def remember(self, readings_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the batch's new readings, keeping the lowest ``row_id`` per key.

        Idempotent: a replayed batch writes nothing and returns the same readings.
        """
        if self.table.has_applied(batch_id):
            append_commits = (
                commit
                for commit in self.table.newest_first()
                if commit.marker == APPEND_MARKER
            )
            return self.table.read_commits([next(append_commits)])
        first_values = [
            min_by(name, "row_id").alias(name) for name in ("polled_at", "value_cm")
        ]
        deduped_df = readings_df.groupBy(*DEDUP_KEY).agg(*first_values)
        if self.table.last_number():
            deduped_df = materialize(deduped_df)
            deduped_df = exclude_existing_keys(
                deduped_df, self.on_days_of(deduped_df), DEDUP_KEY
            )
        return self.table.append(
            deduped_df.withColumn("batch_id", lit(batch_id)), batch_id
        )
