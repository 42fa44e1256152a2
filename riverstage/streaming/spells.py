"""Sessionize each station's readings into periods of uninterrupted reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from riverstage.domain import SECONDS_PER_HOUR
from riverstage.functions.times import (
    MICROS_PER_SECOND,
    date_key,
    add_seconds,
    time_bucket,
    utc_date,
)
from riverstage.operators.sequences import with_run_number
from riverstage.reports.rollups import drop_null_values
from riverstage.sources.partitions import CommittedTable, partition_by_day
from riverstage.streaming.feed import filter_measured_levels
from riverstage.streaming.memory import DedupStateStore
from riverstage.streaming.running import RunningStream, start

SESSION_SCHEMA = (
    "station_code STRING, first_at TIMESTAMP, last_at TIMESTAMP, readings BIGINT"
)
SESSION_KEY = ("station_code", "last_at")


def stream_reporting_spells(
    feed_df: DataFrame,
    folder: str,
    interval: str | None = None,
    max_gap_seconds: int = SECONDS_PER_HOUR,
) -> RunningStream:
    """Maintain one row per reporting session in ``spells``, including open sessions.

    A late reading may extend a session or merge two, in which case their rows are replaced.
    Sessions are partitioned by end date, and only affected partitions are rewritten. Spark's
    ``session_window`` would withhold open sessions and sort each station in a single task.
    """
    spark = feed_df.sparkSession
    partitioning = partition_by_day(utc_date("last_at"))
    dedup_store = DedupStateStore(spark, f"{folder}/seen")
    session_table = CommittedTable(
        spark, f"{folder}/spells", SESSION_SCHEMA, partitioning, order=["first_at"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = dedup_store.remember(batch_df, batch_id)
        existing_df = _filter_mergeable_sessions(session_table, new_df, max_gap_seconds)
        session_table.upsert(
            _compute_session_changes(existing_df, new_df, max_gap_seconds),
            SESSION_KEY,
            batch_id,
        )

    query = start(
        drop_null_values(filter_measured_levels(feed_df)),
        process_batch,
        f"{folder}/checkpoint",
        interval,
    )
    return RunningStream(query, session_table.read)


def _filter_mergeable_sessions(
    session_table: CommittedTable, new_df: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return sessions within the max gap of the batch's time range, pruning earlier partitions."""
    range_start = add_seconds(F.min("measured_at"), -max_gap_seconds)
    range_end = add_seconds(F.max("measured_at"), max_gap_seconds)
    bounds = (
        date_key(utc_date(range_start)),
        unix_micros(range_start),
        unix_micros(range_end),
    )
    first_day, *range_micros = new_df.agg(*bounds).first()
    if first_day is None:
        return session_table.read(partitions=[])
    range_start, range_end = (timestamp_micros(lit(micros)) for micros in range_micros)
    candidates_df = session_table.read(
        [day for day in session_table.contents().pieces if day >= first_day]
    )
    return candidates_df.filter(
        (col("last_at") >= range_start) & (col("first_at") <= range_end)
    )


def _compute_session_changes(
    existing_df: DataFrame, new_df: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return sessions containing a new reading, plus retractions for the sessions they replace."""
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    # Pre-aggregate by time bucket: a bucket no wider than the max gap cannot span two sessions.
    new_intervals_df = (
        new_df.groupBy("station_code", time_bucket("measured_at", max_gap_seconds))
        .agg(
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
            count("*").alias("readings"),
        )
        .select(*existing_df.columns, lit(True).alias("is_new"))
    )
    intervals_df = new_intervals_df.unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    start_micros = unix_micros("first_at")
    end_micros = unix_micros("last_at")
    return (
        with_run_number(
            intervals_df, ["station_code"], start_micros, end_micros, max_gap_micros
        )
        .groupBy("station_code", "run_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("ends_at"),
            F.sum("readings").alias("readings"),
            bool_or("is_new").alias("changed"),
            collect_list(when(~col("is_new"), col("last_at"))).alias("stored_ends"),
        )
        .filter("changed")
        .withColumn("last_at", explode(array_union("stored_ends", array("ends_at"))))
        .withColumn("retracted", col("last_at") != col("ends_at"))
    )
