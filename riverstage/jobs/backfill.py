"""Convert landed responses to CSV: yearly backfills to archives and polls to snapshots.

All output is written under one folder. A manifest records the current commit of each file, and
``riverstage.jobs.publish_archive`` exports them as plain files::

    archive/commit=*/file_name=CODE_3y.csv/           levels of one station
    archive/commit=*/file_name=CODE_debiet_3y.csv/    discharge of one station
    snapshots/commit=*/file_name=2026-04-15/          one poll of all stations
    {archive,snapshots}/manifest/commit=*/            the current files
    reports/NAME/commit=*/                            coverage and failed requests
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when, zeroifnull

from riverstage.domain import BACKFILL, BACKFILL_PERIOD, DISCHARGE, LEVEL, POLL, Period
from riverstage.functions.times import day_start, timestamp_literal, utc_date
from riverstage.ingest.archive import archive_file_name
from riverstage.ingest.observations import (
    with_reading_counts,
    decode_responses,
    get_failed_responses,
    flatten_observations,
    get_latest_attempts,
    select_responses,
)
from riverstage.ingest.stations import label_stations, get_registry_codes
from riverstage.jobs.findings import log_findings
from riverstage.reports.responses import (
    compute_station_coverage,
    count_rows_per_station,
)
from riverstage.scratch import materialize, materialize_as_parquet
from riverstage.sources.csv_files import read_report, write_readings, write_report
from riverstage.sources.schemas import FAILED_RESPONSES_SCHEMA

logger = logging.getLogger(__name__)

# Manifest ``kind`` values for each quantity's archives and for poll snapshots.
FILE_KINDS = {LEVEL: "level", DISCHARGE: "discharge", POLL: "snapshot"}


def archive_folder(output: str) -> str:
    """Return the archive path under an output folder, for use as the loader's input."""
    return f"{output}/archive"


def read_failures(spark: SparkSession, output: str, quantity: str = LEVEL) -> DataFrame:
    """Read the failed requests, with their ``reason``, from a quantity's latest backfill."""
    return read_report(
        spark, f"{output}/reports/failed_backfill_{quantity}", FAILED_RESPONSES_SCHEMA
    )


def select_backfill_responses(
    responses: DataFrame,
    quantity: str,
    stations: DataFrame | None,
    period: Period | None,
) -> DataFrame:
    """Return the latest attempt of each yearly request for ``stations`` overlapping ``period``."""
    backfill_responses = select_responses(responses, BACKFILL, quantity)
    if period:
        backfill_responses = backfill_responses.filter(
            (utc_date("period_end") >= lit(period.first_day))
            & (utc_date("period_start") <= lit(period.last_day))
        )
    return get_latest_attempts(
        backfill_responses, ["station_code", "period_start"], stations
    )


def backfill_levels(
    responses: DataFrame, registry: DataFrame, output: str, period: Period | None = None
) -> DataFrame:
    """Write the level archive of every registry station; write and return the coverage report.

    Without a ``period``, all landed years are used and coverage is based on ``BACKFILL_PERIOD``.
    """
    latest_attempts = select_backfill_responses(
        responses, LEVEL, get_registry_codes(registry), period
    )
    decoded_df = _write_archive(latest_attempts, LEVEL, output)
    coverage = materialize(
        compute_station_coverage(decoded_df, registry, period or BACKFILL_PERIOD)
    )
    order_by = ["coverage_pct", "station_code"]
    write_report(coverage.drop("rows_written"), f"{output}/reports/coverage", order_by)
    return coverage


def backfill_discharge(
    responses: DataFrame,
    registry: DataFrame,
    output: str,
    stations: DataFrame | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Write the discharge archives and return request and row counts per station.

    Few stations measure discharge, so they are selected by the ``code`` column of ``stations``,
    defaulting to all requested stations. The registry only supplies their labels.
    """
    latest_attempts = select_backfill_responses(responses, DISCHARGE, stations, period)
    aggregates = {
        "periods": count("*"),
        "periods_failed": count("failure"),
        "rows_written": F.sum("readings"),
    }
    station_totals = (
        _write_archive(latest_attempts, DISCHARGE, output)
        .groupBy(col("station_code").alias("code"))
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    file_name = when(col("rows_written") > 0, archive_file_name("code", DISCHARGE))
    return label_stations(station_totals, registry).select(
        col("code").alias("station_code"),
        "name",
        "river",
        *aggregates,
        file_name.alias("archive_name"),
    )


def weekly_snapshot(
    responses: DataFrame,
    registry: DataFrame,
    output: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write each UTC date's latest level poll as its snapshot; return row counts per station.

    With ``as_of``, only that timestamp's date is written, using polls up to that time. Otherwise,
    every date that has a poll is written.
    """
    polls = select_responses(responses, POLL, LEVEL)
    polls = polls.withColumn("snapshot_date", utc_date("period_end"))
    if as_of:
        cutoff = timestamp_literal(as_of)
        polls = polls.filter(
            col("period_end").between(day_start(utc_date(cutoff)), cutoff)
        )
    latest_runs = polls.groupBy("snapshot_date").agg(
        F.max("period_end").alias("period_end")
    )
    # There is one run per date, so this broadcast and the collected totals stay small.
    latest_polls = polls.join(
        broadcast(latest_runs.select("period_end")), "period_end", "left_semi"
    )
    latest_attempts = get_latest_attempts(
        latest_polls, ["period_end", "station_code"], get_registry_codes(registry)
    )
    decoded_df = _materialize_decoded(latest_attempts, f"{output}/reports/failed_polls")

    report = materialize(count_rows_per_station(decoded_df, registry, latest_runs))
    totals = report.groupBy("snapshot_date").agg(
        count("*"), count_if("successful"), F.sum("row_count")
    )
    for day, attempted, successful, row_count in sorted(totals.collect()):
        message = (
            "snapshot %s: %d stations attempted, %d successful, %d failed, %d rows"
        )
        logger.info(
            message, day, attempted, successful, attempted - successful, row_count
        )

    # A run with no readings still overwrites the previous snapshot for its date.
    snapshot_df = decoded_df.unionByName(
        latest_runs, allowMissingColumns=True
    ).withColumn("file_name", col("snapshot_date").cast("string"))
    file_totals = _aggregate_file_totals(snapshot_df, ["file_name"], FILE_KINDS[POLL])
    write_readings(
        _sort_readings_by_file(snapshot_df, "station_code"),
        f"{output}/snapshots",
        file_totals,
    )
    return report


def _write_archive(responses: DataFrame, quantity: str, output: str) -> DataFrame:
    """Write the readings to the archive and return the decoded responses with reading counts."""
    decoded_df = _materialize_decoded(
        responses, f"{output}/reports/failed_backfill_{quantity}"
    )
    archive_df = decoded_df.filter(col("readings") > 0).withColumn(
        "file_name", archive_file_name("station_code", quantity)
    )
    file_totals = _aggregate_file_totals(
        archive_df, ["file_name", "station_code"], FILE_KINDS[quantity]
    )
    write_readings(
        _sort_readings_by_file(archive_df, "period_start"),
        archive_folder(output),
        file_totals,
    )
    return decoded_df


def _materialize_decoded(responses: DataFrame, failure_report_path: str) -> DataFrame:
    """Decode responses once, materialize them as Parquet and report the failures.

    Parquet column pruning lets the counts be read without scanning the points.
    """
    decoded_df = materialize_as_parquet(
        with_reading_counts(decode_responses(responses))
    )
    failures = get_failed_responses(decoded_df)
    report_folder = write_report(
        failures, failure_report_path, ["station_code", "period_start"]
    )
    log_findings(failures, "requests failed", listed_in=report_folder)
    return decoded_df


def _aggregate_file_totals(
    decoded_df: DataFrame, group_cols: Sequence[str], kind: str
) -> DataFrame:
    return decoded_df.groupBy(*group_cols).agg(
        lit(kind).alias("kind"),
        zeroifnull(F.sum("readings")).alias("row_count"),
        F.max(when(col("readings") > 0, col("request_id"))).alias("last_request_id"),
    )


def _sort_readings_by_file(decoded_df: DataFrame, sort_col: str) -> DataFrame:
    """Return readings sorted by file, ``sort_col`` and position, shuffling before flattening."""
    spark = decoded_df.sparkSession
    # File creation is costly too, so fix the partition count to prevent coalescing on small data.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = decoded_df.filter(col("readings") > 0).repartitionByRange(
        num_partitions, "file_name", sort_col
    )
    extra_cols = [name for name in ("file_name", sort_col) if name != "station_code"]
    readings = flatten_observations(partitioned_df, carry=extra_cols)
    return readings.sortWithinPartitions("file_name", sort_col, "series_no", "point_no")
