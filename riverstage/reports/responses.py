"""Coverage, success rate and anomaly reports for the landed responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    length,
    lit,
    median,
    posexplode_outer,
    size,
    when,
    year,
)

from riverstage.domain import (
    BACKFILL_PERIOD,
    FORECAST,
    LEVEL,
    LEVEL_DATUM,
    POLL,
    PROBE,
    PROBED_QUANTITIES,
    Period,
)
from riverstage.functions.columns import explode_literals
from riverstage.functions.numbers import exact_ratio, null_to_zero
from riverstage.functions.times import utc_date
from riverstage.ingest.observations import (
    count_points,
    with_reading_counts,
    decode_responses,
    get_latest_attempts,
    select_responses,
)
from riverstage.ingest.stations import get_registry_codes, get_registry_stations
from riverstage.operators.joins import join_lookup
from riverstage.reports.rollups import round_for_report
from riverstage.scratch import materialize


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Return one row per series of each response, unfiltered, with the response's totals.

    A response that failed or has no series produces one row with ``series_no`` -1.
    """
    process_type = coalesce("one.proces_type", lit("(field not present)"))
    totals = {
        "series_total": size("series").cast("bigint"),
        "points_total": count_points(),
    }
    return (
        decode_responses(responses, read_points=False)
        .withColumns(totals)
        .select("*", posexplode_outer("series").alias("position", "one"))
        .select(
            "request_id",
            coalesce("position", lit(-1)).alias("series_no"),
            "station_code",
            col("failure").isNotNull().alias("failed"),
            when(col("position").isNotNull(), process_type).alias("proces_type"),
            "one.grootheid",
            "one.hoedanigheid",
            null_to_zero(array_size("one.points")).cast("bigint").alias("points"),
            *totals,
        )
    )


def classify_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Return each yearly request's outcome (``ok`` or failure type), HTTP status and body size."""
    with_body_size = responses.withColumn("body_chars", length("body").cast("bigint"))
    return decode_responses(with_body_size, read_points=False).select(
        "station_code",
        year(utc_date("period_start")).alias("year"),
        coalesce("failure", lit("ok")).alias("outcome"),
        "http_status",
        "body_chars",
    )


def compute_station_coverage(
    reading_counts: DataFrame, registry: DataFrame, period: Period = BACKFILL_PERIOD
) -> DataFrame:
    """Compute each registry station's measured readings as a percentage of the period's slots.

    ``reading_counts`` is the output of ``with_reading_counts``. Duplicates are counted, so
    coverage can exceed 100%.
    """
    per_station = reading_counts.groupBy(col("station_code").alias("code")).agg(
        F.sum("readings").alias("readings"), F.sum("measured").alias("measured")
    )
    return (
        get_registry_stations(registry)
        .join(per_station, "code", "left")
        .select(
            col("code").alias("station_code"),
            col("name").alias("station_name"),
            "river",
            null_to_zero("readings").alias("rows_written"),
            null_to_zero("measured").alias("actual_meting"),
            lit(period.slots).cast("bigint").alias("expected"),
        )
        .withColumn(
            "coverage_pct",
            round_for_report(exact_ratio(100 * col("actual_meting"), "expected")),
        )
    )


def count_rows_per_station(
    reading_counts: DataFrame, registry: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count readings per registry station and ``snapshot_date`` in ``runs``, including zeros.

    ``reading_counts`` is the output of ``with_reading_counts`` and must have at most one response
    per date and station.
    """
    return (
        get_registry_stations(registry)
        .withColumn("dates", runs.agg(collect_set("snapshot_date")).scalar())
        .withColumn("snapshot_date", explode("dates"))
        .join(
            reading_counts.withColumnRenamed("station_code", "code"),
            ["snapshot_date", "code"],
            "left",
        )
        .select(
            "snapshot_date", "code", "name", null_to_zero("readings").alias("row_count")
        )
        .withColumn("successful", col("row_count") > 0)
    )


def summarise_ingest_runs(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Count attempted, successful and failed stations, and rows fetched, per level poll run.

    A station succeeds only if it returns a reading; an empty or missing response is a failure.
    """
    polls = select_responses(responses, POLL, LEVEL)
    station_codes = get_registry_codes(registry)
    latest_attempts = get_latest_attempts(
        polls, ["period_end", "station_code"], station_codes
    )
    run_totals = (
        with_reading_counts(decode_responses(latest_attempts, read_points=False))
        .groupBy("period_end")
        .agg(
            count_if(col("readings") > 0).alias("successful"),
            F.sum("readings").alias("total_rows"),
        )
    )
    return (
        polls.select("period_end")
        .distinct()
        .join(run_totals, "period_end", "left")
        .fillna(0)
        .withColumn("attempted", station_codes.agg(count("*")).scalar())
        .withColumn("failed", col("attempted") - col("successful"))
        .select("period_end", "attempted", "successful", "failed", "total_rows")
    )


def detect_poll_count_anomalies(
    responses: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Return level polls whose point count is an outlier within their run.

    ``tolerance`` is the allowed deviation, as a fraction of the run's median. The forecast and
    other-datum counts show whether an extra or missing series is the cause.
    """

    def is_forecast(series: Column) -> Column:
        return series["proces_type"] == FORECAST

    def is_other_datum(series: Column) -> Column:
        return series["hoedanigheid"] != LEVEL_DATUM

    poll_key = ["period_end", "station_code"]
    diagnostics = {
        "series_count": size("series").cast("bigint"),
        "forecast_points": count_points(is_forecast),
        "other_datum_points": count_points(is_other_datum),
    }
    latest_attempts = get_latest_attempts(
        select_responses(responses, POLL, LEVEL), poll_key
    )
    point_counts = materialize(
        decode_responses(latest_attempts, read_points=False)
        .filter(col("failure").isNull())
        .withColumns(diagnostics)
        .select(*poll_key, count_points().alias("points"), *diagnostics)
    )
    # The median's aggregation buffer holds one counter per distinct point count. It stays bounded
    # because the service caps the response size.
    run_medians = point_counts.groupBy("period_end").agg(
        median("points").alias("usual_points")
    )
    return (
        join_lookup(
            point_counts, run_medians, ["period_end"], spread_by=["station_code"]
        )
        .filter(
            F.abs(col("points") - col("usual_points")) > tolerance * col("usual_points")
        )
        .select(*poll_key, "points", "usual_points", *diagnostics)
    )


def check_quantity_availability(
    responses: DataFrame,
    registry: DataFrame,
    quantities: Sequence[str] = PROBED_QUANTITIES,
) -> DataFrame:
    """Report whether the latest probe returned any points, per registry station and quantity."""
    probes = select_responses(responses, PROBE, *quantities)
    latest_attempts = get_latest_attempts(probes, ["station_code", "grootheid"])
    availability = decode_responses(latest_attempts, read_points=False).select(
        col("station_code").alias("code"),
        "grootheid",
        (count_points() > 0).alias("has_data"),
    )
    return (
        get_registry_codes(registry)
        .withColumn("grootheid", explode_literals(quantities))
        .join(availability, ["code", "grootheid"], "left")
        .fillna({"has_data": False})
    )
