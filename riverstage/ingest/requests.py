"""Plan the requests for the observation service."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    greatest,
    inline,
    least,
    lit,
    make_date,
    named_struct,
    sequence,
    struct,
    timestamp_seconds,
    to_json,
    transform,
    unix_seconds,
)

from riverstage.domain import (
    BACKFILL,
    BACKFILL_PERIOD,
    DISCHARGE,
    LEVEL,
    MAX_POINTS,
    POLL,
    PROBE,
    PROBED_QUANTITIES,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SLOT_SECONDS,
    SURFACE_WATER,
    Period,
)
from riverstage.functions.columns import explode_literals
from riverstage.functions.numbers import floor_div
from riverstage.functions.times import (
    day_start,
    timestamp_literal,
    add_seconds,
    time_bucket,
    format_utc_seconds,
)

# The columns that identify a request.
REQUEST_KEY = ("run_kind", "station_code", "grootheid", "period_start", "period_end")

# Assumes one measurement and one forecast per time slot.
DEFAULT_HOURLY_POINTS = 2 * SECONDS_PER_HOUR // SLOT_SECONDS


def plan_backfill(
    stations: DataFrame,
    quantities: Sequence[str] = (LEVEL, DISCHARGE),
    period: Period = BACKFILL_PERIOD,
) -> DataFrame:
    """Plan one request per station ``code``, quantity and calendar year of the period.

    The service limits the rows per response, and one year of a typical series is within that
    limit. For gauges that report more often, pass the plan through ``split_requests``.
    """
    return _build_requests(stations, quantities, BACKFILL, yearly_chunks(period))


def get_peak_hourly_points(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the peak count of points of any type per clock hour, by station code and quantity."""
    return (
        facts.groupBy(
            "station_id", "grootheid", time_bucket("measured_at", SECONDS_PER_HOUR)
        )
        .count()
        .groupBy("station_id", "grootheid")
        .agg(F.max("count").alias("points"))
        .join(stations, "station_id")
        .groupBy(col("code").alias("station_code"), "grootheid")
        .agg(F.max("points").alias("hourly_points"))
    )


def split_requests(
    requests: DataFrame, peak_rates: DataFrame, max_points: int = MAX_POINTS
) -> DataFrame:
    """Split requests into whole-hour chunks that fit ``max_points`` at the series' peak rate.

    ``peak_rates`` comes from ``get_peak_hourly_points``; ``DEFAULT_HOURLY_POINTS`` is the minimum
    rate. Chunks are aligned to the request's start and the last one covers the remainder, so a
    request within the limit is unchanged. The chunk size is at least one hour, even if
    ``expected_points`` then exceeds the limit.
    """
    hourly_points = col("hourly_points")
    start = col("start")
    end = unix_seconds("period_end")
    chunk_seconds = (
        greatest(floor_div(lit(max_points), hourly_points), lit(1)) * SECONDS_PER_HOUR
    )
    chunk_starts = sequence(unix_seconds("period_start"), end, chunk_seconds)
    chunk_end = least(start + chunk_seconds - 1, end)
    chunk_columns = {
        "period_start": timestamp_seconds(start),
        "period_end": timestamp_seconds(chunk_end),
        "expected_points": (floor_div(chunk_end - start, SECONDS_PER_HOUR) + 1)
        * hourly_points,
    }
    return (
        requests.join(peak_rates, ["station_code", "grootheid"], "left")
        .withColumn(
            "hourly_points", greatest(hourly_points, lit(DEFAULT_HOURLY_POINTS))
        )
        .withColumn("start", explode(chunk_starts))
        .withColumns(chunk_columns)
        .select(
            *REQUEST_KEY,
            hourly_points,
            "expected_points",
            request_body().alias("request_body")
        )
    )


def plan_recent_requests(
    stations: DataFrame,
    as_of: datetime,
    quantities: Sequence[str] = (LEVEL,),
    lookback_days: int = 7,
    run_kind: str = POLL,
) -> DataFrame:
    """Plan one request per station ``code`` and quantity for ``lookback_days`` up to ``as_of``."""
    end = timestamp_literal(as_of.replace(microsecond=0))
    window = _build_chunk_struct(
        add_seconds(end, -lookback_days * SECONDS_PER_DAY), end
    )
    return _build_requests(stations, quantities, run_kind, array(window))


def plan_poll(
    stations: DataFrame,
    as_of: datetime,
    lookback_days: int = 7,
    probed_quantities: Sequence[str] = PROBED_QUANTITIES,
) -> DataFrame:
    """Plan a level poll and probes of other quantities for ``lookback_days`` up to ``as_of``."""
    level_requests = plan_recent_requests(stations, as_of, [LEVEL], lookback_days)
    return level_requests.unionByName(
        plan_recent_requests(stations, as_of, probed_quantities, lookback_days, PROBE)
    )


def yearly_chunks(period: Period) -> Column:
    """Split the period at year boundaries; each chunk ends one second before midnight."""

    def build_year_chunk(year: Column) -> Column:
        first_day = greatest(make_date(year, lit(1), lit(1)), lit(period.first_day))
        last_day = least(make_date(year, lit(12), lit(31)), lit(period.last_day))
        return _build_chunk_struct(
            day_start(first_day), add_seconds(day_start(date_add(last_day, 1)), -1)
        )

    years = sequence(lit(period.first_day.year), lit(period.last_day.year))
    return transform(years, build_year_chunk)


def request_body() -> Column:
    """Build the JSON request body from a request's station, quantity and period."""

    def build_code_struct(code: Column, name: str) -> Column:
        return struct(code.alias("Code")).alias(name)

    metadata = struct(
        build_code_struct(lit(SURFACE_WATER), "Compartiment"),
        build_code_struct(col("grootheid"), "Grootheid"),
    )
    period = struct(
        format_utc_seconds("period_start").alias("Begindatumtijd"),
        format_utc_seconds("period_end").alias("Einddatumtijd"),
    )
    return to_json(
        struct(
            build_code_struct(col("station_code"), "Locatie"),
            struct(metadata.alias("AquoMetadata")).alias("AquoPlusWaarnemingMetadata"),
            period.alias("Periode"),
        )
    )


def _build_chunk_struct(start: Column, end: Column) -> Column:
    return named_struct(lit("period_start"), start, lit("period_end"), end)


def _build_requests(
    stations: DataFrame, quantities: Sequence[str], run_kind: str, chunks: Column
) -> DataFrame:
    return stations.select(
        lit(run_kind).alias("run_kind"),
        col("code").alias("station_code"),
        explode_literals(quantities).alias("grootheid"),
        inline(chunks),
    ).withColumn("request_body", request_body())
