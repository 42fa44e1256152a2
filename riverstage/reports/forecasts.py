"""Forecast accuracy, evaluated against measured readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lpad, sqrt, when

from riverstage.domain import FORECAST, LEVEL, MEASURED
from riverstage.functions.times import season, utc_date, utc_hour
from riverstage.operators.pairs import paired_differences


def compute_forecast_errors(facts: DataFrame) -> DataFrame:
    """Return the ``paired_differences`` between forecasts and readings with the same timestamp.

    The facts are scanned once. Including the timestamp in the key spreads a skewed station across
    all tasks, and duplicate keys are counted instead of being expanded into pairs.
    """
    process_type = col("proces_type")
    key_cols = ["station_id", "grootheid", "measured_at"]
    forecasts_and_readings = facts.filter(process_type.isin(FORECAST, MEASURED))
    return paired_differences(
        forecasts_and_readings, key_cols, "value_cm", is_left=process_type == FORECAST
    )


def compute_forecast_accuracy(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean square error per station and quantity."""
    return (
        compute_forecast_errors(facts)
        .groupBy("station_id", "grootheid")
        .agg(*_error_aggregates())
        .join(stations, "station_id")
        .select("code", "grootheid", "pairs", "bias", "mae", "rmse")
    )


def profile_forecast_errors(facts: DataFrame) -> DataFrame:
    """Aggregate level forecast errors across all stations, by UTC hour of day and by season."""
    buckets = {
        "hour": lpad(utc_hour("measured_at").cast("string"), 2, "0"),
        "season": season(utc_date("measured_at")),
    }
    return (
        compute_forecast_errors(facts.filter(col("grootheid") == LEVEL))
        .withColumns(buckets)
        .groupingSets([["hour"], ["season"]], "hour", "season")
        .agg(*_error_aggregates())
        .withColumn("profile", when(col("hour").isNull(), "season").otherwise("hour"))
        .withColumn("bucket", coalesce("hour", "season"))
        .select("profile", "bucket", "pairs", "bias", "mae", "rmse")
    )


def _error_aggregates() -> list[Column]:
    def mean(sum_col: str) -> Column:
        return F.sum(sum_col).cast("double") / F.sum("pairs")

    return [
        F.sum("pairs").alias("pairs"),
        mean("total").alias("bias"),
        mean("absolute").alias("mae"),
        # Clamp RMSE to at least MAE: rounding could push it lower when all errors are equal.
        greatest(sqrt(mean("squared")), mean("absolute")).alias("rmse"),
    ]
