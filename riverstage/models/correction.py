"""Linear bias correction of water level forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, when

from riverstage.domain import FIRST_TEST_DAY, FORECAST, LEVEL, MEASURED
from riverstage.functions.times import day_start
from riverstage.operators.joins import join_lookup
from riverstage.operators.pairs import paired_differences
from riverstage.operators.regression import fit_lines, paired_samples
from riverstage.reports.rollups import select_series, filter_good_quality
from riverstage.scratch import materialize

JOIN_KEY = ("station_id", "measured_at")


def forecast_correction(
    facts: DataFrame,
    stations: DataFrame,
    test_from: date = FIRST_TEST_DAY,
    min_pairs: int = 30,
) -> DataFrame:
    """Fit ``reading = intercept + slope * forecast`` per station and evaluate it on later pairs.

    Pairs before ``test_from`` form the training set. The raw and corrected mean absolute errors are
    computed on the remaining pairs. If a timestamp has multiple forecasts and readings, every
    combination counts, but the cross product is never materialized.
    """
    valid_df = filter_good_quality(facts)
    is_test = col("measured_at") >= day_start(lit(test_from))
    fits = materialize(_fit_corrections(valid_df.filter(~is_test), min_pairs))
    return (
        fits.join(
            _compute_forecast_errors(valid_df.filter(is_test), fits),
            "station_id",
            "left",
        )
        .fillna({"test_pairs": 0})
        .join(stations, "station_id")
        .select(
            "code",
            "train_pairs",
            "test_pairs",
            "slope",
            "intercept",
            "mae_raw",
            "mae_corrected",
        )
    )


def _fit_corrections(facts: DataFrame, min_pairs: int) -> DataFrame:
    forecasts, readings = (
        select_series(facts, process=process) for process in (FORECAST, MEASURED)
    )
    samples = paired_samples(forecasts, readings, JOIN_KEY, "value_cm").drop(
        "measured_at"
    )
    return fit_lines(materialize(samples), "station_id", min_pairs).select(
        "station_id",
        col("pairs").alias("train_pairs"),
        "slope",
        (col("mean_y") - col("slope") * col("mean_x")).alias("intercept"),
    )


def _compute_forecast_errors(facts: DataFrame, fits: DataFrame) -> DataFrame:
    """Compute the mean absolute error per station for both the raw and the corrected forecasts."""
    process = col("proces_type")
    value = col("value_cm")
    is_corrected = col("corrects")
    levels = facts.filter(
        (col("grootheid") == LEVEL) & process.isin(FORECAST, MEASURED)
    )
    corrected = col("intercept") + col("slope") * value
    variants = (
        join_lookup(levels, fits, ["station_id"], spread_by=["measured_at"])
        .withColumn("corrects", explode(array(lit(False), lit(True))))
        .withColumn(
            "level",
            when(is_corrected & (process == FORECAST), corrected).otherwise(value),
        )
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)))

    num_pairs = sum_if("pairs", is_corrected)
    return (
        paired_differences(
            variants, [*JOIN_KEY, "corrects"], "level", is_left=process == FORECAST
        )
        .groupBy("station_id")
        .agg(
            num_pairs.alias("test_pairs"),
            (sum_if("absolute", ~is_corrected) / num_pairs).alias("mae_raw"),
            # Clamp at zero: rounding can make the error of a perfect correction negative.
            greatest(sum_if("absolute", is_corrected) / num_pairs, lit(0.0)).alias(
                "mae_corrected"
            ),
        )
    )
