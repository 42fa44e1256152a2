"""Rating curves: discharge as a function of water level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, sqrt, try_divide

from riverstage.domain import DISCHARGE, LEVEL
from riverstage.operators.regression import (
    fit_lines,
    mean_over_pairs,
    paired_samples,
    add_fit_aggregates,
)
from riverstage.reports.rollups import select_series, filter_good_quality
from riverstage.scratch import materialize

CM_PER_METRE = 100


def rating_curves(
    facts: DataFrame, stations: DataFrame, min_pairs: int = 30
) -> DataFrame:
    """Fit ``discharge = coef_0 + coef_1 * x + coef_2 * x**2`` per station by least squares.

    ``x`` is the level above the station's mean, in metres. A single outlier makes the normal
    equations ill-conditioned, so the fit uses polynomials that are orthogonal over the station's
    levels: first a linear fit, then a quadratic term fitted to its residuals. Each step is an
    aggregation, so no task holds all of a station's pairs. If a timestamp has multiple levels and
    discharges, every combination counts, but the cross product is never materialized.
    """
    levels, discharges = (
        filter_good_quality(select_series(facts, quantity))
        for quantity in (LEVEL, DISCHARGE)
    )
    samples = paired_samples(
        levels, discharges, ["station_id", "measured_at"], "value_cm"
    )
    samples = materialize(samples.drop("measured_at"))

    level = col("x").cast("double")
    curvature = col("curvature")
    centred = level - col("mean_x")
    quadratic = centred * centred - col("lean") * centred - col("variance")
    linear_residual = col("y") - col("mean_y") - col("slope") * centred
    fitted_curvature = try_divide(
        mean_over_pairs(quadratic * linear_residual),
        mean_over_pairs(quadratic * quadratic),
    )
    curves = add_fit_aggregates(
        fit_lines(samples, "station_id", min_pairs),
        samples,
        "station_id",
        fitted_curvature.alias("curvature"),
        bool_or((level > col("lowest")) & (level < col("highest"))).alias(
            "third_level"
        ),
    ).filter("third_level")

    residual = linear_residual - curvature * quadratic
    rmse = sqrt(mean_over_pairs(residual * residual + col("scatter")))
    return (
        add_fit_aggregates(curves, samples, "station_id", rmse.alias("rmse_m3s"))
        .join(stations, "station_id")
        .select(
            "code",
            "pairs",
            col("mean_x").alias("mean_level_cm"),
            (col("mean_y") - curvature * col("variance")).alias("coef_0"),
            ((col("slope") - curvature * col("lean")) * CM_PER_METRE).alias("coef_1"),
            (curvature * CM_PER_METRE**2).alias("coef_2"),
            "rmse_m3s",
        )
    )
