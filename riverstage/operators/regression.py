"""Least-squares regression over all (x, y) pairs with the same key, without a many-to-many join.

The sum of squared errors of a fitted value against n values of y is n times the sum of its squared
error against their mean and their variance. Each x therefore becomes one weighted sample, however
many duplicates its key has on either side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, var_pop

from riverstage.functions.numbers import exact_ratio
from riverstage.operators.joins import join_lookup
from riverstage.scratch import materialize


def paired_samples(
    x_df: DataFrame, y_df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Join each ``x`` to the count, mean and variance of the y values with the same key.

    These are returned as ``partners``, ``y`` and ``scatter``. In both inputs ``value_col`` must be
    a non-null decimal. An x with no matching y is dropped.
    """
    y = col(value_col).cast("double")
    y_stats = y_df.groupBy(*key).agg(
        count("*").alias("partners"), avg(y).alias("y"), var_pop(y).alias("scatter")
    )
    return x_df.select(*key, col(value_col).alias("x")).join(y_stats, list(key))


def mean_over_pairs(expr: Column) -> Column:
    """Aggregate samples to the mean of ``expr``, weighted by each sample's number of pairs."""
    return F.sum(expr * col("partners")) / F.sum("partners")


def fit_lines(samples: DataFrame, group_col: str, min_pairs: int) -> DataFrame:
    """Fit a least-squares line per group, given as its ``slope`` through ``mean_x`` and ``mean_y``.

    ``samples`` should be materialized. Only groups with at least ``min_pairs`` ``pairs`` and two
    distinct x values are returned. Each row also summarises x with ``lowest``, ``highest``,
    ``variance`` and ``lean``, the third central moment divided by the second. The means are
    computed first, so that the moments do not lose precision when values have a large offset.
    """
    x = col("x").cast("double")
    y = col("y")
    weight = col("partners")
    group_stats = samples.groupBy(group_col).agg(
        F.sum(weight).alias("pairs"),
        exact_ratio(F.sum(col("x") * weight), F.sum(weight))
        .cast("double")
        .alias("mean_x"),
        mean_over_pairs(y).alias("mean_y"),
        F.min(x).alias("lowest"),
        F.max(x).alias("highest"),
    )
    dx = x - col("mean_x")
    variance = mean_over_pairs(dx * dx)
    return add_fit_aggregates(
        group_stats.filter(
            (col("pairs") >= min_pairs) & (col("lowest") < col("highest"))
        ),
        samples,
        group_col,
        variance.alias("variance"),
        try_divide(mean_over_pairs(dx * dx * dx), variance).alias("lean"),
        try_divide(mean_over_pairs(dx * (y - col("mean_y"))), variance).alias("slope"),
    )


def add_fit_aggregates(
    fits: DataFrame, samples: DataFrame, group_col: str, *aggregates: Column
) -> DataFrame:
    """Add aggregates of each group's samples that depend on the existing columns of ``fits``."""
    joined = join_lookup(samples, materialize(fits), [group_col], spread_by=["x", "y"])
    return joined.groupBy(*fits.columns).agg(*aggregates)
