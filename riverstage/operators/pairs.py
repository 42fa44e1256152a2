"""Pairwise statistics of left and right values with the same key, without a self-join.

A self-join scans its input twice, and produces 100 million rows for a key with 10,000 on each side.
Instead, one pass counts the occurrences of each distinct value per key. Each value then gets its
contribution to the key's totals, so totals over any coarser group are plain sums, and the cost is
linear regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when


def paired_differences(
    df: DataFrame, key: Sequence[str], value_col: str, is_left: Column
) -> DataFrame:
    """Return partial aggregates of the left-minus-right differences for keys with both sides.

    Sum ``pairs`` to count the differences, and ``total``, ``absolute`` and ``squared`` to get their
    signed, absolute and squared sums. The minimum of ``lowest`` and the maximum of ``highest`` are
    their extremes. All but ``squared`` are exact for decimals. Null values are ignored.
    """
    value = col(value_col)
    left_count = col("_left")
    right_count = col("_right")
    left_total = col("_lefts")
    right_total = col("_rights")
    by_value = Window.partitionBy(*key).orderBy(value_col)
    running_window = by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key_window = by_value.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "_lefts": F.sum(left_count).over(key_window),
        "_rights": F.sum(right_count).over(key_window),
    }
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*key, value_col)
        .agg(count_if(is_left).alias("_left"), count_if(~is_left).alias("_right"))
        .withColumns(totals)
        .filter((left_total > 0) & (right_total > 0))
    )

    def net_count_below(side_count: Column, side_total: Column) -> Column:
        return 2 * F.sum(side_count).over(running_window) - side_count - side_total

    # In the sum of absolute differences, a value is added once per smaller value on the other side
    # and subtracted once per larger one. The sum of squares decomposes into each side's squared
    # deviations from the mean of the right values.
    abs_weight = left_count * net_count_below(
        right_count, right_total
    ) + right_count * net_count_below(left_count, left_total)
    deviation = (
        value * right_total - F.sum(value * right_count).over(key_window)
    ).cast("double") / right_total
    left_value = when(left_count > 0, value)
    right_value = when(right_count > 0, value)
    return value_counts.select(
        *key,
        (left_count * right_total).alias("pairs"),
        (value * (left_count * right_total - right_count * left_total)).alias("total"),
        (value * abs_weight).alias("absolute"),
        (
            F.pow(deviation, 2) * (left_count * right_total + right_count * left_total)
        ).alias("squared"),
        (left_value - F.max(right_value).over(key_window)).alias("lowest"),
        (left_value - F.min(right_value).over(key_window)).alias("highest"),
    )
