"""Ranks, running totals and medians over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from riverstage.functions.columns import ColumnOrName
from riverstage.scratch import materialize


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and ``group_total``.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    by the sort order. Each partition is summed independently, and only one subtotal per partition
    goes through a window over the whole group.
    """
    # The input partition ID breaks ties, so that many equal rows can still be split up. Range
    # boundaries come from sampling, so materialize to keep them the same for both uses below.
    partitioned = materialize(
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(*group, *order_by, "_input")
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_group": struct(*group) if group else lit(0),
                "_weight": weight,
            }
        )
    )
    group_window = Window.partitionBy("_group")
    running_subtotal = F.sum("_subtotal").over(group_window.orderBy("_range"))
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_subtotal"))
        .select(
            "_group",
            "_range",
            (running_subtotal - col("_subtotal")).alias("_before"),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns,
        (col("_before") + F.sum("_weight").over(running_window)).alias("running_total"),
        "group_total",
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number within each group, for groups of any size."""
    numbered = with_running_total(df, group, order_by, lit(1))
    return numbered.select(*df.columns, col("running_total").alias(output_col))


def top_per_group(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[ColumnOrName],
    group: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""
    # Up to this threshold Spark applies the group limit before the shuffle, so a window is safe.
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= pushdown_threshold:
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        numbered = df.withColumn(rank_col, row_number)
    else:
        numbered = with_row_number(df, rank_col, order_by, group)
    return numbered.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def order_statistics(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return ``count``, ``min``, exact ``median`` and ``max`` of each group's non-null values."""
    histogram = df.filter(col(value_col).isNotNull()).groupBy(*group, value_col).count()
    cumulative = with_running_total(histogram, group, [value_col], col("count"))
    midpoint = col("group_total") / 2
    lower_median = F.min(when(col("running_total") >= midpoint, col(value_col)))
    upper_median = F.min(when(col("running_total") > midpoint, col(value_col)))
    return cumulative.groupBy(*group).agg(
        F.sum("count").alias("count"),
        F.min(value_col).alias("min"),
        ((lower_median + upper_median) / 2).alias("median"),
        F.max(value_col).alias("max"),
    )
