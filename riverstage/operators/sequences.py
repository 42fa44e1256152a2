"""Consecutive rows, contiguous runs (gaps and islands) and local maxima in time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lag, struct

from riverstage.functions.numbers import floor_div
from riverstage.operators.dedup import last_per_key
from riverstage.operators.joins import join_lookup
from riverstage.operators.merge import exclude_existing_keys
from riverstage.scratch import materialize_as_parquet


def consecutive_pairs(
    df: DataFrame, series_key: Sequence[str], item: Column, block: Column
) -> DataFrame:
    """Pair each item of a series with its predecessor, as ``previous`` and ``current``.

    ``item`` is any sortable value, such as a timestamp or a struct that starts with one. ``block``
    must be non-decreasing in ``item``, for example its date. Each block is sorted separately, so a
    skewed series is spread over many tasks; pairs that cross block boundaries are then added.
    """
    items = df.select(*series_key, block.alias("_block"), item.alias("current"))
    block_window = Window.partitionBy(*series_key, "_block").orderBy("current")
    inner_pairs = items.select(
        *series_key, lag("current").over(block_window).alias("previous"), "current"
    )

    series_window = Window.partitionBy(*series_key).orderBy("_block")
    boundary_pairs = (
        items.groupBy(*series_key, "_block")
        .agg(F.min("current").alias("current"), F.max("current").alias("_last"))
        .select(
            *series_key, lag("_last").over(series_window).alias("previous"), "current"
        )
    )
    return inner_pairs.unionByName(boundary_pairs).filter(col("previous").isNotNull())


def with_run_number(
    intervals: DataFrame,
    series_key: Sequence[str],
    start: Column,
    end: Column,
    max_gap: int,
) -> DataFrame:
    """Add ``run_no``, shared by intervals that overlap or are at most ``max_gap`` apart.

    Each series is processed in a single task, so pre-aggregate it to a bounded number of
    intervals, such as one per day or hour.
    """
    series_window = Window.partitionBy(*series_key).orderBy("_start", "_end")
    max_previous_end = F.max("_end").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumns({"_start": start, "_end": end})
        .withColumn("_breaks", col("_start") - max_previous_end > max_gap)
        .select(
            *intervals.columns, count_if("_breaks").over(series_window).alias("run_no")
        )
    )


def local_maxima(
    df: DataFrame, series_key: Sequence[str], score: Column, time: Column, reach: int
) -> DataFrame:
    """Return the rows with their series' highest ``score`` within ``reach`` of their ``time``.

    ``score`` must be unique and ``time`` an integer. A sliding window would sort a series in one
    task and compare each row with all its neighbours. Instead, ``time`` is bucketed into blocks
    short enough that only a block's maximum can be a local maximum. Each row is then compared only
    with the maxima of the two adjacent blocks.
    """
    block = col("_block")
    key = [*series_key, "_block"]
    bucketed = df.select(
        *series_key, floor_div(time, reach + 1), score, time, struct("*")
    )
    bucketed = bucketed.toDF(*key, "_merit", "_time", "_row")
    block_maxima = materialize_as_parquet(last_per_key(bucketed, key, ["_merit"]))
    adjacent_maxima = block_maxima.select(
        *series_key,
        struct("_block", "_merit", "_time").alias("_best"),
        explode(array(block - 1, block + 1)).alias("_block"),
    )
    is_near = F.abs(col("_time") - col("_best._time")) <= reach
    suppressed_blocks = (
        join_lookup(bucketed.drop("_row"), adjacent_maxima, key, spread_by=["_merit"])
        .filter(is_near & (col("_merit") > col("_best._merit")))
        .select(*series_key, "_best._block")
        .distinct()
    )
    return exclude_existing_keys(block_maxima, suppressed_blocks, key).select("_row.*")
