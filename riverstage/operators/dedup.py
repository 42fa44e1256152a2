"""Deduplicate rows by key, using an explicit ordering to choose which row to keep.

These functions use aggregations rather than windows to benefit from map-side partial aggregation:
even a key with billions of duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_cols`` values for each key."""
    return _deduplicate_by_key(df, key_cols, order_cols, min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key."""
    return _deduplicate_by_key(df, key_cols, order_cols, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in key_cols])
    deduplicated_df = df.groupBy(*key_cols).agg(
        agg_func(payload, struct(*order_cols)).alias("_winner")
    )
    return deduplicated_df.select(*key_cols, "_winner.*").select(*df.columns)
