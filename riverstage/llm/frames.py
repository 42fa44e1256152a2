"""DataFrame helpers for operating on narrow projections while preserving the caller's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from riverstage.operators.bloom import bloom_capacity, flag_possible_matches
from riverstage.operators.joins import broadcast_limit, salted_join
from riverstage.scratch import materialize_as_parquet
from riverstage.session import session_settings

# A row of a few ids or digests takes up to 150 bytes in a hash table, or 30 MB at this limit.
MAX_BROADCAST_ROWS = 200_000
# At this multiple of its capacity, a Bloom filter still rejects half of the non-matching keys.
MAX_BLOOM_LOAD = 4


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as binary, so that tasks can receive even invalid UTF-8."""
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of ``text_or_empty`` as a content identifier."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def null_safe_key(value: Column) -> Column:
    """Wrap ``value`` in a struct so that nulls match each other when it is used as a join key."""
    return struct(value.alias("value"))


def nest_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``extra_columns``, avoiding name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def unnest_row(
    nested_df: DataFrame, *keep_columns: str, **extra_columns: Column
) -> DataFrame:
    """Flatten the ``row`` struct, then add or overwrite ``keep_columns`` and ``extra_columns``."""
    field_names = nested_df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in field_names}
    columns |= {name: col(name) for name in keep_columns}
    columns |= {name: column.alias(name) for name, column in extra_columns.items()}
    return nested_df.select(*columns.values())


def with_stable_row_no(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a unique ``row_no`` that is stable across task retries."""
    with session_settings(
        rows.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        return materialize_as_parquet(
            rows.withColumn("row_no", monotonically_increasing_id())
        )


def num_partitions_for(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_narrow(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a materialized lookup of narrow fixed-width rows.

    Counts the lookup and broadcasts it if it has at most ``MAX_BROADCAST_ROWS`` rows, which avoids
    shuffling wide rows. If it is larger, or broadcast joins are disabled, hot keys are salted.
    """
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(key), how)
    return _shuffle_join(rows, lookup, key, how)


def join_wide(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_narrow``, optimized for wide text rows of which many have no match.

    If the lookup is too large to broadcast, a Bloom filter on its keys keeps unmatched rows out of
    the shuffle. The filter is capped at the session's broadcast limit and skipped if that makes it
    too small to be selective. The ``key`` columns must have the same types on both sides.
    """
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(key), how)
    num_keys = lookup.count()
    if num_keys >= MAX_BLOOM_LOAD * bloom_capacity(rows.sparkSession):
        return _shuffle_join(rows, lookup, key, how)
    flagged = flag_possible_matches(
        rows, lookup, xxhash64(*key), num_keys, "_may_match"
    )
    may_match = col("_may_match").eqNullSafe(True)
    joined = _shuffle_join(
        flagged.filter(may_match).drop("_may_match"), lookup, key, how
    )
    if how in ("inner", "left_semi"):
        return joined
    unmatched = flagged.filter(~may_match).drop("_may_match")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def is_broadcastable(lookup: DataFrame) -> bool:
    """Count a materialized table of narrow fixed-width rows to check if it can be broadcast."""
    return (
        broadcast_limit(lookup.sparkSession) >= 0
        and lookup.count() <= MAX_BROADCAST_ROWS
    )


def salted_join_by_count(
    rows: DataFrame, lookup: DataFrame, key: str, count: str, spread_by: str
) -> DataFrame:
    """Run a salted join using the per-key row counts in a materialized lookup's ``count`` column."""
    key_counts = lookup.select(key, col(count).alias("count"))
    return salted_join(rows, lookup, [key], [spread_by], counts=key_counts)


def _shuffle_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    # Salt by input partition id, which, unlike a data column, also spreads exact duplicate rows.
    with_partition_id = rows.withColumn("_input", spark_partition_id())
    return salted_join(with_partition_id, lookup, key, ["_input"], how).drop("_input")
