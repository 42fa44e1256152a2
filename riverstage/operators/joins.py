"""Joins of a large, possibly skewed table to a lookup table that grows with the data."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from riverstage.scratch import materialize

# Takes rows, lookup, key, spread_by and how, like ``join_lookup``.
LookupJoin = Callable[
    [DataFrame, DataFrame, Sequence[str], Sequence[str], str], DataFrame
]

# Several salt buckets per partition smooth out uneven hashing; tiny buckets would only add
# lookup replication.
SALT_BUCKETS_PER_PARTITION = 4
MIN_ROWS_PER_SALT_BUCKET = 100


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative means never."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast threshold. Runs a Spark job to measure it."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= broadcast_limit(df.sparkSession)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup`` without sending a hot key to a single task.

    The lookup is broadcast if its measured size is small enough; otherwise the join is salted.
    ``spread_by`` names the columns hashed into the salt, which should vary within a join key.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return choose_lookup_join(lookup)(rows, lookup, key, spread_by, how)


def choose_lookup_join(largest_lookup: DataFrame) -> LookupJoin:
    """Choose a broadcast or salted join once, for all lookups no larger than ``largest_lookup``."""
    return _broadcast_join if fits_broadcast(largest_lookup) else salted_join


def _broadcast_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    _spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    return rows.join(broadcast(lookup), list(key), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    total_shares: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join that splits each hot key of ``rows`` into salt buckets, spread across tasks.

    The target bucket size is the row count divided by ``total_shares``, by default a fraction of a
    shuffle partition, and a key is hot if it exceeds that size. There are therefore fewer than
    ``total_shares`` hot keys, which bounds the broadcast of the hot key table. Only their lookup
    rows are replicated. Pass an already materialized ``count`` per key as ``counts`` to avoid an
    extra scan of ``rows``.
    """
    key = list(key)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_shares = total_shares or SALT_BUCKETS_PER_PARTITION * num_partitions
    if counts is None:
        counts = materialize(rows.groupBy(*key).count())
    bucket_size = greatest(F.sum("count") / total_shares, lit(MIN_ROWS_PER_SALT_BUCKET))
    buckets_needed = ceil(col("count") / counts.agg(bucket_size).first()[0])
    hot_keys = counts.filter(buckets_needed > 1).select(
        *key, buckets_needed.alias("_shares")
    )

    num_buckets = coalesce("_shares", lit(1))
    row_salt = pmod(xxhash64(*spread_by), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    left, right = (
        side.join(broadcast(hot_keys), key, "left")
        .withColumn("_salt", salt)
        .drop("_shares")
        for side, salt in ((rows, row_salt), (lookup, all_salts))
    )
    return left.join(right, [*key, "_salt"], how).drop("_salt")
