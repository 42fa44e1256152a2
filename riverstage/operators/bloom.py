"""Pre-filter a large table before a shuffle, using a Bloom filter of the other side's join keys.

This is a split block Bloom filter (Putze et al., 2007) stored as a table with one row per block.
Each key sets one bit in every lane of a single block, so the filter can be built with an
aggregation and probed with a broadcast join, entirely in the JVM. It uses two bytes per key and has
a false positive rate of about 0.5%.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from riverstage.operators.joins import broadcast_limit

LANES = [f"_lane_{lane}" for lane in range(8)]
KEYS_PER_BLOCK = 40
# In-memory size of one Spark row holding a block and its index.
BLOCK_BYTES = 80


def bloom_capacity(spark: SparkSession) -> int:
    """Return the number of keys a filter can hold within the session's broadcast limit."""
    return max(broadcast_limit(spark), 0) // BLOCK_BYTES * KEYS_PER_BLOCK


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, key_hash: Column, num_keys: int
) -> DataFrame:
    """Keep rows whose 64-bit ``key_hash`` is null or occurs in ``build_df``, plus false positives.

    ``num_keys`` is the estimated number of distinct hashes in ``build_df``. The filter size is
    capped at the broadcast limit. Exceeding that capacity or underestimating ``num_keys`` only
    raises the false positive rate.
    """
    return (
        flag_possible_matches(df, build_df, key_hash, num_keys, "_hit")
        .filter("_hit")
        .drop("_hit")
    )


def flag_possible_matches(
    df: DataFrame, build_df: DataFrame, key_hash: Column, num_keys: int, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true only for the rows ``apply_bloom_filter`` keeps."""
    num_blocks = -(
        -min(max(num_keys, 1), bloom_capacity(df.sparkSession)) // KEYS_PER_BLOCK
    )
    if not num_blocks:
        return df.withColumn(flag_col, lit(True))
    hashed = col("_hash")
    block = pmod(xxhash64(hashed), lit(num_blocks)).alias("_block")
    bit_offsets = [
        shiftright(hashed, 6 * lane).bitwiseAND(63) for lane in range(len(LANES))
    ]
    one = lit(1).cast("bigint")
    masks = [
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    ]
    lane_masks = dict(zip(LANES, masks, strict=True))
    bloom = (
        build_df.select(key_hash.alias("_hash"))
        .dropna()
        .groupBy(block)
        .agg(*[bit_or(mask).alias(lane) for lane, mask in lane_masks.items()])
    )
    all_bits_set = reduce(
        and_, [col(lane).bitwiseAND(mask) != 0 for lane, mask in lane_masks.items()]
    )
    return (
        df.withColumn("_hash", key_hash)
        .select("*", block)
        .join(broadcast(bloom), "_block", "left")
        .select(*df.columns, (hashed.isNull() | all_bits_set).alias(flag_col))
    )
