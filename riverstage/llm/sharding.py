"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing.

Each group of rows is a vector of its fractions of the three totals. Groups are assigned largest
first, each to the shard whose residual capacity gives the highest dot product (Panigrahy et al.,
2011).

To parallelize this, groups are processed in waves of similar weight. Each wave is hash-partitioned
into lanes that pack their share of the residual capacity independently, and the next wave corrects
the remaining imbalance. Only weight class counts and shard loads are collected to the driver.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log,
    md5,
    octet_length,
    pmod,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from riverstage.llm.frames import (
    salted_join_by_count,
    null_safe_key,
    with_stable_row_no,
    num_partitions_for,
    unnest_row,
    text_or_empty,
    nest_row,
)
from riverstage.llm.words import word_count
from riverstage.operators.ranking import with_row_number
from riverstage.scratch import materialize_as_parquet

DIMENSIONS = ("bytes", "tokens", "rows")
# Weight of each dimension in the dot product. Bytes take priority when not all can be balanced.
DIMENSION_WEIGHTS = (100.0, 10.0, 1.0)
ROW_OVERHEAD_BYTES = 8
GROUPS_PER_LANE = 20_000
# Groups in a weight class differ by less than this factor, so no group can dominate its lane.
WEIGHT_CLASS_RATIO = 16.0


def add_document_metrics(documents: DataFrame) -> DataFrame:
    """Add the columns required by ``assign_shards``, treating null text as empty.

    ``size`` is the UTF-8 byte length plus per-row overhead, ``tokens`` is the word count, and
    ``group`` is a content hash that keeps identical texts in the same shard.
    """
    return documents.withColumns(
        {
            "size": octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES,
            "tokens": word_count(col("text")),
            "group": unhex(md5(text_or_empty())),
        }
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    weights: tuple[float, float, float] = DIMENSION_WEIGHTS,
    lane_size: int = GROUPS_PER_LANE,
) -> DataFrame:
    """Add a zero-based ``shard`` and contiguous ``slot`` to rows with ``size``, ``tokens``, ``group``.

    Every row is assigned, including duplicates. A null size or token count is treated as 0, and all
    rows with a null group form one group. Groups are never split: an oversized group enlarges its
    shard, and the other shards divide the remainder evenly. Ties go to the lowest shard, and slots
    follow input order. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = with_stable_row_no(
        nest_row(
            df,
            group=null_safe_key(col("group")),
            bytes=zeroifnull("size").cast("long"),
            tokens=zeroifnull("tokens").cast("long"),
        )
    )
    sum_columns = [F.sum(name).alias(name) for name in DIMENSIONS]
    groups = materialize_as_parquet(
        rows.withColumn("rows", lit(1)).groupBy("group").agg(*sum_columns)
    )
    group_shards = _assign_groups_to_shards(
        groups, num_shards, np.array(weights), lane_size
    )
    row_shards = salted_join_by_count(
        rows.select("row_no", "group"), group_shards, "group", "rows", "row_no"
    )
    slots = with_row_number(
        row_shards.select("row_no", "shard"), "slot", ["row_no"], ["shard"]
    )
    # Use a shuffle hash join to avoid sorting the caller's wide rows.
    sharded = rows.join(slots.hint("shuffle_hash"), "row_no")
    return unnest_row(sharded, "shard", slot=col("slot") - 1)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned as ``shard=N``. Reading files in name order gives rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def assign_vectors_to_shards(
    vectors: np.ndarray, capacity: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the shard index of each vector. ``capacity`` has one row per shard."""
    residual = capacity.copy()
    weighted = vectors * weights
    assignments = np.empty(len(vectors), np.int32)
    for group in np.argsort(-(weighted * vectors).sum(axis=1), kind="stable").tolist():
        assignments[group] = shard = (residual @ weighted[group]).argmax()
        residual[shard] -= vectors[group]
    return assignments


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, weights: np.ndarray, lane_size: int
) -> DataFrame:
    """Return ``group``, ``rows`` and ``shard``. Vectors are scaled so a balanced shard is all ones."""
    sum_columns = [F.sum(name) for name in DIMENSIONS]
    target_load = (
        np.array([max(total or 0, 1) for total in groups.agg(*sum_columns).first()])
        / num_shards
    )
    load_fractions = (
        col(name) / target_load[i].item() for i, name in enumerate(DIMENSIONS)
    )
    weight_class = floor(log(WEIGHT_CLASS_RATIO, greatest(*load_fractions)))

    residual = np.ones((num_shards, len(DIMENSIONS)))
    assigned = []
    for wave in _plan_waves(
        dict(groups.groupBy(weight_class).count().collect()), lane_size
    ):
        if assigned:
            for shard, *load in (
                assigned[-1].groupBy("shard").agg(*sum_columns).collect()
            ):
                residual[shard] -= load / target_load
        wave_groups = groups.filter(weight_class.isin(list(wave)))
        num_lanes = num_partitions_for(sum(wave.values()), lane_size)
        assigned.append(
            materialize_as_parquet(
                _assign_wave_to_shards(
                    wave_groups, num_lanes, residual, target_load, weights
                )
            )
        )
    return reduce(DataFrame.union, assigned).select("group", "rows", "shard")


def _plan_waves(
    counts_by_class: dict[int, int], lane_size: int
) -> list[dict[int, int]]:
    """Batch the few weight classes into waves, heaviest first, combining those that fit in one lane."""
    waves: list[dict[int, int]] = [{}]
    for weight_class, count in sorted(counts_by_class.items(), reverse=True):
        if waves[-1] and sum(waves[-1].values()) + count > lane_size:
            waves.append({})
        waves[-1][weight_class] = count
    return waves


def _assign_wave_to_shards(
    groups: DataFrame,
    num_lanes: int,
    residual: np.ndarray,
    target_load: np.ndarray,
    weights: np.ndarray,
) -> DataFrame:
    """Add ``shard`` to the groups of one wave.

    A lane's groups never divide evenly, and every lane would assign its remainder to the same
    shards. To avoid that skew, each shard gets a capacity offset of less than one group. The offsets
    rotate across lanes and sum to the same total for every shard.
    """
    num_shards = len(residual)
    capacity = residual / num_lanes

    def pack_lane(key: tuple, lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("draw").drop_columns(["draw", "lane"])
        vectors = (
            np.column_stack([lane[name].to_numpy() for name in DIMENSIONS])
            / target_load
        )
        rotation = (
            np.arange(num_shards) * num_lanes // num_shards + key[0].as_py()
        ) % num_lanes
        capacity_offsets = np.outer(rotation / num_lanes, vectors.mean(axis=0))
        assignments = assign_vectors_to_shards(
            vectors, capacity + capacity_offsets, weights
        )
        return lane.append_column("shard", pa.array(assignments))

    group_hash = xxhash64("group")
    by_lane = groups.withColumns(
        {"draw": group_hash, "lane": pmod(group_hash, num_lanes)}
    ).groupBy("lane")
    return by_lane.applyInArrow(
        pack_lane, StructType([*groups.schema]).add("shard", "integer")
    )
