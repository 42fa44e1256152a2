"""Compute global ranks with a distributed least-significant-digit (LSD) radix sort.

Each row has a position, and consecutive positions form a block. Each pass is a stable counting sort
on one digit of the key: Spark counts the rows per digit and block, prefix sums over those counts
give the start offset of each (digit, block) pair, and every block assigns its new positions
independently. Blocks are partitioned by position rather than by key, so hot keys cause no skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    lit,
    shiftrightunsigned,
    zeroifnull,
)

from riverstage.llm.arrays import lengths_to_offsets, positions_in_runs
from riverstage.llm.frames import (
    with_stable_row_no,
    num_partitions_for,
    get_shuffle_partitions,
    unnest_row,
    nest_row,
)
from riverstage.scratch import materialize_as_parquet

MAX_DIGIT_BITS = 16
MAX_BLOCK_ROWS = 1 << 20
SIGN_BIT = -(1 << 63)


def with_radix_rank(
    rows: DataFrame,
    keys: Sequence[Column],
    name: str = "rank",
    digit_bits: int = MAX_DIGIT_BITS,
) -> DataFrame:
    """Add a 1-based rank to narrow rows, in ascending order of integer ``keys`` with nulls last.

    The sort is stable. For a descending key, pass its ``bitwise_not``. Only the bits needed for a
    key's value range are sorted on, at most ``digit_bits`` per pass.
    """
    if not 1 <= digit_bits <= MAX_DIGIT_BITS:
        raise ValueError(f"a digit has 1 to {MAX_DIGIT_BITS} bits")
    key_exprs = [expr.cast("long") for key in keys for expr in (key.isNull(), key)]
    key_fields = {f"key_{i}": expr for i, expr in enumerate(key_exprs)}
    positioned_df = with_stable_row_no(nest_row(rows, **key_fields)).withColumnRenamed(
        "row_no", "position"
    )
    range_exprs = [array(F.min(field), F.max(field)) for field in key_fields]
    num_rows, *key_ranges = positioned_df.agg(count("*"), *range_exprs).first()
    rows_per_block = min(
        num_partitions_for(num_rows, get_shuffle_partitions(rows)), MAX_BLOCK_ROWS
    )

    digits = [
        digit
        for field, (low, high) in reversed(
            list(zip(key_fields, key_ranges, strict=True))
        )
        for digit in _extract_digits(col(field), low or 0, high or 0, digit_bits)
    ]
    # Even if all keys are constant, one pass is needed to make the initial positions contiguous.
    for digit in digits or [lit(0)]:
        positioned_df = materialize_as_parquet(
            _counting_pass(positioned_df, digit, rows_per_block)
        )
    return unnest_row(positioned_df, **{name: col("position") + 1})


def _extract_digits(
    key: Column, low: int, high: int, max_bits: int
) -> Iterator[Column]:
    """Yield equal-width digits of the key's offset from its minimum, least significant first."""
    num_bits = (high - low).bit_length()
    unsigned_key = zeroifnull(key - low if num_bits < 64 else key.bitwiseXOR(SIGN_BIT))
    width = num_partitions_for(num_bits, num_partitions_for(num_bits, max_bits))
    for shift in range(0, num_bits, width):
        yield shiftrightunsigned(unsigned_key, shift).bitwiseAND((1 << width) - 1)


def _counting_pass(
    positioned_df: DataFrame, digit: Column, rows_per_block: int
) -> DataFrame:
    """Reassign row positions with a stable counting sort on ``digit``."""
    block = call_function("div", col("position"), lit(rows_per_block))
    rows = positioned_df.withColumns({"digit": digit, "block": block})
    counts = materialize_as_parquet(rows.groupBy("digit", "block").count())
    # The driver collects only one row per digit value, regardless of the number of rows and blocks.
    totals = (
        counts.groupBy("digit")
        .agg(F.sum("count").alias("rows"))
        .toArrow()
        .sort_by("digit")
    )
    digit_values = totals["digit"].to_numpy()
    digit_starts = lengths_to_offsets(totals["rows"].to_numpy())
    cumulative_count = F.sum("count").over(Window.partitionBy("digit").orderBy("block"))
    offsets = counts.withColumn("in_earlier_blocks", cumulative_count - col("count"))

    def scatter(block_rows: pa.Table, block_offsets: pa.Table) -> pa.Table:
        block_offsets = block_offsets.sort_by("digit")
        digit_counts = block_offsets["count"].to_numpy()
        starts = digit_starts[
            digit_values.searchsorted(block_offsets["digit"].to_numpy())
        ]
        starts += block_offsets["in_earlier_blocks"].to_numpy()
        new_positions = np.repeat(starts, digit_counts) + positions_in_runs(
            digit_counts
        )
        order = _stable_argsort(
            block_rows["position"].to_numpy() % rows_per_block,
            block_rows["digit"].to_numpy(),
        )
        sorted_rows = block_rows.drop_columns(["position", "digit", "block"]).take(
            order
        )
        return sorted_rows.append_column("position", pa.array(new_positions))

    blocks = rows.groupBy("block").cogroup(offsets.groupBy("block"))
    return blocks.applyInArrow(scatter, positioned_df.schema)


def _stable_argsort(positions: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Argsort a block's rows by digit, then position. NumPy radix-sorts 16-bit values."""
    row_at_position = np.full(positions.max() + 1, -1)
    row_at_position[positions] = np.arange(len(positions))
    position_order = row_at_position[row_at_position >= 0]
    return position_order[
        np.argsort(digits[position_order].astype(np.uint16), kind="stable")
    ]
