"""Pearson correlations between time series with missing values, at every lag up to a maximum.

Each series is split into blocks that overlap by the maximum lag, and each block is shuffled as one
row. For a pair of blocks, FFTs give the match counts, means and centred sums for all lags at once.
These moments are then merged exactly across blocks (Chan et al., 1979). This avoids creating a row
per point and lag, so a week of lags costs about as much as a day of lags.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from riverstage.operators.joins import join_lookup
from riverstage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIR_KEY = ("origin", "target")
MOMENTS = ("matches", "mean_x", "mean_y", "sum_xx", "sum_yy", "sum_xy")
MIN_TRANSFORM_SIZE = 1024
POINTS_PER_BATCH = 1 << 18
# FFT rounding error scales with the whole block's sum of squares. If the matched points account for
# less than this fraction of it, for example when they are constant, compute their sums directly.
MIN_RELIABLE_RATIO = 1e-3


def lagged_correlations(points: DataFrame, pairs: DataFrame, max_lag: int) -> DataFrame:
    """Correlate each pair's ``origin`` at time t with its ``target`` at t + ``lag``.

    ``points`` must have at most one ``value`` per ``node`` and integer ``time``. Returns one row
    per pair and lag with non-zero ``matches``. ``correlation`` is null if either side is constant.
    """
    fft_size = max(MIN_TRANSFORM_SIZE, 4 << max_lag.bit_length())
    blocks = materialize(_build_overlapping_blocks(points, fft_size - max_lag, max_lag))
    origin_blocks = join_lookup(
        blocks.toDF("origin", "block", "x"), pairs, ["origin"], ["block"]
    )
    paired = origin_blocks.join(
        blocks.toDF("target", "block", "y"), ["target", "block"]
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(POINTS_PER_BATCH // fft_size, 1)
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            x = _to_dense_matrix(chunk["x"], fft_size)
            y = _to_dense_matrix(chunk["y"], fft_size)
            x[:, fft_size - max_lag :] = np.nan
            moments = block_moments(x, y, max_lag)
            rows, lags = np.nonzero(moments[0])
            keys = [chunk[name].take(rows) for name in PAIR_KEY] + [
                lags.astype(np.int32)
            ]
            yield pa.record_batch(
                [*keys, *moments[:, rows, lags]], [*PAIR_KEY, "lag", *MOMENTS]
            )

    moments_ddl = ", ".join(f"{name} DOUBLE" for name in MOMENTS)
    schema = f"{pairs.select(*PAIR_KEY).schema.toDDL()}, lag INT, {moments_ddl}"
    return _merge_moments(
        paired.select(*PAIR_KEY, "x", "y").mapInArrow(compute_moments, schema)
    )


def block_moments(x: np.ndarray, y: np.ndarray, max_lag: int) -> np.ndarray:
    """Compute the ``MOMENTS`` for each row and lag.

    Missing values are NaN. The last ``max_lag`` columns of ``x`` must also be NaN.
    """
    xy = np.stack([x, y])
    present = ~np.isnan(xy)
    block_means = np.nansum(xy, 2, keepdims=True) / np.maximum(
        present.sum(2, keepdims=True), 1
    )
    centred = np.where(present, xy - block_means, 0)
    spectra = np.fft.rfft([present, centred, centred**2])

    def cross_correlate(x_power: int, y_power: int) -> np.ndarray:
        cross_spectrum = spectra[x_power, 0].conj() * spectra[y_power, 1]
        return np.fft.irfft(cross_spectrum, x.shape[1])[:, : max_lag + 1]

    matches = np.rint(cross_correlate(0, 0))
    means = np.stack([cross_correlate(1, 0), cross_correlate(0, 1)]) / np.maximum(
        matches, 1
    )
    squares = (
        np.stack([cross_correlate(2, 0), cross_correlate(0, 2)]) - matches * means**2
    )
    products = cross_correlate(1, 1) - matches * means.prod(0)
    moments = np.stack([matches, *(block_means + means), *squares, products])

    is_low_variance = squares <= MIN_RELIABLE_RATIO * np.square(centred).sum(
        2, keepdims=True
    )
    needs_recompute = is_low_variance.any(0) & (matches > 0)
    for lag in np.flatnonzero(needs_recompute.any(0)):
        rows = needs_recompute[:, lag]
        moments[1:, rows, lag] = _direct_moments(
            np.stack([x[rows], np.roll(y[rows], -lag, 1)])
        )
    return moments


def _direct_moments(xy: np.ndarray) -> list[np.ndarray]:
    """Compute means and centred sums directly; a constant series gets its exact value and 0."""
    xy[:, np.isnan(xy).any(0)] = np.nan
    minima = np.nanmin(xy, 2, keepdims=True)
    means = minima + np.nanmean(xy - minima, 2, keepdims=True)
    centred = xy - means
    return [*means[..., 0], *np.nansum(centred**2, 2), np.nansum(centred.prod(0), 1)]


def _build_overlapping_blocks(
    points: DataFrame, stride: int, overlap: int
) -> DataFrame:
    """Collect ``points`` per ``node`` and ``block``, including the overlap with the next block."""
    time = col("time")
    primary_block = floor(col("time") / stride)
    block_ids = sequence(floor((time - overlap) / stride), primary_block)
    point = struct((time - col("block") * stride).cast("int").alias("place"), "value")
    return (
        points.withColumn("block", explode(block_ids))
        .groupBy("node", "block")
        .agg(collect_list(point).alias("points"))
    )


def _to_dense_matrix(blocks: pa.ListArray, size: int) -> np.ndarray:
    values = np.full((len(blocks), size), np.nan)
    points = blocks.flatten()
    rows = np.repeat(np.arange(len(blocks)), blocks.value_lengths().to_numpy())
    values[rows, points.field("place").to_numpy()] = points.field("value").to_numpy()
    return values


def _merge_moments(moments: DataFrame) -> DataFrame:
    matches = col("matches")
    window = Window.partitionBy(*PAIR_KEY, "lag")

    def mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(matches * mean).over(window) / F.sum(matches).over(window)

    def comoment(first: str, second: str) -> Column:
        return F.sum(col(f"sum_{first}{second}") + matches * col(first) * col(second))

    def has_variance(side: str) -> Column:
        return (F.max(f"sum_{side}{side}") > 0) | (
            F.min(f"mean_{side}") < F.max(f"mean_{side}")
        )

    correlation = try_divide(
        comoment("x", "y"), sqrt(comoment("x", "x") * comoment("y", "y"))
    )
    return (
        moments.withColumns({side: mean_offset(side) for side in "xy"})
        .groupBy(*PAIR_KEY, "lag")
        .agg(
            when(has_variance("x") & has_variance("y"), correlation).alias(
                "correlation"
            ),
            F.sum(matches).cast("bigint").alias("matches"),
        )
    )
