"""Tests comparing pairwise statistics and lagged correlations with brute-force results."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from riverstage.operators.correlation import lagged_correlations
from riverstage.operators.pairs import paired_differences
from riverstage.reports.forecasts import (
    compute_forecast_accuracy,
    compute_forecast_errors,
)
from tests.building import make_fact, facts, collect_rows, stations, table


def test_partial_aggregates_combine_to_all_pairs_statistics():
    rng = random.Random(0)
    values = [None, -2.5, 0, 0.125, 3, 10**9]
    rows = [(rng.randrange(60), rng.choice(values), n % 3 == 0) for n in range(400)]
    source_df = table(
        "key INT, value DECIMAL(18,3), is_left BOOLEAN", rows
    ).repartition(3)
    sums = [F.sum(name) for name in ("pairs", "total", "absolute", "squared")]
    partials_df = paired_differences(source_df, ["key"], "value", col("is_left"))
    actual = collect_rows(
        partials_df.groupBy("key").agg(*sums, F.min("lowest"), F.max("highest"))
    )

    def get_values(key: int, is_left: bool) -> list[float]:
        return [
            row[1] for row in rows if row[::2] == (key, is_left) and row[1] is not None
        ]

    expected = []
    for key in range(60):
        if diffs := [
            left - right
            for left, right in product(get_values(key, True), get_values(key, False))
        ]:
            sum_of_squares = pytest.approx(sum(diff**2 for diff in diffs), rel=1e-12)
            stats = (
                len(diffs),
                sum(diffs),
                sum(map(abs, diffs)),
                sum_of_squares,
                min(diffs),
                max(diffs),
            )
            expected.append((key, *stats))
    assert actual == expected


@pytest.mark.parametrize("distinct_values", [1, 100_000])
def test_forecast_errors_avoid_cartesian_product_on_heavily_duplicated_keys(
    distinct_values,
):
    base_df = facts(
        make_fact("2024-01-01", 0),
        make_fact("2024-01-01", 0, proces_type="verwachting"),
    )
    duplicates_df = base_df.withColumn("n", explode(sequence(lit(1), lit(100_000))))
    duplicates_df = duplicates_df.withColumn(
        "value_cm", (col("n") % distinct_values).cast("decimal(18,3)")
    )
    assert compute_forecast_errors(duplicates_df).count() == distinct_values
    ((*_, pair_count, bias, mae, rmse),) = collect_rows(
        compute_forecast_accuracy(duplicates_df, stations("a"))
    )
    scaled_variance = distinct_values**2 - 1
    assert (pair_count, bias) == (10**10, 0)
    assert (mae, rmse) == pytest.approx(
        (scaled_variance / (3 * distinct_values), math.sqrt(scaled_variance / 6))
    )


@pytest.mark.parametrize("max_lag", [0, 24, 300])
def test_lagged_correlations_match_brute_force(max_lag):
    rng = np.random.default_rng(0)
    times = np.arange(-1500, 1500)
    river_levels = 4000 + rng.normal(size=len(times)).cumsum()
    series = {
        "river": np.where(rng.random(len(times)) < 0.8, river_levels, np.nan),
        "later": np.where(times % 900 < 700, np.roll(river_levels, 7), np.nan),
        "daily": np.where(times % 24 == 0, river_levels, np.nan),
        "mostly flat": np.where(times % 24 == 5, river_levels, 0.1),
        "steps": 0.1 * (times // (1024 - max_lag)),
        "wild": np.where(times % 480 == 1, 1e9, river_levels / 1000),
    }
    pairs = [
        ("river", "later"),
        ("daily", "mostly flat"),
        ("daily", "wild"),
        ("steps", "daily"),
    ]
    pairs += [("daily", "daily"), ("wild", "river")]
    points = [
        (name, time, value)
        for name, values in series.items()
        for time, value in zip(times.tolist(), values.tolist(), strict=True)
        if not math.isnan(value)
    ]
    links_df = table("origin STRING, target STRING", [*pairs, ("river", "unknown")])
    points_df = table("node STRING, time LONG, value DOUBLE", points)
    result_df = lagged_correlations(points_df, links_df, max_lag)

    expected = []
    for (origin, target), lag in product(sorted(pairs), range(max_lag + 1)):
        aligned = np.stack([series[origin][: len(times) - lag], series[target][lag:]])
        aligned = aligned[:, ~np.isnan(aligned).any(axis=0)]
        if aligned.size:
            has_variance = np.ptp(aligned, axis=1).all()
            correlation = (
                pytest.approx(np.corrcoef(aligned)[0, 1], abs=1e-11)
                if has_variance
                else None
            )
            expected.append((origin, target, lag, correlation, aligned.shape[1]))
    assert collect_rows(result_df) == expected
