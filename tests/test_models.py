"""Tests comparing the models with brute-force fits and evaluating them on held-out data."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from riverstage.models.correction import forecast_correction
from riverstage.models.exceedance import next_day_exceedance
from riverstage.models.rating import rating_curves
from riverstage.models.regimes import station_regime_clusters
from riverstage.plans import sql_parts as sql
from riverstage.sources.tables import Tables
from tests.building import make_fact, facts, collect_rows, stations
from tests.comparing import assert_matches_sql, run_sql


@pytest.fixture(scope="module")
def network(spark, medium_data):
    tables = Tables(spark, str(medium_data))
    return tables.facts(), tables.stations()


def timestamp_at_hour(hour_offset: int, year: int = 2024) -> str:
    return str(datetime(year, 1, 1) + timedelta(hours=hour_offset))


def assert_least_squares(curves, pairs_by_code):
    assert [code for code, *_ in curves] == sorted(pairs_by_code)
    for code, *fitted in curves:
        level, discharge = np.array(pairs_by_code[code], dtype=float).T
        x = (level - level.mean()) / 100
        curve = np.polynomial.Polynomial.fit(x, discharge, 2)
        rmse = np.sqrt(np.mean((curve(x) - discharge) ** 2))
        expected = [len(x), level.mean(), *curve.convert().coef, rmse]
        assert fitted == pytest.approx(expected, rel=1e-8, abs=1e-9)


def test_rating_curves_match_least_squares_on_edge_cases():
    rng = random.Random(3)
    noisy_pairs = [
        (4000 + n, round(50 + n * n / 90 + rng.gauss(0, 2), 3)) for n in range(60)
    ]
    fittable_cases = {
        "exact": [(100 * n, 3 + n * n) for n in range(-15, 15)],
        "three levels": [(n % 3, n) for n in range(30)],
        "wild": [*noisy_pairs, (99999, 70)],
    }
    all_cases = {
        **fittable_cases,
        "too few": noisy_pairs[:29],
        "two levels": [(n % 2, n) for n in range(40)],
    }
    records = [
        make_fact(timestamp_at_hour(99), 1, quality_code=25),
        make_fact(timestamp_at_hour(99), 1, grootheid="Q"),
    ]
    for station_id, pairs in enumerate(all_cases.values(), 1):
        for n, (level, discharge) in enumerate([*pairs, (None, 5)]):
            records.append(make_fact(timestamp_at_hour(n), level, station_id))
            records.append(
                make_fact(timestamp_at_hour(n), discharge, station_id, grootheid="Q")
            )
    assert_least_squares(
        collect_rows(rating_curves(facts(*records), stations(*all_cases))),
        fittable_cases,
    )


def test_rating_curves_match_least_squares_on_gauge_network(network, medium_data):
    pairs_sql = f"""
        WITH {sql.LEVELS}, good AS (FROM measured WHERE quality_code = 0 AND value_cm IS NOT NULL)
        SELECT code, list([h.value_cm, q.value_cm]) AS pairs
        FROM good h JOIN good q USING (code, measured_at)
        WHERE h.grootheid = 'WATHTE' AND q.grootheid = 'Q'
        GROUP BY code HAVING count(*) >= 30 AND count(DISTINCT h.value_cm) >= 3"""
    pairs = {
        row["code"]: row["pairs"] for row in run_sql(pairs_sql, medium_data).to_pylist()
    }
    assert_least_squares(collect_rows(rating_curves(*network)), pairs)


def test_forecast_correction_is_fitted_on_training_period_only():
    def make_pair(timestamp, forecast, reading, station_id=1):
        forecast_fact = make_fact(
            timestamp, forecast, station_id, proces_type="verwachting"
        )
        return [forecast_fact, make_fact(timestamp, reading, station_id)]

    records = make_pair(timestamp_at_hour(0, 2025), 100, 211)
    for n in range(30):
        records += (
            make_pair(timestamp_at_hour(n), n, 2 * n + 10)
            + make_pair(timestamp_at_hour(n), 5, n, 2)
            + make_pair(timestamp_at_hour(n), n, n, 3)
        )
    result = collect_rows(
        forecast_correction(facts(*records), stations("a", "constant", "untested"))
    )
    assert result == [
        pytest.approx(("a", 30, 1, 2, 10, 111, 1)),
        pytest.approx(("untested", 30, 0, 1, 0, None, None), abs=1e-9),
    ]


def test_duplicate_timestamps_contribute_all_value_pairs():
    rng = random.Random(5)
    records = []
    pairs = {2024: [], 2025: []}
    for year, n in product(pairs, range(20)):
        xs = [4000 + n + rng.randrange(3) for _ in range(n % 4)]
        ys = [4000 + n * n // 20 + rng.randrange(3) for _ in range(n % 5)]
        pairs[year] += product(xs, ys)
        timestamp = timestamp_at_hour(n, year)
        for x in xs:
            records += [
                make_fact(timestamp, x),
                make_fact(timestamp, x, 2, proces_type="verwachting"),
            ]
        for y in ys:
            records += [
                make_fact(timestamp, y, grootheid="Q"),
                make_fact(timestamp, y, 2),
            ]
    network = facts(*records), stations("rated", "forecast")
    assert_least_squares(
        collect_rows(rating_curves(*network)), {"rated": pairs[2024] + pairs[2025]}
    )

    slope, intercept = np.polyfit(*np.transpose(pairs[2024]), 1)
    forecast, reading = np.transpose(pairs[2025])
    errors = [
        np.abs(predicted - reading).mean()
        for predicted in (forecast, intercept + slope * forecast)
    ]
    expected = ("forecast", *map(len, pairs.values()), slope, intercept, *errors)
    assert collect_rows(forecast_correction(*network)) == [
        pytest.approx(expected, abs=1e-7)
    ]


def test_models_avoid_cartesian_product_on_heavily_duplicated_timestamps():
    variants = [{}, {"grootheid": "Q"}, {"proces_type": "verwachting"}]
    count = 100_000
    base_df = facts(
        *[
            make_fact(timestamp_at_hour(0, year), 0, **overrides)
            for year in (2024, 2025)
            for overrides in variants
        ]
    )
    duplicates_df = base_df.withColumn("n", explode(sequence(lit(1), lit(count))))
    network = duplicates_df.withColumn(
        "value_cm", col("n").cast("decimal(18,3)")
    ), stations("a")
    mean = (count + 1) / 2
    scaled_variance = count**2 - 1
    expected_curve = (
        "a",
        2 * count**2,
        mean,
        mean,
        0,
        0,
        np.sqrt(scaled_variance / 12),
    )
    assert collect_rows(rating_curves(*network)) == [
        pytest.approx(expected_curve, abs=1e-6)
    ]
    expected_correction = (
        "a",
        count**2,
        count**2,
        0,
        mean,
        scaled_variance / (3 * count),
        count / 4,
    )
    assert collect_rows(forecast_correction(*network)) == [
        pytest.approx(expected_correction, abs=1e-6)
    ]


def test_next_day_exceedance_beats_base_rate_on_holdout_period(network, medium_data):
    samples_sql = f"""
        WITH {sql.LEVELS}, days AS (
            SELECT code, full_date, bool_or(value_cm > licht_verhoogd) AS exceeded
            FROM valued WHERE licht_verhoogd IS NOT NULL GROUP BY ALL)
        FROM days
        SEMI JOIN (SELECT code, full_date + 1 AS full_date FROM days) USING (code, full_date)"""
    scored_df = next_day_exceedance(*network)
    holdout_sql = f"{samples_sql} WHERE year(full_date) >= 2025"
    assert_matches_sql(scored_df.drop("probability"), holdout_sql, medium_data)

    base_rate = np.mean(
        run_sql(f"{samples_sql} WHERE year(full_date) < 2025", medium_data)["exceeded"]
    )
    outcome, probability = np.array(
        collect_rows(scored_df, "exceeded", "probability")
    ).T
    assert ((probability > 0) & (probability < 1)).all()
    assert np.mean((probability - outcome) ** 2) < 0.5 * np.mean(
        (base_rate - outcome) ** 2
    )


def test_same_day_readings_do_not_leak_into_exceedance_probability(network):
    facts_df, stations_df = network
    day = date(2025, 6, 1)
    flood_offset = when(col("date_id") >= 20250601, 5000).otherwise(0)
    flooded_df = facts_df.withColumn("value_cm", col("value_cm") + flood_offset)
    baseline_df, perturbed_df = (
        next_day_exceedance(df, stations_df).filter(col("full_date") == day)
        for df in (facts_df, flooded_df)
    )
    assert collect_rows(baseline_df, "code", "probability") == collect_rows(
        perturbed_df, "code", "probability"
    )
    assert collect_rows(baseline_df, "exceeded") != collect_rows(
        perturbed_df, "exceeded"
    )


def test_exceedance_probability_is_one_half_without_training_data():
    facts_df = facts(
        make_fact("2025-01-01", 1),
        make_fact("2025-01-02", 9),
        make_fact("2025-01-04", 9),
    )
    scored_df = next_day_exceedance(
        facts_df, stations({"code": "a", "licht_verhoogd": 5})
    )
    assert collect_rows(scored_df) == [("a", "2025-01-02", True, 0.5)]


def test_regime_clusters_converge_and_are_independent_of_partitioning(
    network, medium_data
):
    monthly_means_sql = f"""
        WITH {sql.LEVELS}
        SELECT code, list(level ORDER BY month) AS means
        FROM (SELECT code, month(full_date) AS month, avg(value_cm) AS level
              FROM valued GROUP BY 1, 2)
        GROUP BY code HAVING count(*) = 12 AND min(level) < max(level)"""
    means = {
        r["code"]: np.array(r["means"])
        for r in run_sql(monthly_means_sql, medium_data).to_pylist()
    }
    profiles = {
        code: (levels - levels.mean()) / levels.std() for code, levels in means.items()
    }
    facts_df, stations_df = network
    result = collect_rows(station_regime_clusters(facts_df, stations_df))
    assert result == collect_rows(
        station_regime_clusters(facts_df.repartition(5), stations_df)
    )
    assert [code for code, *_ in result] == sorted(profiles)

    members = defaultdict(list)
    for code, _, cluster, _ in result:
        members[cluster].append(profiles[code])
    assert sorted(members) == [0, 1, 2, 3]
    centroids = np.array([np.mean(members[cluster], axis=0) for cluster in range(4)])
    for code, peak_month, cluster, distance in result:
        distances = np.linalg.norm(centroids - profiles[code], axis=1)
        assert peak_month == means[code].argmax() + 1
        assert distance == pytest.approx(distances[cluster], abs=1e-8)
        assert distance <= distances.min() + 0.008


def test_regime_clusters_are_invariant_to_offset_and_scale():
    monthly_levels = {
        "low": [month % 6 for month in range(12)],
        "high": [900 + 40 * (month % 6) for month in range(12)],
        "opposite": [-(month % 6) for month in range(12)],
        "flat": [0.1] * 12,
        "incomplete": [*range(11), None],
    }
    records = [
        make_fact(f"2024-{month:02d}-{day:02d}", level, station_id)
        for station_id, levels in enumerate(monthly_levels.values(), 1)
        for month, level in enumerate(levels, 1)
        for day in range(1, month + 1)
    ]
    high, low, opposite = collect_rows(
        station_regime_clusters(facts(*records), stations(*monthly_levels))
    )
    assert high[1:] == low[1:] == (6, low[2], 0)
    assert opposite[1:] == (1, 1 - low[2], 0)
