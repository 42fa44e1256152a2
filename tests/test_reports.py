"""Tests for report rules on small inputs, and for reports that have no SQL equivalent."""

import json
import random
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from riverstage.reports import alarms, levels, network, quality, snapshots, thresholds
from riverstage.reports.documents import profile_documents
from riverstage.reports.rollups import summarise_daily_levels
from riverstage.reports.warehouse import filter_trailing_window
from riverstage.sources import schemas
from riverstage.sources.tables import Tables
from tests.building import (
    make_fact,
    facts,
    make_polled_reading,
    collect_rows,
    stations,
    table,
)


def test_yoy_delta_is_null_after_missing_year():
    readings = facts(
        make_fact("2023-01-01", 1),
        make_fact("2025-01-01", 2),
        make_fact("2026-01-01", 4.5),
    )
    deltas = levels.compute_yoy_avg_delta(readings, stations("a"))
    assert collect_rows(deltas, "year", "delta_cm") == [
        (2023, None),
        (2025, None),
        (2026, 2.5),
    ]


def test_level_cube_supports_custom_grouping_columns():
    readings = facts(make_fact("2024-01-01", 1), make_fact("2024-01-01", None, 2))
    assert collect_rows(
        levels.build_level_cube(readings, stations("a", "b"), by=["code"])
    ) == [
        ("code", "a", 1, 1, 1),
        ("code", "b", None, None, 1),
        ("total", None, 1, 1, 2),
    ]


def test_alarm_days_and_yoy_delta_grouped_by_river():
    stations_df = stations(*[{"code": code, "river": "Wend"} for code in "ab"])
    readings = facts(
        make_fact("2023-01-01", 4),
        make_fact("2024-01-01", 10),
        make_fact("2024-01-01", 20, 2),
    )
    alarm_levels = table(
        schemas.ALARM_LEVELS_SCHEMA, [(code, "yellow", None, 10) for code in "ab"]
    )
    alarm_days_df = alarms.alarm_days(
        summarise_daily_levels(readings), stations_df, alarm_levels, by=["river"]
    )
    assert collect_rows(alarm_days_df) == [("Wend", 1, None)]
    deltas = levels.compute_yoy_avg_delta(readings, stations_df, by=["river"])
    assert collect_rows(deltas, "year", "delta_cm") == [(2023, None), (2024, 11)]


def test_trailing_window_bounds_are_inclusive():
    timestamps = [
        "2024-03-08 11:59",
        "2024-03-08 12:00",
        "2024-03-11 12:00",
        "2024-03-11 12:01",
    ]
    as_of = datetime(2024, 3, 11, 12, tzinfo=UTC)
    filtered_df = filter_trailing_window(
        facts(*[make_fact(ts, 1) for ts in timestamps]), as_of, days=3
    )
    assert collect_rows(filtered_df, "id") == [(2,), (3,)]


def test_flood_episode_spans_year_boundary_and_ends_on_day_without_readings():
    values_by_ts = {
        "2023-12-31": 120,
        "2024-01-01 06:00": 120,
        "2024-01-01 07:00": 0,
        "2024-01-03": 101,
    }
    readings = facts(*[make_fact(ts, value) for ts, value in values_by_ts.items()])
    episodes = thresholds.find_flood_episodes(
        readings, stations({"code": "a", "licht_verhoogd": 100})
    )
    assert collect_rows(episodes.drop("code")) == [
        ("2023-12-31", "2024-01-01", 2, 120, "2023-12-31 00:00"),
        ("2024-01-03", "2024-01-03", 1, 101, "2024-01-03 00:00"),
    ]


def test_winter_threshold_overrides_year_round_threshold():
    alarm_levels = table(
        schemas.ALARM_LEVELS_SCHEMA,
        [("a", "yellow", None, 100), ("a", "yellow", "winter", 130)],
    )
    readings = facts(make_fact("2024-03-31 23:59", 100), make_fact("2024-04-01", 100))
    labelled_df = alarms.alarm_level(readings, stations("a"), alarm_levels)
    assert collect_rows(labelled_df, "id", "alarm", "threshold_cm") == [
        (1, "none", None),
        (2, "yellow", 100),
    ]


def test_gap_is_not_split_by_day_boundaries_or_null_values():
    values_by_ts = {
        "2023-12-31 23:40": 1,
        "2023-12-31 23:50": 1,
        "2024-01-01": None,
        "2024-01-02": 1,
    }
    gaps = quality.find_reading_gaps(
        facts(*[make_fact(ts, value) for ts, value in values_by_ts.items()])
    )
    assert collect_rows(gaps, "gap_start", "missing_slots") == [
        ("2023-12-31 23:50", 144)
    ]


def test_step_change_is_not_flagged_as_spike():
    values = [100, 300, 102, 300, 300, 300]
    readings = facts(
        *[make_fact(f"2024-01-01 00:{n}0", value) for n, value in enumerate(values)]
    )
    assert collect_rows(
        quality.detect_level_spikes(readings), "id", "deviation_cm"
    ) == [(2, 199), (3, -198)]


def test_propagation_lag_matches_offset_of_shifted_series():
    rng = random.Random(2)
    hours = [f"2024-01-0{1 + n // 24} {n % 24:02d}:00" for n in range(90)]
    values = [rng.randrange(500) for _ in hours]
    upstream = [make_fact(ts, level) for ts, level in zip(hours, values, strict=True)]
    downstream = [
        make_fact(ts, 2 * level, 2)
        for ts, level in zip(hours[24:], values[:-24], strict=True)
    ]
    links = table(schemas.STATION_LINKS_SCHEMA, [("a", "b"), ("a", "b"), ("a", "a")])
    lags = network.estimate_propagation_lag(
        facts(*upstream, *downstream), stations("a", "b"), links
    )
    assert collect_rows(lags) == [("a", "b", 24, pytest.approx(1), 66)]


def test_finds_nearby_stations_across_pole_and_antimeridian():
    polar = [("n1", 89.99, 0), ("n2", 89.99, 180)]
    pacific = [("e", 0, 179.98), ("w", 0, -179.98), ("far", 0, 179)]
    stations_df = stations(
        *[dict(zip(("code", "lat", "lon"), location)) for location in polar + pacific]
    )
    assert collect_rows(
        network.find_nearby_stations(stations_df), "code_a", "code_b"
    ) == [("e", "w"), ("n1", "n2")]


def test_dense_station_cluster_returns_each_pair_once():
    clustered_stations = [
        {"code": f"s{n}", "lat": 52 + n % 3 / 100, "lon": 5} for n in range(250)
    ]
    pairs = collect_rows(
        network.find_nearby_stations(stations(*clustered_stations)), "code_a", "code_b"
    )
    assert len(pairs) == len(set(pairs)) == 250 * 249 // 2


def test_document_profiles_match_stdlib_json(spark, medium_data):
    # These edge cases are synthetic documents written for this test.
    edge_cases = [
        '{"a": [1], "a": [null, 2], "": [], "text": "[1]", "none": null, "a.b": ["q\\"é"]}',
        '{"nested": [{"x": 1, "x": [2.50]}], "object": {"list": [1]}}',
        '{"a": [1]} trailing',
        '[{"a": [1]}]',
        "{}",
    ]
    pages = Tables(spark, str(medium_data)).location_pages()
    bodies = edge_cases + [body for (body,) in collect_rows(pages, "body")]
    expected = {}
    for page_no, body in enumerate(bodies):
        try:
            members = json.loads(body).items()
        except (AttributeError, TypeError, ValueError):
            continue
        for key, value in members:
            is_list = isinstance(value, list)
            expected[page_no, key] = (
                (True, len(value), value[:1]) if is_list else (False, None, [])
            )

    profile = collect_rows(
        profile_documents(table(schemas.LOCATION_PAGES_SCHEMA, enumerate(bodies)))
    )
    assert len(profile) == len(expected)
    for page_no, key, is_list, length, first_item in profile:
        assert (
            is_list,
            length,
            [json.loads(first_item)] if first_item else [],
        ) == expected[page_no, key]


def test_approximate_percentiles_are_observed_values_within_rank_tolerance(spark):
    values = ((col("id") * col("id")) % 100_003 / 7).cast("decimal(18,3)")
    skewed_df = spark.range(200_000, numPartitions=16).select(
        when(col("id") < 3, 2).otherwise(1).alias("station_id"),
        when(col("id") != 1, values).alias("value_cm"),
        lit("WATHTE").alias("grootheid"),
        lit("meting").alias("proces_type"),
    )
    estimates = collect_rows(
        levels.estimate_level_percentiles(skewed_df, stations("a", "b", "idle"))
    )
    assert len(estimates) == 2
    for station_id, (_, count, *percentiles) in enumerate(estimates, 1):
        station_readings = skewed_df.filter(col("station_id") == station_id).dropna()
        sorted_values = [
            value for (value,) in collect_rows(station_readings, "value_cm")
        ]
        assert count == len(sorted_values)
        for quantile, estimate in zip((0.05, 0.5, 0.9, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(sorted_values, estimate) + 1,
                bisect_right(sorted_values, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= count / 1000 + 1
            )


def test_distinct_reading_estimate_ignores_duplicates_and_utc_offset():
    def make_poll(polled_at, station_numbers, ts_text):
        return [
            make_polled_reading(
                polled_at, 1.0, f"s{n}", polled_at=polled_at, ts_text=ts_text
            )
            for n in station_numbers
        ]

    polled_df = table(
        schemas.POLLED_READINGS_SCHEMA,
        [
            *make_poll("2026-03-01", range(20_000), "2026-02-28T12:00:00Z"),
            *make_poll(
                "2026-03-04", range(15_000, 30_000), "2026-02-28T13:00:00+01:00"
            ),
            *make_poll("2026-03-07", [1, 1, 1], "2026-02-28T12:00:00Z"),
            *make_poll("2026-03-10", [1], "unknown"),
        ],
    )
    estimates = [
        row[1:] for row in collect_rows(snapshots.estimate_distinct_readings(polled_df))
    ]
    exact_counts = [(20_000, 20_000, 20_000), (15_000, 15_000, 30_000), (3, 1, 30_000)]
    assert estimates == [pytest.approx(row, rel=0.03) for row in exact_counts]
