"""Tests for published archive CSV files, the cleaned level series and new-station proposals."""

import csv
import math
import random

import pytest

from riverstage.ingest.archive import parse_archive
from riverstage.jobs.backfill import (
    backfill_discharge,
    backfill_levels,
    weekly_snapshot,
)
from riverstage.jobs.publish import publish_clean_levels
from riverstage.jobs.publish_archive import publish_archive
from riverstage.operators.nearest import nearest_places
from riverstage.reports.clean_series import clean_levels
from riverstage.sources.commits import CommitLog
from riverstage.sources.csv_files import read_archive_lines
from tests.awkward_data import CSV_HEADER
from tests.building import (
    make_fact,
    facts,
    registry,
    make_response,
    responses,
    collect_rows,
    series,
    table,
)


def read_published_values(output_dir) -> dict[str, list[str]]:
    """Return each published file's values keyed by path, without using riverstage's readers."""
    values = {}
    with (output_dir / "published/manifest.csv").open(encoding="utf-8") as manifest:
        for entry in csv.DictReader(manifest):
            header, *lines = (
                (output_dir / "published" / entry["path"])
                .read_text("utf-8")
                .splitlines()
            )
            assert (header, len(lines)) == (CSV_HEADER, int(entry["row_count"]))
            values[entry["path"]] = [fields[2] for fields in csv.reader(lines)]
    return values


def make_poll_response(code, end, *values):
    points = series(*[("2026-04-10", value) for value in values])
    return make_response(code, points, run_kind="poll", period_end=end)


def make_yearly_response(code, value, year=2024):
    return make_response(code, series((f"{year}-01-01", value)), year=year)


def test_republishing_keeps_paths_stable_and_replaces_only_rewritten_files(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    registry_df = registry("a", "b")
    yearly_responses = [
        make_yearly_response("a", 2),
        make_yearly_response("a", 1, 2023),
        make_yearly_response("b", 3),
    ]
    responses_df = responses(
        *yearly_responses, make_poll_response("a", "2026-04-15", 4)
    )
    backfill_levels(responses_df, registry_df, output_dir)
    weekly_snapshot(responses_df, registry_df, output_dir)
    assert collect_rows(publish_archive(spark, output_dir).drop("path")) == [
        ("level", "a_3y.csv", "a", 2, 2),
        ("level", "b_3y.csv", "b", 1, 3),
        ("snapshot", "water_levels_7days_2026-04-15.csv", None, 1, 4),
    ]
    original_inode = (tmp_path / "published/a_3y.csv").stat().st_ino

    rerun_df = responses(
        make_yearly_response("b", 5), make_poll_response("a", "2026-04-15 12:00")
    )
    backfill_levels(rerun_df, registry_df, output_dir)
    weekly_snapshot(rerun_df, registry_df, output_dir)
    publish_archive(spark, output_dir)
    assert read_published_values(tmp_path) == {
        "a_3y.csv": ["1.0", "2.0"],
        "b_3y.csv": ["5.0"],
    }
    assert (tmp_path / "published/a_3y.csv").stat().st_ino == original_inode
    assert (
        tmp_path / "published/water_levels_7days_2026-04-15.csv"
    ).read_text() == f"{CSV_HEADER}\n"


def test_published_files_round_trip_for_any_station_code(spark, tmp_path):
    output_dir = tmp_path / "an output"
    codes = ["../up: 1+1=2%", "_hidden", "z_debiet"]
    discharge_response = make_response(
        "z", series(("2024-01-01", 9), datum="NVT"), grootheid="Q"
    )
    responses_df = responses(
        *[make_yearly_response(code, n) for n, code in enumerate(codes)],
        discharge_response,
    )
    for backfill in (backfill_levels, backfill_discharge):
        backfill(responses_df, registry(*codes), str(output_dir))
    publish_archive(spark, str(output_dir))
    assert len(read_published_values(output_dir)) == 4
    raw_df = parse_archive(
        read_archive_lines(spark, f"{output_dir}/published"), trust_station_cell=True
    )
    assert collect_rows(raw_df, "value_cm", "station_code", "file_name") == [
        *[(f"{n}.0", code, f"{code}_3y.csv") for n, code in enumerate(codes)],
        ("9.0", "z", "z_debiet_3y.csv"),
    ]


def test_spikes_and_suspect_readings_are_interpolated_across_midnight():
    readings_df = facts(
        make_fact("2024-01-01 23:40", -0.001),
        make_fact("2024-01-01 23:40", 500),
        make_fact("2024-01-01 23:50", 7, quality_code=None),
        make_fact("2024-01-02 00:00", 57.001),
        make_fact("2024-01-02 00:20", -0.003),
        make_fact("2024-01-02 01:20:01", 900),
        make_fact("2024-01-02 03:00", 0),
        make_fact("2024-01-02 03:05", 50),
        make_fact("2024-01-02 03:15", 0),
    )
    assert collect_rows(clean_levels(readings_df).drop("station_id")) == [
        ("2024-01-01 23:40", -0.001, False),
        ("2024-01-01 23:50", -0.002, True),
        ("2024-01-02 00:00", -0.002, True),
        ("2024-01-02 00:10", -0.003, True),
        ("2024-01-02 00:20", -0.003, False),
        ("2024-01-02 03:00", 0, False),
        ("2024-01-02 03:10", 25, True),
    ]


def test_rerun_with_larger_max_gap_overwrites_clean_series(spark, warehouse, tmp_path):
    warehouse.append_facts(
        facts(make_fact("2024-01-01", 0), make_fact("2024-01-03", 288))
    )
    assert publish_clean_levels(warehouse, str(tmp_path)).count() == 2
    publish_clean_levels(warehouse, str(tmp_path), max_gap_seconds=2 * 86400)
    latest_commit = CommitLog(spark, f"{tmp_path}/clean_levels").newest()
    assert collect_rows(spark.read.parquet(latest_commit.folder), "level_cm") == [
        (n,) for n in range(289)
    ]


def test_nearest_places_match_brute_force_at_any_distance():
    rng = random.Random(0)

    def make_random_points(prefix, count, max_offset):
        coordinates = [
            [rng.uniform(-max_offset, max_offset) for _ in range(2)]
            for _ in range(count)
        ]
        return [
            (f"{prefix}{n}", lat, 180 - 2 * lon % 360)
            for n, (lat, lon) in enumerate(coordinates)
        ]

    def haversine_km(point, place):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point[1:], *place[1:]))
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
        )

    places = make_random_points("wide", 60, 20) + make_random_points("dense", 200, 0.05)
    places += [("east", 80.0, 1.0), ("West", 80.0, -1.0)]
    points = (
        make_random_points("p", 100, 90)
        + make_random_points("q", 100, 0.1)
        + [("between", 80.0, 0.0)]
    )
    schema = "code STRING, lat DOUBLE, lon DOUBLE"
    null_lat_rows = [("unplaced", None, 1.0)]
    actual = collect_rows(
        nearest_places(
            table(schema, points + null_lat_rows), table(schema, places + null_lat_rows)
        )
    )
    for point, (code, nearest, distance) in zip(sorted(points), actual, strict=True):
        expected = min(
            (round(haversine_km(point, place), 6), place[0]) for place in places
        )
        assert (code, nearest) == (point[0], expected[1])
        assert distance == pytest.approx(expected[0], abs=1e-6)
