"""Tests for dashboard refresh, station retirement and star schema export, with crash recovery."""

import csv
import json
from datetime import date
from pathlib import Path

import duckdb
import pytest
from riverstage.jobs.daily_summary import refresh_daily_summary
from riverstage.jobs.dimensions import seed_stations
from riverstage.jobs.findings import CheckFailed
from riverstage.jobs.publish import build_dashboard
from riverstage.jobs.refresh import refresh_dashboard
from riverstage.jobs.retire import retire_stations
from riverstage.sources.schemas import POLLED_READINGS_SCHEMA
from riverstage.sources.warehouse import Warehouse
from tests.building import (
    make_fact,
    facts,
    make_polled_reading,
    registry,
    collect_rows,
    stations,
    table,
)
from tests.stopping import crash_after_commit, crash_before_commit
from tests.watching import partitions_written, unreadable

BUILD_DATE = date(2026, 4, 1)


@pytest.fixture
def filled(warehouse) -> Warehouse:
    warehouse.station_table.append(stations({"code": "a", "licht_verhoogd": 100}, "b"))
    station_a_facts = (
        make_fact("2023-05-01", 120),
        make_fact("2023-06-01", 60),
        make_fact("2026-03-01", 90),
    )
    other_facts = (
        make_fact("2026-03-01", None, 2),
        make_fact("2026-03-02", 5, 2),
        make_fact("2026-03-01", 7, 9),
    )
    warehouse.append_facts(facts(*station_a_facts, *other_facts))
    return warehouse


@pytest.fixture
def aside(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "aside"))


def make_snapshot(*readings):
    return table(
        POLLED_READINGS_SCHEMA,
        [{**reading, "row_id": n} for n, reading in enumerate(readings)],
    )


def assert_matches_full_rebuild(warehouse: Warehouse, site_dir: Path) -> None:
    build_dashboard(warehouse, BUILD_DATE, f"{site_dir}-fresh")
    assert (site_dir / "dashboard.json").read_text() == Path(
        f"{site_dir}-fresh/dashboard.json"
    ).read_text()


def test_refresh_skips_unchanged_months_and_does_not_double_count(filled, tmp_path):
    site_dir = tmp_path / "site"
    assert (
        collect_rows(
            refresh_dashboard(make_snapshot(), filled, BUILD_DATE, str(site_dir))
        )
        == []
    )
    snapshot_df = make_snapshot(
        make_polled_reading("2026-03-01", 500.0),
        make_polled_reading("2026-03-02", 110.0),
        make_polled_reading("2026-04-01", None, "b"),
        make_polled_reading("2026-04-01", 1.0, "unknown"),
    )
    with unreadable(filled.location, "month=2023*"):
        with crash_before_commit("station_months"):
            refresh_dashboard(snapshot_df, filled, BUILD_DATE, str(site_dir))
        assert (
            json.loads((site_dir / "dashboard.json").read_text())["summary"][
                "total_stations"
            ]
            == 2
        )
        changes = refresh_dashboard(snapshot_df, filled, BUILD_DATE, str(site_dir))
    assert collect_rows(changes) == [
        ("station_summary", "a", "all", "avg", 90, 95),
        ("threshold_days", "a", "2026", "days", None, 1),
        ("water_levels", "a", "2026-03", "avg", 90, 100),
        ("water_levels", "a", "2026-03", "max", 90, 110),
        ("water_levels", "b", "2026-04", "avg", None, None),
        ("water_levels", "b", "2026-04", "max", None, None),
    ]
    assert collect_rows(filled.quarantined("polled_readings"), "reason") == [
        ("unknown_station",)
    ]
    assert_matches_full_rebuild(filled, site_dir)

    filled.station_table.replace(stations({"code": "a", "licht_verhoogd": 50}))
    with unreadable(filled.location, "month=*"):
        assert (
            collect_rows(
                refresh_dashboard(make_snapshot(), filled, BUILD_DATE, str(site_dir))
            )
            == []
        )
    assert_matches_full_rebuild(filled, site_dir)


def test_retirement_recovers_from_crash_after_each_step_and_does_not_reuse_ids(
    filled, aside
):
    original_facts = collect_rows(filled.facts())
    refresh_daily_summary(filled)
    with partitions_written(filled.location) as written:
        for table_path in ("aside/fact_measurements", "warehouse/fact_measurements"):
            with crash_after_commit(table_path):
                retire_stations(registry("a", "B"), filled, aside)
            assert (
                collect_rows(filled.facts().union(aside.facts()).distinct())
                == original_facts
            )
            assert filled.stations().count() == 2
        results = [
            collect_rows(retire_stations(registry("a", "B"), filled, aside))
            for _ in range(2)
        ]
    assert written == {"fact_measurements/month=202603"}
    assert results[0] == results[1]
    assert results[0] == [
        (1, "a", False, 3, 0, 270, "2026-03-01 00:00"),
        (2, "b", True, 0, 2, 5, "2026-03-02 00:00"),
        (9, None, False, 1, 0, 7, "2026-03-01 00:00"),
    ]
    summary = refresh_daily_summary(filled)
    assert collect_rows(summary, "station_id", "new_readings") == [(1, 0)] * 3 + [
        (9, 0)
    ]
    assert collect_rows(seed_stations(registry("c"), filled), "station_id", "code") == [
        (1, "a"),
        (3, "c"),
    ]


def test_retirement_requires_matching_registry_and_verified_copy(
    filled, aside, monkeypatch
):
    assert (
        retire_stations(registry("elsewhere"), filled, aside).filter("retired").count()
        == 0
    )
    with pytest.raises(CheckFailed, match="folder of their own"):
        retire_stations(registry("a"), filled, filled)
    original_append = aside.append_facts
    monkeypatch.setattr(
        aside, "append_facts", lambda df: original_append(df.fillna({"value_cm": 0}))
    )
    with pytest.raises(CheckFailed, match="differ"):
        retire_stations(registry("a"), filled, aside)
    assert (filled.facts().count(), filled.stations().count()) == (6, 2)
