import json
from datetime import date

import pytest

from riverstage.domain import Period
from riverstage.jobs.dimensions import (
    add_coordinates,
    load_thresholds,
    seed_dates,
    seed_stations,
    validate_registry,
)
from riverstage.jobs.findings import CheckFailed
from riverstage.sources.schemas import LOCATION_PAGES_SCHEMA, THRESHOLD_REGISTRY_SCHEMA
from tests.building import registry, collect_rows, stations, table
from tests.reading import read_report_column


def make_location_page(*locations):
    entries = [dict(zip(("Code", "Lat", "Lon"), location)) for location in locations]
    return table(LOCATION_PAGES_SCHEMA, [(1, json.dumps({"LocatieLijst": entries}))])


def test_validate_registry_logs_entry_count_and_result(caplog):
    caplog.set_level("INFO", "riverstage")
    assert collect_rows(validate_registry(registry("a", ("b", " ", "Wend")))) == []
    assert "2 entries, and all are complete" in caplog.text
    assert collect_rows(validate_registry(registry((None, "", "Wend")))) == [
        (1, "code", "???"),
        (1, "name", "???"),
    ]
    assert "1 entries, and not all are complete" in caplog.text


def test_seed_stations_keeps_existing_rows_and_assigns_ids_in_registry_order(warehouse):
    warehouse.station_table.append(stations({"code": "old", "station_id": 7, "lat": 1}))
    registry_df = registry(
        ("z", None, "Wend"), "y", ("old", "Renamed", "Wend"), "z", "y"
    )
    assert collect_rows(
        seed_stations(registry_df, warehouse).filter("inserted"), "code"
    ) == [("y",), ("z",)]
    assert collect_rows(seed_stations(registry_df, warehouse).filter("inserted")) == []
    assert len(warehouse.station_table.history()) == 2
    assert collect_rows(warehouse.stations(), "station_id", "code", "name", "lat") == [
        (7, "old", "old", 1),
        (8, "y", "Y", None),
        (9, "z", "Z", None),
    ]
    assert collect_rows(warehouse.quarantined("registry_entries")) == [(1, "name", "z")]


def test_seed_dates_adds_missing_dates_without_duplicates(warehouse):
    seed_dates(warehouse, Period(date(2023, 1, 1), date(2023, 6, 30)))
    seed_dates(warehouse)
    date_rows = collect_rows(seed_dates(warehouse))
    assert len(date_rows) == 1461
    assert date_rows[0] == (20230101, "2023-01-01", 2023, 1, 52, 7, "winter")


def test_load_thresholds_nulls_omitted_thresholds_and_preserves_other_columns(
    warehouse, caplog
):
    initial_values = {"verlaagd": 1, "hoogwater": 9, "lat": 5}
    warehouse.station_table.append(
        stations({"code": "a", **initial_values}, {"code": "b", **initial_values})
    )
    thresholds_df = table(
        THRESHOLD_REGISTRY_SCHEMA, [{"code": "a", "verlaagd": -2.5}, {"code": "B"}]
    )
    for _ in range(2):
        load_thresholds(thresholds_df, warehouse)
        assert collect_rows(warehouse.stations(), "code", *initial_values) == [
            ("a", -2.5, None, 5),
            ("b", 1, 9, 5),
        ]
    assert "1 threshold codes match no station" in caplog.text


def test_adds_missing_columns_to_legacy_station_dimension(warehouse):
    legacy_df = stations("a").select("station_id", "code", "name", "river", "region")
    legacy_df.write.parquet(f"{warehouse.location}/dim_station.parquet")
    load_thresholds(
        table(THRESHOLD_REGISTRY_SCHEMA, [{"code": "a", "hoogwater": 3}]), warehouse
    )
    add_coordinates(make_location_page(("a", 1, 2)), registry("a"), warehouse)
    assert collect_rows(warehouse.stations(), "name", "hoogwater", "lon") == [
        ("a", 3, 2)
    ]


def test_add_coordinates_uses_last_complete_location_per_registered_code(
    warehouse, caplog
):
    warehouse.station_table.append(stations("a", {"code": "unlisted", "lat": 9}))
    locations_df = make_location_page(
        ("a", 1, 1),
        ("a", 51.0000005, -4.0000005),
        ("a", 3),
        ("unlisted", 4, 4),
        ("new", 5, 5),
    )
    add_coordinates(locations_df, registry("a", "new", "lost"), warehouse)
    assert collect_rows(warehouse.stations(), "code", "lat", "lon") == [
        ("a", 51.000001, -4.000001),
        ("unlisted", 9, None),
    ]
    assert "1 listed codes have no coordinates" in caplog.text
    assert "1 located codes match no station" in caplog.text


def test_reports_include_all_unmatched_codes(warehouse):
    unlocated_codes, located_codes = (
        [f"{prefix} {n:02d}" for n in range(25)] for prefix in ("lost", "located")
    )
    load_thresholds(table(THRESHOLD_REGISTRY_SCHEMA, zip(unlocated_codes)), warehouse)
    add_coordinates(
        make_location_page(*[(code, 1, 1) for code in located_codes]),
        registry(*unlocated_codes, *located_codes),
        warehouse,
    )
    assert (
        read_report_column(warehouse.location, "thresholds_without_station", "code")
        == unlocated_codes
    )
    assert (
        read_report_column(warehouse.location, "no_coordinates", "code")
        == unlocated_codes
    )
    assert (
        read_report_column(warehouse.location, "coordinates_without_station", "code")
        == located_codes
    )


def test_add_coordinates_raises_without_writing_when_no_locations_match(warehouse):
    with pytest.raises(CheckFailed):
        add_coordinates(make_location_page(("A", 1, 1)), registry("a"), warehouse)
    assert warehouse.station_table.history() == []
