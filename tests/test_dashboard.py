import json
from datetime import date
from pathlib import Path

import pytest

from riverstage.jobs.publish import build_dashboard, export_wide_facts
from riverstage.reports import charts
from riverstage.reports.dashboard import dashboard_entries, payload_sizes
from riverstage.reports.rollups import summarise_daily_levels
from riverstage.sources.commits import CommitLog
from tests.building import make_fact, facts, collect_rows, stations

BUILD_DATE = date(2026, 4, 20)


def make_station_entry(code, **fields):
    name, river = {"a": ("Ëiland", None), "b": ("Quay", "Wend")}[code]
    return {"name": name, "river": river, "code": code, **fields}


EXPECTED_PAYLOAD = {
    "summary": {
        "total_stations": 2,
        "total_rivers": 1,
        "total_measurements": 3,
        "data_from": "2023-12-31",
        "data_to": "2024-02-01",
    },
    "water_levels": [
        make_station_entry("b", month="2023-12", avg_cm=100.1, max_cm=100.1),
        make_station_entry("a", month="2024-02", avg_cm=None, max_cm=None),
        make_station_entry("b", month="2024-02", avg_cm=-3.0, max_cm=-3.0),
    ],
    "discharge": [
        make_station_entry("a", month="2024-05", avg_m3s=8.0, max_m3s=8.0),
        make_station_entry("b", month="2024-06", avg_m3s=9.0, max_m3s=9.0),
    ],
    "threshold_days": [make_station_entry("b", year=2023, days_above=1)],
    "station_summary": [
        make_station_entry("b", avg_cm=48.5, max_cm=100.1, threshold_cm=100.0),
        make_station_entry("a", avg_cm=None, max_cm=None, threshold_cm=None),
    ],
    "built": "2026-04-20",
}


@pytest.fixture
def network():
    facts_df = facts(
        make_fact("2024-02-01", None),
        make_fact("2023-12-31 23:59", 100.05, 2),
        make_fact("2024-02-01", -3, 2),
        make_fact("2024-05-01", 8, grootheid="Q"),
        make_fact("2024-06-01", 9, 2, grootheid="Q"),
    )
    return facts_df, stations(
        make_station_entry("a"), make_station_entry("b", licht_verhoogd=100)
    )


@pytest.fixture
def filled(warehouse, network):
    warehouse.append_facts(network[0])
    warehouse.station_table.append(network[1])
    return warehouse


def read_dashboard_json(output_dir: Path) -> dict:
    return json.loads((output_dir / "dashboard.json").read_text("utf-8"))


def test_rerun_overwrites_payload(filled, tmp_path):
    build_dashboard(filled, date(2020, 1, 1), str(tmp_path))
    build_dashboard(filled, BUILD_DATE, str(tmp_path))
    assert list(read_dashboard_json(tmp_path).items()) == list(EXPECTED_PAYLOAD.items())


def test_payload_part_files_merge_into_single_document(
    spark, filled, tmp_path, as_if_large
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_parts = set(checkpoint_dir.glob("payload-*/part-*"))
    build_dashboard(filled, BUILD_DATE, str(tmp_path))
    assert len(set(checkpoint_dir.glob("payload-*/part-*")) - existing_parts) > 1
    assert read_dashboard_json(tmp_path) == EXPECTED_PAYLOAD


def test_empty_warehouse_produces_valid_payload(warehouse, tmp_path):
    build_dashboard(warehouse, BUILD_DATE, str(tmp_path))
    payload = read_dashboard_json(tmp_path)
    assert (payload["summary"]["total_stations"], payload["discharge"]) == (0, [])


def test_payload_sizes_match_compact_json_length(network):
    sizes = dict(
        collect_rows(
            payload_sizes(dashboard_entries(*network)), "section", "json_chars"
        )
    )
    assert sizes.pop("total") == sum(sizes.values())
    for section, size in sizes.items():
        assert size == len(
            json.dumps(
                EXPECTED_PAYLOAD[section], separators=(",", ":"), ensure_ascii=False
            )
        )


def test_level_chart_axis_respects_filters(network):
    assert collect_rows(charts.level_series(*network, name="Ëiland")) == [
        ("", "Ëiland", "2024-02", None)
    ]
    assert (
        collect_rows(charts.level_series(*network, river="Wend", name="Ëiland")) == []
    )


def test_discharge_chart_axis_ignores_filters(network):
    assert collect_rows(charts.discharge_series(*network, river="Wend")) == [
        ("Wend", "Quay", "2024-05", None),
        ("Wend", "Quay", "2024-06", 9.0),
    ]


def test_threshold_series_excludes_stations_without_exceedances(network):
    facts_df, stations_df = network
    series_rows = collect_rows(
        charts.threshold_series(summarise_daily_levels(facts_df), stations_df)
    )
    assert series_rows == [("", "Quay", 2023, 1), ("Wend", "Quay", 2023, 1)]


def test_wide_export_is_plain_parquet_and_overwritten_on_rerun(spark, filled, tmp_path):
    for _ in range(2):
        assert export_wide_facts(filled, str(tmp_path)).count() == 5
    latest_commit = CommitLog(spark, f"{tmp_path}/wide_facts").newest()
    exported_df = spark.read.parquet(latest_commit.folder)
    assert collect_rows(
        exported_df.filter("year = 2023"), "name", "week", "season"
    ) == [("Quay", 52, "winter")]
