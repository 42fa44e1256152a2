"""Tests for warehouse compaction, verification and reconciliation."""

from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, lit

from riverstage.jobs.compact import compact_facts
from riverstage.jobs.daily_summary import refresh_daily_summary
from riverstage.jobs.findings import CheckFailed
from riverstage.jobs.verify import reconcile_archive, verify_warehouse
from riverstage.sources import partitions
from tests.building import make_fact, facts, collect_rows, stations
from tests.reading import read_report_column
from tests.stopping import crash_before_commit
from tests.watching import partitions_written, unreadable


def append(warehouse, minute: int) -> None:
    warehouse.append_facts(
        facts(make_fact(f"2024-01-01 00:{minute:02d}", minute, id=minute + 1))
    )


def test_many_loads_keep_file_count_bounded_and_are_summarised_once(warehouse):
    for minute in range(50):
        append(warehouse, minute)
        assert (
            len(warehouse.fact_table.contents().pieces[202401]) <= partitions.MAX_PIECES
        )
        if minute in (3, 20):
            refresh_daily_summary(warehouse)
    assert collect_rows(warehouse.facts(), "value_cm") == [
        (minute,) for minute in range(50)
    ]
    assert len(warehouse.facts().inputFiles()) <= partitions.MAX_PIECES
    assert collect_rows(
        refresh_daily_summary(warehouse), "readings", "new_readings"
    ) == [(50, 46)]


def test_compaction_recovers_from_crash_and_is_not_counted_as_new_load(
    warehouse, caplog
):
    caplog.set_level("INFO", "riverstage")
    for minute in range(3):
        append(warehouse, minute)
        if minute == 1:
            refresh_daily_summary(warehouse)
    rows_before = collect_rows(warehouse.facts())
    with crash_before_commit("fact_measurements"):
        compact_facts(warehouse)
    assert (
        collect_rows(warehouse.facts())
        == collect_rows(compact_facts(warehouse))
        == rows_before
    )
    assert "compacted 1 of 1 months from 3 files into 1" in caplog.text
    assert collect_rows(compact_facts(warehouse)) == rows_before

    appended_df = warehouse.append_facts(
        facts(make_fact("2024-01-01 12:00", 7)).drop("id")
    )
    assert collect_rows(appended_df, "id") == [(4,)]
    assert collect_rows(
        refresh_daily_summary(warehouse), "readings", "new_readings"
    ) == [(4, 2)]


def test_maintenance_after_single_row_load_reads_and_rewrites_only_affected_month(
    warehouse,
):
    warehouse.append_facts(
        facts(*[make_fact(f"2023-{month:02d}-01", 1) for month in range(1, 13)])
    )
    append(warehouse, 20)
    refresh_daily_summary(warehouse)
    with unreadable(warehouse.location, "*=2023*"):
        append(warehouse, 21)
        with partitions_written(warehouse.location) as written:
            compact_facts(warehouse)
            refresh_daily_summary(warehouse)
    assert written == {"fact_measurements/month=202401", "daily_levels/day=20240101"}
    assert len(warehouse.facts().inputFiles()) == 13
    summary = refresh_daily_summary(warehouse)
    assert collect_rows(summary, "readings", "new_readings") == [(1, 0)] * 12 + [(2, 1)]


def test_compaction_splits_month_into_day_ranges_by_size_on_disk(
    warehouse, as_if_large, monkeypatch
):
    def append_daily_facts(hour: int) -> None:
        daily_facts = [
            make_fact(f"2024-01-{day:02d} {hour:02d}:00", day) for day in range(1, 32)
        ]
        warehouse.append_facts(facts(*daily_facts).drop("id"))

    append_daily_facts(0)
    append_daily_facts(1)
    assert len(compact_facts(warehouse).inputFiles()) == 1

    append_daily_facts(2)
    rows_before = collect_rows(warehouse.facts())
    monkeypatch.setattr(partitions, "SLICE_BYTES", 4000)
    compacted_df = compact_facts(warehouse)
    assert collect_rows(compacted_df) == rows_before
    assert len(compacted_df.inputFiles()) > 1
    assert compacted_df.select("date_id", input_file_name()).distinct().count() == 31


def test_compaction_that_alters_facts_is_not_committed(warehouse, monkeypatch):
    for minute in range(2):
        append(warehouse, minute)
    original_conform = partitions.conform
    column_overrides = {"status": lit("")}
    monkeypatch.setattr(
        partitions,
        "conform",
        lambda df, schema: original_conform(df.withColumns(column_overrides), schema),
    )
    with pytest.raises(CheckFailed, match="differ"):
        compact_facts(warehouse)
    assert collect_rows(warehouse.facts(), "status") == [(None,), (None,)]


def test_verification_reports_all_violations_without_modifying_warehouse(
    warehouse, tmp_path, caplog
):
    station_attrs = {"river": "Wend"}
    warehouse.station_table.append(
        stations({"code": "a", **station_attrs}, {"code": "a", **station_attrs}, "b")
    )
    warehouse.append_facts(
        facts(
            make_fact("2024-01-02", 999998.999),
            *[make_fact("2024-01-01", None)] * 25,
            make_fact("2024-01-01", 999999, 9, hoedanigheid=None),
            make_fact("2024-01-03", 1, date_id=20240230),
            make_fact("2027-01-01", 1, grootheid="Q"),
        )
    )
    files_before = set(Path(warehouse.location).rglob("*"))
    assert collect_rows(verify_warehouse(warehouse, str(tmp_path))) == [
        ("missing_field", 3, 1, 3),
        ("outside_calendar", 29, 2, 28),
        ("repeated_code", 3, 2, 1),
        ("repeated_key", 29, 25, 2),
        ("sentinel_value", 29, 1, 27),
        ("unknown_station", 29, 1, 27),
        ("wrong_date", 29, 1, 28),
        ("wrong_datum", 29, 2, 27),
    ]
    assert len(read_report_column(tmp_path, "violations", "id")) == 35
    assert "35 violations of warehouse rules" in caplog.text
    assert set(Path(warehouse.location).rglob("*")) == files_before


def test_reconciliation_compares_first_archive_line_with_first_fact_per_key(
    warehouse, tmp_path, caplog
):
    caplog.set_level("INFO", "riverstage")
    warehouse.station_table.append(stations("a"))
    stored_values = [(1, None), (2, 2.001), (2, 9), (3, 3), (4, 4)]
    warehouse.append_facts(
        facts(*[make_fact(f"2024-01-0{day}", value) for day, value in stored_values])
    )
    archived_values = [(1, "--"), (2, "2.0005"), (3, "30"), (3, "3"), (5, "5")]
    lines = [
        f"2024-01-0{day}T00:00:00Z,{value},meting\n" for day, value in archived_values
    ]
    (tmp_path / "a_3y.csv").write_text(
        "".join(["timestamp,value_cm,proces_type\n", *lines])
    )

    result_df = reconcile_archive(str(tmp_path), warehouse, str(tmp_path))
    assert collect_rows(result_df) == [(1, "WATHTE", 2, 1, 1, 1)]
    expected_difference = {"stored_cm": "3.000", "archive_cm": "30.000", "line_no": "4"}
    for column, value in expected_difference.items():
        assert read_report_column(tmp_path, "archive_differences", column) == [value]
    assert "the archive cannot restore every stored value" in caplog.text
