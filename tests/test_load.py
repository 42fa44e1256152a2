from datetime import date

import pytest

from riverstage.domain import Period
from riverstage.ingest.cleaning import get_candidate_stored_keys
from riverstage.jobs.daily_summary import refresh_daily_summary
from riverstage.jobs.dimensions import seed_dates
from riverstage.jobs.findings import CheckFailed
from riverstage.jobs.migrate import migrate_fact_key
from riverstage.jobs.rebuild import rebuild_warehouse
from riverstage.reports import alarms, levels, thresholds
from riverstage.reports.rollups import summarise_daily_levels
from riverstage.reports.warehouse import summarise_migration
from riverstage.session import session_settings
from riverstage.sources.schemas import (
    ALARM_LEVELS_SCHEMA,
    POLLED_READINGS_SCHEMA,
    THRESHOLD_REGISTRY_SCHEMA,
)
from tests.awkward_data import CSV_HEADER
from tests.building import (
    make_fact,
    facts,
    registry,
    make_response,
    responses,
    collect_rows,
    series,
    stations,
    table,
)
from tests.reading import read_report_column
from tests.stopping import crash_before_commit

# Synthetic readings; the status column names the edge case each row covers.
EDGE_CASES = f"""{CSV_HEADER}
a.b,2023-01-01T00:30:00.000+01:00,50,WATHTE,meting,NAP,00,outside calendar in UTC
a.b,2024-01-01T00:30:00.000+01:00,101,WATHTE,meting,NAP,00,previous year in UTC
a.b,2024-01-02T12:00:00.000+01:00,100,WATHTE,meting,NAP,00,equal to threshold
a.b,2024-01-02T11:00:00.000+00:00,500,WATHTE,meting,NAP,00,duplicate instant
a.b,2024-01-02T12:00:00.000+01:00,2000,Q,meting,NVT,00,same instant other quantity
a.b,2024-01-03T12:00:00.000+01:00,999999999,WATHTE,meting,NAP,99,sentinel
a.b,2024-01-03T12:10:00.000+01:00,999999,WATHTE,meting,NAP,,sentinel boundary
a.b,2024-01-04T12:00:00.000+01:00,100.1,WATHTE,meting,NAP,25,above
a.b,2024-01-04T12:10:00.000+01:00,100.3,WATHTE,meting,NAP,00,above on the same day
a.b,2024-01-05T12:00:00.000+01:00,900,WATHTE,verwachting,NAP,00,forecast
a.b,2024-02-01T12:00:00.000+01:00,-0.2,WATHTE,meting,NAP,00,negative rounding tie
a.b,2024-02-01T12:10:00.000+01:00,-0.3,WATHTE,meting,NAP,00,negative rounding tie
"""


@pytest.fixture
def archive(tmp_path, warehouse):
    station = {"code": "a.b", "river": "Wend", "licht_verhoogd": 100}
    warehouse.station_table.append(stations(station))
    (tmp_path / "a.b_3y.csv").write_text(EDGE_CASES)
    return str(tmp_path)


def get_load_counts(report):
    return report.inserted, report.duplicate, report.rejected


@pytest.mark.parametrize(
    ("broadcast_bytes", "compared"), [("1000", 1), ("80", 1), ("-1", 4)]
)
def test_candidate_stored_keys_are_pruned_as_far_as_broadcast_limit_allows(
    spark, broadcast_bytes, compared
):
    new_df = facts(
        make_fact("2023-01-01", 1),
        make_fact("2024-01-03", 1),
        make_fact("2024-01-03", 1, station_id=3),
    )
    stored_df = facts(
        make_fact("2023-01-01 23:59", 1),
        make_fact("2023-01-01", 1, station_id=2),
        make_fact("2024-01-02", 1),
        make_fact("2024-01-03", 1, station_id=2),
        make_fact("2024-01-03", 1, station_id=3),
        make_fact("2024-01-04", 1),
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        assert get_candidate_stored_keys(new_df, stored_df).count() == compared


def test_daily_summary_refresh_rewrites_only_affected_days(spark, warehouse):
    warehouse.append_facts(
        facts(make_fact("2024-01-01", 1), make_fact("2024-01-02", 2))
    )
    refresh_daily_summary(warehouse)
    warehouse.append_facts(facts(make_fact("2024-01-02 12:00", 4)).drop("id"))
    refresh_daily_summary(warehouse)
    written_df = spark.read.parquet(
        f"{warehouse.location}/daily_levels/commit=00000002-*"
    )
    assert collect_rows(
        written_df, "full_date", "readings", "new_readings", "sum_cm"
    ) == [("2024-01-02", 2, 1, 6)]


def test_migration_backfills_legacy_quantity_and_allows_other_quantities(warehouse):
    legacy_df = facts(make_fact("2024-01-01", 1), make_fact("2024-01-02", None)).drop(
        "grootheid"
    )
    with crash_before_commit("fact_measurements"):
        migrate_fact_key(legacy_df, warehouse)
    migrated_df = migrate_fact_key(legacy_df, warehouse)
    assert collect_rows(migrate_fact_key(legacy_df, warehouse)) == []
    added_df = migrate_fact_key(
        facts(make_fact("2024-01-01", 7, id=3, grootheid="Q")), warehouse
    )

    assert collect_rows(warehouse.facts(), "id", "grootheid") == [
        (1, "WATHTE"),
        (2, "WATHTE"),
        (3, "Q"),
    ]
    assert collect_rows(summarise_migration(migrated_df, added_df)) == [
        (1, "Q", 1, 0, 1, 7),
        (1, "WATHTE", 2, 2, 1, 1),
    ]


def test_migration_after_load_does_not_reuse_ids(warehouse):
    warehouse.append_facts(
        facts(make_fact("2025-01-01", 1), make_fact("2025-01-02", 2))
    )
    migrate_fact_key(facts(make_fact("2024-01-01", 3)).drop("grootheid"), warehouse)
    assert collect_rows(warehouse.facts(), "id", "value_cm") == [(1, 1), (2, 2), (3, 3)]


def test_migration_rejects_duplicate_keys(warehouse):
    legacy_df = facts(make_fact("2024-01-01", 1), make_fact("2024-01-01", 2)).drop(
        "grootheid"
    )
    with pytest.raises(CheckFailed, match="more than once"):
        migrate_fact_key(legacy_df, warehouse)
    assert collect_rows(warehouse.facts()) == []


def test_migration_keeps_and_reports_duplicate_discharge_keys_when_allowed(
    warehouse, caplog
):
    migrate_fact_key(facts(make_fact("2024-01-01", 1)).drop("grootheid"), warehouse)
    duplicates_df = facts(
        *[make_fact("2024-01-01", value, grootheid="Q") for value in (2, 3)]
    )
    migrate_fact_key(duplicates_df, warehouse, allow_repeated_keys=True)
    assert warehouse.facts().count() == 3
    assert read_report_column(warehouse.location, "repeated_keys", "grootheid") == ["Q"]
    assert "1 fact keys occur more than once" in caplog.text


def test_rebuild_is_idempotent_across_crashes_and_reruns(warehouse, tmp_path):
    responses_df = responses(
        make_response(
            "a", series(("2024-01-01", 101), ("2024-01-01", 500), ("2031-01-01", 1))
        ),
        make_response("a", series(("2023-05-01", 7), process="verwachting"), year=2023),
        make_response("b", body=None),
    )
    thresholds_df = table(
        THRESHOLD_REGISTRY_SCHEMA, [{"code": "a", "licht_verhoogd": 100}]
    )

    def rebuild():
        return rebuild_warehouse(
            responses_df, registry("a", "b"), thresholds_df, warehouse, str(tmp_path)
        )

    def collect_tables():
        quarantine_dfs = [
            warehouse.quarantined(name) for name in ("responses", "archive_lines")
        ]
        table_dfs = [
            warehouse.stations(),
            warehouse.calendar(),
            warehouse.facts(),
            *quarantine_dfs,
        ]
        return [collect_rows(df) for df in table_dfs]

    for stage in ("dim_date", "fact_measurements"):
        with crash_before_commit(stage):
            rebuild()
    assert collect_rows(rebuild()) == [("a", 2024, "A", "Wend", 1, 101, 1)]
    snapshot = collect_tables()
    assert [len(rows) for rows in snapshot] == [2, 1461, 2, 1, 1]
    rebuild()
    assert collect_tables() == snapshot
