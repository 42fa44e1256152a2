"""End-to-end CLI tests, from a registry file to a published dashboard."""

import json
from urllib.parse import quote

import pytest

from riverstage import cli
from riverstage.jobs import fetch
from riverstage.plans.listing import all_queries
from riverstage.sources.schemas import (
    ALARM_LEVELS_SCHEMA,
    POLLED_READINGS_SCHEMA,
    STATION_LINKS_SCHEMA,
)
from tests.building import (
    make_response_body,
    make_fact,
    facts,
    make_polled_reading,
    collect_rows,
    series,
    stations,
    table,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a CLI command and return its result. Options named in ``paths`` resolve under ``tmp_path``."""
    # The stubbed service returns the same response for every request.
    response_body = make_response_body(
        series(("2026-03-01", 120), ("2026-03-02", 80)),
        series(("2026-03-01", 7), datum="NVT"),
    )
    monkeypatch.setattr(
        fetch,
        "http_transport",
        lambda url: lambda request, timeout: (200, response_body),
    )
    (tmp_path / "registry").write_text(
        "stations:\n- {code: a, name: Quay, river: Wend}\n"
    )
    (tmp_path / "thresholds").write_text("thresholds:\n  a: {licht_verhoogd: 100}\n")
    (tmp_path / "locations").write_text(
        '{"LocatieLijst": [{"Code": "a", "Lat": 51, "Lon": 5}]}'
    )
    (tmp_path / "catalogue").write_text("CODE,NAAM,GROOTHEIDCODE\na,Quay,WATHTE\n")

    def run_command(command: str, paths: str = ""):
        result_path = str(tmp_path / "results" / quote(command, safe=""))
        options = [f"--{name}={tmp_path / name}" for name in paths.split()]
        assert cli.main([*command.split(), *options, "--save", result_path]) == 0
        return spark.read.parquet(result_path)

    return run_command


def test_batch_pipeline_from_registry_to_dashboard(run, tmp_path):
    matches_df = run("find-stations --terms quay", "catalogue")
    assert collect_rows(matches_df, "term", "code") == [("quay", "a")]
    assert collect_rows(run("validate-registry", "registry")) == []
    backfill_args = (
        "--kind backfill --quantities WATHTE Q --period 2026-01-01/2026-03-31"
    )
    assert collect_rows(
        run(f"fetch-responses {backfill_args}", "registry url responses")
    ) == [("ok", 2)]
    run("backfill-levels", "responses registry output")
    run("backfill-discharge --codes a", "responses registry output")
    run("seed-stations", "registry warehouse")
    run("seed-dates", "warehouse")
    run("load-thresholds", "thresholds warehouse")
    run("add-coordinates", "locations registry warehouse")
    load_summary_df = run(
        f"load-measurements --archive {tmp_path}/output/archive", "warehouse"
    )
    assert ("station", "a", 3) in collect_rows(load_summary_df)

    assert run("publish-archive", "output").count() == 2
    reconciled_df = run(
        f"reconcile-archive --archive {tmp_path}/output/published", "warehouse output"
    )
    assert collect_rows(reconciled_df, "same_value", "stored_only") == [(1, 0), (2, 0)]
    assert collect_rows(run("compact-facts", "warehouse")) == [("Q", 1), ("WATHTE", 2)]
    assert set(
        collect_rows(run("verify-warehouse", "warehouse output"), "violations")
    ) == {(0,)}
    assert run("clean-level-series --max-gap 1440", "warehouse output").count() == 145
    assert (
        run("propose-stations", "catalogue locations registry warehouse output").count()
        == 0
    )
    assert run("refresh-daily-summary", "warehouse").count() == 2
    assert run("export-wide-facts", "warehouse output").count() == 3
    alarms_df = table(ALARM_LEVELS_SCHEMA, [("a", "yellow", None, 120)])
    alarms_df.write.parquet(f"{tmp_path}/warehouse/alarm_levels.parquet")
    overview_df = run(f"query --name station_overview --data {tmp_path}/warehouse")
    assert collect_rows(overview_df, "code", "lat", "avg_cm", "days_yellow") == [
        ("a", 51, 100, 1)
    ]
    run("build-dashboard --as-of 2026-04-01", "warehouse output")
    payload = json.loads((tmp_path / "output/dashboard.json").read_text())
    assert (payload["built"], payload["threshold_days"][0]["days_above"]) == (
        "2026-04-01",
        1,
    )


def test_rebuild_warehouse_runs_full_pipeline(run, warehouse):
    run(
        "fetch-responses --kind backfill --quantities WATHTE Q --pause 0",
        "registry url responses",
    )
    rebuilt_df = run(
        "rebuild-warehouse", "responses registry thresholds locations warehouse output"
    )
    assert collect_rows(rebuilt_df) == [("a", 2026, "Quay", "Wend", 2, 120, 1)]
    assert collect_rows(warehouse.facts(), "value_cm") == [(7,), (80,), (120,)]
    assert collect_rows(warehouse.stations(), "lat", "lon") == [(51, 5)]


def test_polling_pipeline_feeds_snapshots_and_streaming_jobs(run, tmp_path):
    run("seed-stations", "registry warehouse")
    run("load-thresholds", "thresholds warehouse")
    for kind in ("poll", "probe"):
        run(
            f"fetch-responses --kind {kind} --as-of 2026-03-03 --pause 0",
            "registry url responses",
        )
    assert (
        run("discover-quantities", "responses registry output")
        .filter("has_data")
        .count()
        == 2
    )
    assert (
        run("inspect-responses --codes a --order-by points", "responses").count() == 6
    )
    snapshot_df = run(
        "weekly-snapshot --as-of 2026-03-03T12:00", "responses registry output"
    )
    assert collect_rows(snapshot_df, "row_count") == [(2,)]
    snapshots_option = f"--snapshots {tmp_path}/output/snapshots"
    assert run(f"publish-sample {snapshots_option}", "output").count() == 2
    assert ("station", "a", 2) in collect_rows(
        run(f"load-snapshots {snapshots_option}", "warehouse")
    )
    events_df = run("stream --job threshold-crossings", "responses warehouse output")
    assert collect_rows(events_df, "measured_at", "direction") == [
        ("2026-03-02 00:00", "down")
    ]
    assert run("stream --job dedup", "responses warehouse output").count() == 2
    assert run("stream-ingest", "responses warehouse").count() == 4


def test_sends_sized_requests_and_queries_service(run, tmp_path):
    size_command = "size-requests --period 2026-03-01/2026-03-02 --max-points 288"
    assert run(size_command, "registry warehouse output").count() == 4
    outcomes_df = run(
        f"send-requests --requests {tmp_path}/output/requests --pause 0",
        "url responses",
    )
    assert collect_rows(outcomes_df) == [("ok", 4)]
    readings_df = run("query-service --where grootheid='Q' --pause 0", "registry url")
    assert collect_rows(readings_df, "value_cm") == [(7,)] * 4


def test_jobs_run_on_populated_warehouse(run, warehouse, tmp_path):
    warehouse.station_table.append(
        stations({"code": "a", "licht_verhoogd": 100}, "unlisted")
    )
    warehouse.append_facts(
        facts(make_fact("2026-03-01", 120), make_fact("2026-03-01", 5, station_id=2))
    )
    table(ALARM_LEVELS_SCHEMA, [("a", "red", None, 110)]).write.parquet(
        f"{tmp_path}/alarms"
    )
    table(STATION_LINKS_SCHEMA, [("a", "unlisted")]).write.parquet(f"{tmp_path}/links")
    table(
        POLLED_READINGS_SCHEMA, [make_polled_reading("2026-03-02", 80.0)]
    ).write.parquet(f"{tmp_path}/new.parquet")
    heights_df = run("derive-alarm-heights", "alarms links warehouse output")
    assert collect_rows(heights_df.filter("alarm = 'red'"), "threshold_cm") == [
        (5,),
        (110,),
    ]
    assert run("flood-waves --crest-hours 1", "links warehouse output").count() == 1
    assert collect_rows(
        run("retire-stations", "registry warehouse retired"), "facts_moved"
    ) == [(0,), (1,)]
    changes_df = run(
        f"refresh-dashboard --snapshots {tmp_path}/new.parquet", "warehouse output"
    )
    assert collect_rows(changes_df, "old_value", "new_value") == [(120, 100)] * 2
    assert ("fact_measurements", 2) in collect_rows(
        run("export-star-schema", "warehouse output")
    )


def test_migrate_fact_key_backfills_quantity_column(run, tmp_path):
    facts(make_fact("2024-01-01", 1)).drop("grootheid").write.parquet(
        str(tmp_path / "legacy")
    )
    assert collect_rows(run("migrate-fact-key", "legacy warehouse")) == [("WATHTE", 1)]


def test_list_queries_prints_every_query_with_description(capsys):
    assert cli.main(["list-queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_validation_failure_returns_nonzero_exit_code(run, tmp_path):
    (tmp_path / "locations").write_text("{}")
    options = [
        f"--{name}={tmp_path / name}" for name in ("locations", "registry", "warehouse")
    ]
    assert cli.main(["add-coordinates", *options]) == 1
