"""Tests for sizing requests to the service limit and reading a fake service as a table."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, length, lit

from riverstage.domain import Period
from riverstage.ingest.requests import plan_backfill
from riverstage.jobs.backfill import backfill_levels
from riverstage.jobs.fetch import fetch_responses, size_requests
from riverstage.sources.service import ObservationService, Pacing
from tests.building import make_fact, facts, registry, collect_rows, stations
from tests.reading import read_column_by_file, read_report_column

NO_PAUSE = Pacing(connections=3, pause_seconds=0)
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def call_log(tmp_path_factory):
    return tmp_path_factory.mktemp("service") / "calls"


@pytest.fixture(scope="module")
def service(call_log) -> ObservationService:
    """Return a fake service covering three stations, two quantities and four years."""

    def transport(request, timeout):
        with call_log.open("a") as log:
            print(request["request_id"], file=log)
        if request["station_code"] == "slow":
            raise TimeoutError
        return 200, request["request_body"]

    requests = plan_backfill(registry("a.up", "a.down", "slow"))
    return ObservationService(requests, transport, NO_PAUSE)


def count_rows_and_calls(responses, call_log) -> tuple[int, int]:
    call_log.write_text("")
    return len(responses.collect()), len(call_log.read_text().split())


def test_filter_pushdown_reduces_service_calls(service, call_log):
    code = col("station_code")
    responses = service.read()
    cases = [
        (code == "a.up", 8, 8),
        (code.startswith("a.") & (col("period_start") >= NEW_YEAR), 8, 8),
        (~code.isin("a.up", "a.down") & (col("period_end") < NEW_YEAR), 4, 4),
        ((col("grootheid") != "Q") & (col("http_status") == 200), 8, 12),
        (length(code) == 4, 16, 24),
        (code == "unlisted", 0, 0),
        (lit(True), 24, 24),
    ]
    for condition, *expected_counts in cases:
        assert count_rows_and_calls(responses.filter(condition), call_log) == tuple(
            expected_counts
        ), condition


def test_service_supports_sql_and_returns_failed_requests_as_rows(
    spark, service, call_log
):
    service.read().createOrReplaceTempView("service")
    failed_df = spark.sql(
        "SELECT http_status, body FROM service WHERE station_code = 'slow'"
    )
    assert collect_rows(failed_df) == [(None, None)] * 8
    succeeded_df = service.read().filter(
        "station_code LIKE '%up' AND body = request_body"
    )
    assert count_rows_and_calls(
        failed_df.union(succeeded_df.select(*failed_df.columns)), call_log
    ) == (16, 16)


def test_sizing_splits_only_oversized_requests_and_reports_oversized_hours(
    warehouse, tmp_path, caplog
):
    warehouse.station_table.append(stations("fast", "flood"))
    high_frequency_facts = [
        make_fact(f"2020-01-01 00:{minute:02d}", None) for minute in range(20)
    ]
    warehouse.append_facts(
        facts(*high_frequency_facts, *[make_fact("2020-01-01", 1, station_id=2)] * 301)
    )
    period = Period(date(2024, 12, 31), date(2025, 1, 1))
    registry_df = registry("fast", "flood", "new")
    plan = size_requests(registry_df, warehouse, str(tmp_path), period, 300, ["WATHTE"])
    columns = "station_code", "period_start", "period_end", "expected_points"
    assert collect_rows(plan.filter("station_code != 'flood'"), *columns) == [
        ("fast", "2024-12-31 00:00", "2024-12-31 14:59:59", 300),
        ("fast", "2024-12-31 15:00", "2024-12-31 23:59:59", 180),
        ("fast", "2025-01-01 00:00", "2025-01-01 14:59:59", 300),
        ("fast", "2025-01-01 15:00", "2025-01-01 23:59:59", 180),
        ("new", "2024-12-31 00:00", "2024-12-31 23:59:59", 288),
        ("new", "2025-01-01 00:00", "2025-01-01 23:59:59", 288),
    ]
    assert (
        collect_rows(plan.filter("station_code = 'flood'"), "expected_points")
        == [(301,)] * 48
    )
    assert read_report_column(tmp_path, "oversized_requests", "station_code") == [
        "flood"
    ]
    assert "1 series have more than 300 points in a single hour" in caplog.text


def test_sized_backfill_fetches_all_points_when_service_truncates_responses(
    warehouse, tmp_path
):
    instants = [NEW_YEAR + timedelta(minutes=n) for n in range(1440)]
    timestamps = [instant.isoformat(timespec="milliseconds") for instant in instants]

    def transport(request, timeout):
        start, end = json.loads(request["request_body"])["Periode"].values()
        points = [{"Tijdstip": ts} for ts in timestamps if start <= ts <= end][:500]
        series = {
            "AquoMetadata": {"Hoedanigheid": {"Code": "NAP"}},
            "MetingenLijst": points,
        }
        return 200, json.dumps({"WaarnemingenLijst": [series]})

    warehouse.station_table.append(stations("a"))
    warehouse.append_facts(facts(*[make_fact(ts[:16], 1) for ts in timestamps[:60]]))
    period = Period(NEW_YEAR.date(), NEW_YEAR.date())
    output_dir = str(tmp_path)
    plan = size_requests(registry("a"), warehouse, output_dir, period, 500, ["WATHTE"])
    responses = fetch_responses(plan, transport, f"{output_dir}/landing", NO_PAUSE)
    backfill_levels(responses, registry("a"), output_dir, period)
    assert responses.count() == 3
    assert read_column_by_file(tmp_path / "archive", "timestamp") == {
        "a_3y.csv": timestamps
    }
