import io
import json
import urllib.error
import urllib.request
from datetime import UTC, date, datetime
from itertools import pairwise

import pytest
from pyspark.sql.functions import unix_micros

from riverstage.domain import Period
from riverstage.ingest.requests import plan_backfill, plan_recent_requests
from riverstage.jobs.fetch import fetch_responses, http_transport, read_landed_responses
from riverstage.reports.responses import classify_fetch_outcomes
from riverstage.sources.schemas import RESPONSES_SCHEMA
from riverstage.sources.service import Pacing
from riverstage.streaming.running import read_stream, start
from tests.building import registry, collect_rows

ONE_YEAR = Period(date(2024, 1, 1), date(2024, 12, 31))
NO_PAUSE = Pacing(connections=2, pause_seconds=0, timeout_seconds=5)


def make_plan(*codes):
    return plan_backfill(registry(*codes), ["WATHTE"], ONE_YEAR)


def make_fake_service(call_log, crash_at=None):
    """Return a fake transport that responds based on station code and logs calls to a file."""

    def transport(request, timeout):
        code = request["station_code"]
        if code == crash_at:
            raise SystemExit(1)
        with call_log.open("a") as log_file:
            print(code, file=log_file)
        if code == "slow":
            raise TimeoutError
        responses_by_code = {"broken": (500, "{}"), "garbled": (200, "<html>")}
        return responses_by_code.get(code, (200, f'{{"timeout": {timeout}}}'))

    return transport


def test_backfill_splits_requests_at_year_boundaries():
    requests_df = plan_backfill(
        registry("a"), ["Q"], Period(date(2023, 12, 30), date(2025, 1, 1))
    )
    assert collect_rows(requests_df, "period_start", "period_end") == [
        ("2023-12-30 00:00", "2023-12-31 23:59:59"),
        ("2024-01-01 00:00", "2024-12-31 23:59:59"),
        ("2025-01-01 00:00", "2025-01-01 23:59:59"),
    ]


def test_poll_requests_last_seven_days():
    requests_df = plan_recent_requests(
        registry('q"é'), datetime(2026, 3, 10, 6, 30, 15, 999, UTC)
    )
    ((body,),) = collect_rows(requests_df, "request_body")
    assert json.loads(body)["Locatie"] == {"Code": 'q"é'}
    assert list(json.loads(body)["Periode"].values()) == [
        "2026-03-03T06:30:15.000+00:00",
        "2026-03-10T06:30:15.000+00:00",
    ]


def test_failed_requests_are_persisted_and_not_retried_by_default(spark, tmp_path):
    call_log = tmp_path / "calls"
    codes = ["broken", "fine", "garbled", "slow"]
    for _ in range(2):
        responses_df = fetch_responses(
            make_plan(*codes),
            make_fake_service(call_log),
            str(tmp_path / "landing"),
            NO_PAUSE,
        )
        assert collect_rows(classify_fetch_outcomes(responses_df)) == [
            ("broken", 2024, "http_error", 500, 2),
            ("fine", 2024, "ok", 200, len('{"timeout": 5}')),
            ("garbled", 2024, "undecodable", 200, 6),
            ("slow", 2024, "no_answer", None, None),
        ]
    assert sorted(call_log.read_text().split()) == codes
    raw_df = spark.read.parquet(str(tmp_path / "landing"))
    assert collect_rows(raw_df, "request_body") == collect_rows(
        make_plan(*codes), "request_body"
    )


def test_resend_failed_retries_failed_requests(tmp_path):
    requests_df = make_plan("fine", "slow")
    landing_dir = str(tmp_path / "landing")
    fetch_responses(
        requests_df, make_fake_service(tmp_path / "calls"), landing_dir, NO_PAUSE
    )
    responses_df = fetch_responses(
        requests_df,
        lambda request, timeout: (201, "{}"),
        landing_dir,
        NO_PAUSE,
        resend_failed=True,
    )
    assert collect_rows(responses_df, "request_id", "station_code", "http_status") == [
        (1, "fine", 200),
        (3, "slow", 201),
    ]


def test_readers_ignore_uncommitted_task_files_from_killed_run(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    responses_df = fetch_responses(
        make_plan("a"), make_fake_service(tmp_path / "calls"), landing_dir, NO_PAUSE
    )
    responses_df.write.parquet(f"{landing_dir}/wave=killed/_temporary/0/task")
    batch_counts = []
    stream_df = read_stream(spark, landing_dir, RESPONSES_SCHEMA)
    query = start(
        stream_df,
        lambda batch_df, _: batch_counts.append(batch_df.count()),
        f"{tmp_path}/progress",
    )
    query.awaitTermination()
    assert batch_counts == [read_landed_responses(spark, landing_dir).count()] == [1]


def test_interrupted_run_resumes_with_pending_requests(spark, tmp_path):
    call_log = tmp_path / "calls"
    landing_dir = str(tmp_path / "landing")
    rate_limit = Pacing(pause_seconds=0, requests_per_wave=2)
    with pytest.raises(Exception, match="SystemExit|exited unexpectedly"):
        fetch_responses(
            make_plan("a", "b", "c"),
            make_fake_service(call_log, crash_at="c"),
            landing_dir,
            rate_limit,
        )
    assert collect_rows(read_landed_responses(spark, landing_dir), "station_code") == [
        ("a",),
        ("b",),
    ]
    responses_df = fetch_responses(
        make_plan("a", "b", "c"), make_fake_service(call_log), landing_dir, rate_limit
    )
    assert collect_rows(responses_df, "request_id", "station_code") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert sorted(call_log.read_text().split()) == ["a", "b", "c"]


def test_worker_crash_does_not_duplicate_responses(tmp_path):
    crash_marker = tmp_path / "crashed"

    def flaky_transport(request, timeout):
        if request["station_code"] == "c" and not crash_marker.exists():
            crash_marker.touch()
            raise SystemExit(1)
        return 200, "{}"

    responses_df = fetch_responses(
        make_plan(*"abcde"), flaky_transport, str(tmp_path / "landing"), NO_PAUSE
    )
    assert crash_marker.exists()
    assert collect_rows(responses_df, "station_code", "http_status") == [
        (code, 200) for code in "abcde"
    ]


def test_rate_limit_pauses_between_requests(tmp_path):
    transport = make_fake_service(tmp_path / "calls")
    landing_dir = str(tmp_path / "landing")
    responses_df = fetch_responses(
        make_plan("a", "b", "c"), transport, landing_dir, Pacing(pause_seconds=0.2)
    )
    fetch_times = collect_rows(
        responses_df.select(unix_micros("fetched_at").alias("micros"))
    )
    assert (
        min(later - earlier for (earlier,), (later,) in pairwise(fetch_times))
        >= 200_000
    )


def test_http_transport_posts_json_and_returns_error_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.get_method(), request.data, timeout) == ("POST", b"{}", 3)
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_transport("https://service.invalid")({"request_body": "{}"}, 3) == (
        503,
        "later",
    )
