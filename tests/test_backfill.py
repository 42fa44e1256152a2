from datetime import UTC, date, datetime

import pytest

from riverstage.domain import Period
from riverstage.ingest.archive import parse_archive
from riverstage.ingest.observations import (
    with_reading_counts,
    decode_responses,
    flatten_observations,
)
from riverstage.jobs.backfill import (
    archive_folder,
    backfill_discharge,
    backfill_levels,
    read_failures,
    weekly_snapshot,
)
from riverstage.jobs.discover import discover_quantities
from riverstage.jobs.publish import publish_snapshot_sample
from riverstage.reports.responses import compute_station_coverage
from riverstage.sources.csv_files import read_archive_lines, read_snapshots
from riverstage.sources.schemas import POLLED_READINGS_SCHEMA
from tests.awkward_data import CSV_HEADER
from tests.building import (
    make_polled_reading,
    registry,
    make_response,
    responses,
    collect_rows,
    series,
    table,
)
from tests.reading import read_column_by_file, read_report_column
from tests.stopping import crash_before_commit


def make_poll_response(code, end, *values, **overrides):
    points = series(*[("2026-04-10", value) for value in values])
    return make_response(code, points, run_kind="poll", period_end=end, **overrides)


def test_accepted_datums_are_configurable():
    response = make_response(
        "a", series(("2024-01-01", 1), datum="TAW"), series(("2024-01-01", 2))
    )
    decoded_df = decode_responses(responses(response))
    assert collect_rows(flatten_observations(decoded_df), "series_no", "value_cm") == [
        (1, 2)
    ]
    assert collect_rows(
        flatten_observations(decoded_df, ["TAW"]), "series_no", "value_cm"
    ) == [(0, 1)]


@pytest.mark.parametrize("read_points", [True, False])
def test_decoding_tolerates_malformed_point_but_rejects_trailing_text(read_points):
    # The malformed response bodies are synthetic.
    malformed_series = series(("2024-01-01", 1), ("2024-01-02", 2))
    malformed_series["MetingenLijst"].insert(1, 7)
    response = make_response("a", malformed_series)
    with_trailing_text = [
        {**response, "body": response["body"] + suffix}
        for suffix in (',"x":1', ',"closed":true} <')
    ]
    decoded_df = decode_responses(
        responses(response, *with_trailing_text), read_points=read_points
    )
    outcomes = collect_rows(with_reading_counts(decoded_df), "failure", "readings")
    assert outcomes == [(None, 3), ("undecodable", 0), ("undecodable", 0)]
    if read_points:
        points = collect_rows(flatten_observations(decoded_df), "point_no", "value_cm")
        assert points == [(0, 1), (1, None), (2, 2)]


def test_level_archives_are_in_period_and_response_order(spark, tmp_path, caplog):
    responses_df = responses(
        make_response("a", series(("2024-01-01", 99))),
        make_response(
            "a",
            series(("2024-06-01", 2), ("2024-01-01", 3)),
            series(("2024-01-01", None)),
        ),
        make_response("a", series(("2023-01-01", 1), process="verwachting"), year=2023),
        make_response("b", series(("2024-01-01", 5)), http_status=500),
        make_response("unlisted", series(("2024-01-01", 6))),
    )
    coverage_df = backfill_levels(responses_df, registry("a", "b"), str(tmp_path))

    counts = collect_rows(coverage_df, "station_code", "rows_written", "actual_meting")
    assert counts == [("a", 4, 3), ("b", 0, 0)]
    assert read_column_by_file(tmp_path / "archive") == {
        "a_3y.csv": ["1.0", "2.0", "3.0", ""]
    }
    for part in tmp_path.glob("archive/*/file_name=*/part-*"):
        assert part.read_text().startswith(f"{CSV_HEADER}\n")
    assert collect_rows(
        read_failures(spark, str(tmp_path)), "station_code", "period_start", "reason"
    ) == [("b", "2024-01-01 00:00", "http_error")]
    assert "1 requests failed" in caplog.text


def test_coverage_report_is_sorted_by_ascending_coverage_within_period(tmp_path):
    responses_df = responses(
        make_response("a", series(*[("2024-01-01", 1)] * 150)),
        make_response("b", series(*[("2024-01-01", 1)] * 9)),
        make_response("b", series(("2023-01-01", 1)), year=2023),
    )
    one_day = Period(date(2024, 1, 1), date(2024, 1, 1))
    backfill_levels(responses_df, registry("a", "b"), str(tmp_path), one_day)
    assert read_report_column(tmp_path, "coverage", "coverage_pct") == ["6.3", "104.2"]


def test_coverage_for_default_period():
    counts_df = table(
        "station_code STRING, readings BIGINT, measured BIGINT",
        [("a", 0, 4572), ("b", 0, 174525)],
    )
    coverage_df = compute_station_coverage(counts_df, registry("a", "b"))
    assert collect_rows(coverage_df, "expected", "coverage_pct") == [
        (170784, 2.7),
        (170784, 102.2),
    ]


def test_rerun_overwrites_only_its_own_files(tmp_path):
    def make_discharge_response(code, value):
        return make_response(
            code, series(("2024-01-01", value), datum="NVT"), grootheid="Q"
        )

    registry_df = registry("a")
    output_dir = str(tmp_path)
    for value in (1, 2):
        backfill_levels(
            responses(make_response("a", series(("2024-01-01", value)))),
            registry_df,
            output_dir,
        )
    backfill_discharge(
        responses(make_discharge_response("a", 3), make_discharge_response("b", 4)),
        registry_df,
        output_dir,
    )
    backfill_discharge(
        responses(make_discharge_response("a", 5), make_discharge_response("b", 6)),
        registry_df,
        output_dir,
        registry_df,
    )

    assert read_column_by_file(tmp_path / "archive") == {
        "a_3y.csv": ["2.0"],
        "a_debiet_3y.csv": ["5.0"],
        "b_debiet_3y.csv": ["4.0"],
    }
    assert read_column_by_file(tmp_path / "archive", "grootheid")[
        "a_debiet_3y.csv"
    ] == ["Q"]


def test_rerun_is_visible_to_loader_only_after_commit(spark, tmp_path):
    def run_backfill(*values):
        points = series(*[("2024-01-01", value) for value in values])
        backfill_levels(
            responses(make_response("a", points)), registry("a"), str(tmp_path)
        )

    def read_archived_rows():
        lines_df = read_archive_lines(spark, archive_folder(str(tmp_path)))
        return collect_rows(parse_archive(lines_df), "line_no", "value_cm")

    run_backfill(1, 2)
    with crash_before_commit("archive"):
        run_backfill(3)
    assert read_archived_rows() == [(2, "1.0"), (3, "2.0")]
    run_backfill(3)
    assert read_archived_rows() == [(2, "3.0")]


def test_latest_poll_as_of_run_time_overwrites_only_same_date_snapshot(
    tmp_path, caplog
):
    caplog.set_level("INFO", "riverstage")
    responses_df = responses(
        make_poll_response("a", "2026-04-14 06:00", 1),
        make_poll_response("a", "2026-04-15 06:00", 2),
        make_poll_response("b", "2026-04-15 06:00", 3),
        make_poll_response("a", "2026-04-15 12:00", 4, 5),
        make_poll_response("a", "2026-04-15 23:00", 6, http_status=None),
    )

    def run_and_read_snapshots(day, hour):
        run_time = datetime(2026, 4, day, hour, tzinfo=UTC)
        weekly_snapshot(responses_df, registry("a", "b"), str(tmp_path), run_time)
        return list(read_column_by_file(tmp_path / "snapshots").values())

    assert run_and_read_snapshots(14, 7) == [["1.0"]]
    assert run_and_read_snapshots(15, 7) == [["1.0"], ["2.0", "3.0"]]
    assert run_and_read_snapshots(15, 13) == [["1.0"], ["4.0", "5.0"]]
    assert "2 stations attempted, 1 successful, 1 failed, 2 rows" in caplog.text
    assert run_and_read_snapshots(15, 23) == [["1.0"], []]


def test_snapshots_read_back_as_polled_readings_in_delivery_order(spark, tmp_path):
    responses_df = responses(
        make_poll_response("a", "2026-04-15 06:00", 999999999, None),
        make_poll_response("a", "2026-04-14", 0.5),
    )
    weekly_snapshot(responses_df, registry("a"), str(tmp_path))
    rows = collect_rows(read_snapshots(spark, f"{tmp_path}/snapshots"))
    reading_key = ("a", "2026-04-10T00:00:00.000Z")
    metadata = ("WATHTE", "meting", "NAP", "00", "checked")
    assert [row[1:] for row in rows] == [
        ("2026-04-14 23:59:59", *reading_key, 0.5, *metadata),
        ("2026-04-15 23:59:59", *reading_key, 999999999, *metadata),
        ("2026-04-15 23:59:59", *reading_key, None, *metadata),
    ]


def test_publishing_stations_are_listed_in_registry_order(tmp_path):
    probes = [
        make_response(
            code, series(("2026-04-10", None)), run_kind="probe", grootheid="Q"
        )
        for code in ("a", "z")
    ]
    discover_quantities(responses(*probes), registry("z", "m", "a"), str(tmp_path))
    assert read_report_column(tmp_path, "publishing_stations", "code") == ["z", "a"]


def test_sample_file_is_in_delivery_order(tmp_path):
    readings = [
        make_polled_reading("2026-04-01", 1.0, row_id=n, polled_at="2026-04-02")
        for n in (30, 4, 100, 9)
    ]
    publish_snapshot_sample(
        table(POLLED_READINGS_SCHEMA, readings), str(tmp_path), size=3
    )
    assert read_report_column(tmp_path, "sample", "row_id") == ["4", "9", "30"]
