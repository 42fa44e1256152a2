"""Edge-case tests for the reports, using datasets small enough to verify by hand."""

from riverstage.reports import (
    charts,
    levels,
    lists,
    network,
    quality,
    snapshots,
    thresholds,
)
from riverstage.reports.responses import (
    summarise_ingest_runs,
    inspect_responses,
    detect_poll_count_anomalies,
)
from riverstage.sources import schemas
from tests.building import (
    make_fact,
    facts,
    make_polled_reading,
    registry,
    make_response,
    responses,
    collect_rows,
    series,
    stations,
    table,
)


def make_series_with_points(count: int, **metadata) -> dict:
    return series(*[("2026-04-10", 1)] * count, **metadata)


def make_poll_response(
    code: str, *all_series: dict, end: str = "2026-04-15 06:00", **overrides
) -> dict:
    return make_response(
        code, *all_series, run_kind="poll", period_end=end, **overrides
    )


def make_feed(*readings: dict):
    """Build a DataFrame of readings polled in the given order, one per day from 2026-04-01."""
    indexed_readings = enumerate(readings, 1)
    records = [
        {**reading, "row_id": n, "polled_at": f"2026-04-{n:02d}"}
        for n, reading in indexed_readings
    ]
    return table(schemas.POLLED_READINGS_SCHEMA, records)


def test_inspect_responses_reports_missing_fields_and_empty_responses():
    incomplete_series = {
        "AquoMetadata": {"ProcesType": None, "Grootheid": {"Code": "Q"}}
    }
    responses_df = responses(
        make_response(
            "a",
            make_series_with_points(2, datum="TAW"),
            incomplete_series,
            {"MetingenLijst": [{}, 7, None]},
        ),
        make_response("b"),
        make_response("c", make_series_with_points(1), http_status=400),
    )
    assert collect_rows(inspect_responses(responses_df)) == [
        (1, 0, "a", False, "meting", "?", "TAW", 2, 3, 5),
        (1, 1, "a", False, "(field not present)", "Q", "?", 0, 3, 5),
        (1, 2, "a", False, "(field not present)", "?", "?", 3, 3, 5),
        (2, -1, "b", False, None, None, None, 0, 0, 0),
        (3, -1, "c", True, None, None, None, 0, 0, 0),
    ]


def test_ingest_success_requires_registered_station_with_readings_in_latest_attempt():
    responses_df = responses(
        make_poll_response(
            "a",
            make_series_with_points(2),
            make_series_with_points(1, process="verwachting"),
            make_series_with_points(4, datum="TAW"),
        ),
        make_poll_response("b", make_series_with_points(5)),
        make_poll_response("b"),
        make_poll_response("unlisted", make_series_with_points(7)),
        make_poll_response(
            "unlisted", make_series_with_points(7), end="2026-04-15 18:00"
        ),
    )
    assert collect_rows(
        summarise_ingest_runs(responses_df, registry("a", "a", "b", "silent", ""))
    ) == [
        ("2026-04-15 06:00", 3, 1, 2, 3),
        ("2026-04-15 18:00", 3, 0, 3, 0),
    ]


def test_poll_count_anomaly_requires_over_25_percent_deviation_from_median():
    responses_df = responses(
        make_poll_response("empty"),
        make_poll_response("on the limit", make_series_with_points(3)),
        make_poll_response("on the other limit", make_series_with_points(5)),
        make_poll_response(
            "many",
            make_series_with_points(3),
            make_series_with_points(2, process="verwachting"),
            make_series_with_points(1, datum=None),
        ),
        make_poll_response("failed", make_series_with_points(90), http_status=500),
    )
    assert collect_rows(
        detect_poll_count_anomalies(responses_df).drop("period_end")
    ) == [
        ("empty", 0, 4.0, 0, 0, 0),
        ("many", 6, 4.0, 3, 2, 1),
    ]


def test_station_table_sorts_nulls_as_zero_or_empty_and_breaks_ties_by_code():
    stations_df = stations(
        *[{"code": c, "river": r} for c, r in zip("abcd", ["a", None, "Z", ""])]
    )
    facts_df = facts(
        *[
            make_fact("2024-01-01", value, n)
            for n, value in enumerate([0, None, -1, 1], 1)
        ]
    )
    ranked_df = charts.sort_station_table(levels.station_summary(facts_df, stations_df))
    sort_orders = {}
    for *sort_spec, _, code in collect_rows(
        ranked_df, "sort_column", "direction", "sort_rank", "code"
    ):
        sort_orders[" ".join(sort_spec)] = (
            sort_orders.get(" ".join(sort_spec), "") + code
        )
    assert (sort_orders["avg_cm asc"], sort_orders["avg_cm desc"]) == ("cabd", "dabc")
    assert (sort_orders["river asc"], sort_orders["river desc"]) == ("bdca", "acbd")
    assert sort_orders["threshold_cm asc"] == sort_orders["threshold_cm desc"] == "abcd"


def test_filter_options_require_station_name_and_level_reading():
    labels = [
        ("Twin", "wend"),
        ("Twin", "wend"),
        ("b", "Zale"),
        ("C", ""),
        (None, "Nameless"),
    ]
    labels.append(("Dry", "Idle"))
    stations_df = stations(
        *[
            {"code": str(n), "name": name, "river": river}
            for n, (name, river) in enumerate(labels)
        ]
    )
    readings = [make_fact("2024-01-01", None, n) for n in range(1, 6)]
    readings.append(make_fact("2024-01-01", 1, 6, grootheid="Q"))
    assert collect_rows(charts.filter_options(facts(*readings), stations_df)) == [
        ("", "C", 0, 1),
        ("", "Twin", 0, 2),
        ("", "b", 0, 3),
        ("Zale", "b", 1, 1),
        ("wend", "Twin", 2, 1),
    ]


def test_breach_ranking_counts_distinct_days_strictly_above_threshold():
    river_by_code = {"a": "Wend", "B": "Wend", "c": None, "d": "Wend"}
    stations_df = stations(
        *[
            {"code": c, "river": r, "licht_verhoogd": 9}
            for c, r in river_by_code.items()
        ]
    )
    facts_df = facts(
        make_fact("2024-01-01", 10),
        make_fact("2024-01-01 23:59", 11),
        make_fact("2024-01-01", 9.001, 2),
        make_fact("2023-12-31 23:59", 10, 3),
        make_fact("2024-01-01", 10, 3),
        make_fact("2024-01-01", 9, 4),
    )
    daily_df = thresholds.summarise_daily_high_levels(facts_df, stations_df)
    ranked_df = thresholds.rank_breaching_stations(daily_df, stations_df, overall=2)
    assert collect_rows(ranked_df, "scope", "place", "code", "days_above") == [
        ("overall", 1, "c", 2),
        ("overall", 2, "B", 1),
        ("river", 1, "B", 1),
        ("river", 2, "a", 1),
    ]


def test_reliability_includes_outages_at_period_boundaries():
    entries = [
        ("early", "WATHTE", "2025"),
        ("late", "Q", "2026"),
        ("never", "WATHTE", "1-1-2026"),
    ]
    fields = ("code", "grootheidcode", "tijdstip_laatste_meting")
    catalogue_df = table(
        schemas.SERIES_CATALOGUE_SCHEMA,
        [dict(zip(fields, entry)) for entry in entries * 2],
    )
    facts_df = facts(
        make_fact("2023-01-01", 1),
        make_fact("2023-01-10", 1),
        make_fact("2026-04-01", 1),
        make_fact("2026-03-31 23:59", 1, 2),
        make_fact("2024-01-01", None, 3),
    )
    stations_df = stations("early", "late", "never")
    reliability_df = quality.compute_station_reliability(
        facts=facts_df, stations=stations_df, catalogue=catalogue_df
    )
    assert collect_rows(reliability_df) == [
        ("early", True, 2, "2023-01-10", 1176),
        ("late", False, 1, "2026-03-31", 1185),
        ("never", False, 0, None, 1186),
    ]


def test_completeness_counts_distinct_time_slots_and_ignores_nulls():
    facts_df = facts(
        make_fact("2024-02-01 00:00", 1),
        make_fact("2024-02-01 00:09:59", 1, quality_code=25),
        make_fact("2024-02-01 00:10", 1, quality_code=None),
        make_fact("2024-02-29 23:50", None, quality_code=99),
        make_fact("2024-03-01", 1, proces_type="verwachting"),
    )
    assert collect_rows(quality.profile_data_quality(facts_df)) == [
        (1, "WATHTE", "2024-02", 4, 1, 2, 1, 2, 4176, 200 / 4176)
    ]


def test_revision_requires_two_distinct_values_counting_no_data_as_one():
    readings_df = make_feed(
        make_polled_reading("2026-03-01", 5.0),
        make_polled_reading(
            "2026-03-01", 999999.0, ts_text="2026-03-01T01:00:00+01:00"
        ),
        make_polled_reading("2026-03-01", 5.0),
        make_polled_reading("2026-03-01", 7.0, hoedanigheid="TAW"),
        make_polled_reading("2026-03-02", None),
        make_polled_reading("2026-03-02", float("nan")),
    )
    assert collect_rows(snapshots.find_reading_revisions(readings_df)) == [
        (
            "a",
            "2026-03-01 00:00",
            "WATHTE",
            "meting",
            "NAP",
            3,
            2,
            5.0,
            5.0,
            "2026-04-03 00:00",
        )
    ]


def test_datum_offsets_use_first_valid_reading_per_timestamp():
    nap_readings = [(1, 10.0), (1, 99.0), (2, 20.0), (3, 999999.0), (3, 30.0)]
    readings_df = make_feed(
        *[make_polled_reading(f"2026-03-0{day}", value) for day, value in nap_readings],
        *[
            make_polled_reading(f"2026-03-0{day}", 245.0, hoedanigheid="TAW")
            for day in (1, 2, 3, 4)
        ],
    )
    assert collect_rows(snapshots.compute_datum_offsets(readings_df)) == [
        ("a", 2, 230.0, 225.0, 235.0)
    ]


def test_weir_level_difference_matches_on_exact_code_and_timestamp():
    stations_df = stations("x.y.boven", "x.y.beneden", "X.Y.beneden")
    upstream = [
        ("2024-01-01", 1),
        ("2024-01-02", 1),
        ("2024-01-03", 1),
        ("2024-02-01", None),
    ]
    downstream = [
        ("2024-01-01", 1.2),
        ("2024-01-02", 1.3),
        ("2024-01-03 00:01", 9),
        ("2024-02-01", 9),
    ]
    facts_df = facts(
        *[make_fact(*reading) for reading in upstream],
        *[make_fact(*reading, 2) for reading in downstream],
        make_fact("2024-01-03", 9, 3),
    )
    differences_df = network.compute_weir_level_difference(facts_df, stations_df)
    assert collect_rows(differences_df) == [("x.y", "2024-01", 2, -0.3, -0.3, -0.2)]


def test_registry_drift_compares_against_first_entry_per_code():
    stations_df = stations(
        {"code": "a", "river": "Wend"}, {"code": "b", "region": "North"}, "gone"
    )
    registry_df = registry(
        ("a", "a", "Wend"), ("a", "Later", "Zale"), ("b", "B", None), "new"
    )
    assert collect_rows(lists.detect_registry_drift(registry_df, stations_df)) == [
        ("b", "name", "b", "B"),
        ("b", "region", "North", None),
        ("gone", "code", "gone", None),
    ]


def test_link_validation_returns_one_row_per_link_and_problem():
    links_df = table(
        schemas.STATION_LINKS_SCHEMA, map(tuple, ["ab", "ab", "ba", "bc", "xx", "cA"])
    )
    assert collect_rows(
        lists.find_link_problems(links_df, stations("a", "b", "c"))
    ) == [
        ("a", "b", "in_both_directions"),
        ("a", "b", "repeated"),
        ("b", "a", "in_both_directions"),
        ("c", "A", "unknown_downstream"),
        ("x", "x", "to_itself"),
        ("x", "x", "unknown_downstream"),
        ("x", "x", "unknown_upstream"),
    ]


def test_annual_extremes_exclude_suspect_readings_and_use_first_occurrence():
    facts_df = facts(
        make_fact("2024-06-01", 5),
        make_fact("2024-02-01", 5),
        make_fact("2024-12-31 23:59", -2),
        make_fact("2024-03-01", 900, quality_code=25),
        make_fact("2025-01-01", -900, quality_code=None),
    )
    assert collect_rows(levels.find_annual_extremes(facts_df, stations("a"))) == [
        ("a", 2024, 5, "2024-02-01 00:00", -2, "2024-12-31 23:59")
    ]


def test_arrival_delay_counts_whole_days_until_first_poll():
    readings_df = make_feed(
        make_polled_reading("2026-03-31 00:00:01", 1.0),
        make_polled_reading("2026-04-02", 1.0, "b"),
        make_polled_reading("2026-04-02", 1.0),
        make_polled_reading("2026-04-04 00:00:01", 1.0),
        make_polled_reading("2026-03-31 00:00:01", 1.0),
    )
    assert collect_rows(snapshots.compute_arrival_delays(readings_df)) == [
        (-1, 1, 1),
        (0, 2, 2),
        (1, 1, 1),
    ]
