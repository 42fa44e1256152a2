"""Tests for physical plan properties that determine whether a query scales on a cluster."""

import re
from datetime import date, timedelta

import pytest

from riverstage.ingest.cleaning import get_candidate_stored_keys
from riverstage.ingest.observations import get_latest_attempts
from riverstage.ingest.requests import REQUEST_KEY
from riverstage.plans import (
    acquisition,
    catalogue,
    levels,
    network,
    quality,
    thresholds,
)
from riverstage.reports.snapshots import find_reading_revisions, sample_snapshot_head
from riverstage.sources.tables import Tables
from tests.building import make_fact, facts, collect_rows


@pytest.fixture
def explain(spark, small_data, capsys):
    def get_plan(query_or_df) -> str:
        df = (
            query_or_df(spark, str(small_data))
            if callable(query_or_df)
            else query_or_df
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def tables(spark, small_data):
    return Tables(spark, str(small_data))


def test_scan_uses_predicate_pushdown_and_column_pruning(explain):
    plan = explain(thresholds.threshold_days)
    assert "EqualTo(grootheid,WATHTE), EqualTo(proces_type,meting)" in plan
    assert not re.search(r"ReadSchema:.*(status|hoedanigheid|region)", plan)
    assert "partial_max" in plan
    assert "partial_sum" not in plan


def test_late_reading_adds_only_its_date_to_scan(explain, tables, as_if_large):
    incoming_df = facts(
        make_fact("2026-03-30", 1),
        make_fact("2026-03-31", 1),
        make_fact("2023-06-01", 1),
    )
    candidates_df = get_candidate_stored_keys(incoming_df, tables.facts())
    assert re.search(
        r"PushedFilters:.*Or\(And\(GreaterThanOrEqual\(measured_at",
        explain(candidates_df),
    )
    candidate_dates = {
        measured_at[:10]
        for (measured_at,) in collect_rows(candidates_df, "measured_at")
    }
    assert candidate_dates == {"2023-06-01", "2026-03-30", "2026-03-31"}


def test_candidate_keys_are_exact_when_date_ranges_exceed_pushdown_limit(as_if_large):
    daily_facts = [
        make_fact(str(date(2024, 1, 1) + timedelta(days=n)), 1) for n in range(300)
    ]
    candidates_df = get_candidate_stored_keys(
        facts(*daily_facts[5:290:7]), facts(*daily_facts)
    )
    assert collect_rows(candidates_df, "measured_at") == collect_rows(
        facts(*daily_facts[5:290:7]), "measured_at"
    )


def test_load_reads_only_affected_month_partitions(warehouse):
    warehouse.append_facts(
        facts(make_fact("2023-12-31 23:59", 1), make_fact("2024-01-01", 2))
    )
    stored_df = warehouse.facts_covering([date(2024, 1, 31)])
    assert ["/month=202401/" in path for path in stored_df.inputFiles()] == [True]
    assert collect_rows(stored_df, "value_cm") == [(2,)]


def test_head_sample_applies_limit_before_shuffle(explain, tables):
    assert "row_number(), 100, Partial" in explain(
        sample_snapshot_head(tables.polled_readings())
    )


def test_timestamps_and_response_bodies_are_parsed_once(explain, tables):
    assert (
        explain(find_reading_revisions(tables.polled_readings())).count("as timestamp)")
        == 1
    )
    full_body_parses = re.findall(
        r"from_json\(StructField\(seal_\w+,ArrayType\(StructType\(StructField\(Waarnemingen",
        explain(acquisition.flatten_observations),
    )
    assert len(full_body_parses) == 1


def test_get_latest_attempts_does_not_shuffle_response_bodies(explain, tables):
    plan = explain(get_latest_attempts(tables.responses(), REQUEST_KEY))
    assert "BroadcastHashJoin LeftAnti" in plan
    assert "hashpartitioning" not in plan


def test_threshold_days_applies_threshold_before_first_aggregate(explain):
    operators = re.findall(
        r"^\(\d+\) (\w+)", explain(thresholds.threshold_days), re.MULTILINE
    )
    assert operators.index("BroadcastHashJoin") < operators.index("HashAggregate")


def test_alarm_days_avoids_expand_operator(explain):
    assert "Expand" not in explain(thresholds.alarm_days)


@pytest.mark.parametrize(
    "query",
    [
        acquisition.backfill_requests,
        acquisition.ingest_summary,
        catalogue.catalogue_counts,
        catalogue.search_locations,
        levels.monthly_levels,
        network.nearby_stations,
        catalogue.station_namesakes,
        quality.missing_days,
    ],
)
def test_grid_and_search_queries_avoid_cross_joins_and_python_udfs(
    explain, query, as_if_large
):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", explain(query))


def test_forecast_error_profile_uses_single_scan_without_self_join(explain):
    plan = explain(quality.forecast_error_profile)
    assert len(re.findall("Location:.*fact_measurements", plan)) == 1
    assert "Join" not in plan


def test_propagation_lag_avoids_cross_join_and_uses_arrow_batches(explain, as_if_large):
    plan = explain(network.propagation_lag)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert "MapInArrow" in plan


def test_report_does_not_force_broadcast_join(explain, as_if_large):
    assert "Broadcast" not in explain(thresholds.threshold_days)
