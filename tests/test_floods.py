"""Tests for flood waves and derived alarm heights, using hand-computed expected values."""

import random

from pyspark.sql.functions import col

from riverstage.jobs.publish import publish_alarm_heights, publish_flood_waves
from riverstage.operators.sequences import local_maxima
from riverstage.sources.commits import read_published
from riverstage.sources.schemas import ALARM_LEVELS_SCHEMA, STATION_LINKS_SCHEMA
from tests.building import make_fact, facts, collect_rows, stations, table


def test_local_maxima_match_brute_force(as_if_large):
    rng = random.Random(0)
    rows = [(n % 2, rng.randint(-300, 300), rng.random()) for n in range(400)]
    points_df = table("series INT, time LONG, merit DOUBLE", rows)
    maxima_df = local_maxima(points_df, ["series"], col("merit"), col("time"), reach=9)
    assert collect_rows(maxima_df) == sorted(
        (series, time, score)
        for series, time, score in rows
        if score == max(m for s, t, m in rows if s == series and abs(t - time) <= 9)
    )


def test_flood_waves_link_crests_downstream_only_with_inclusive_time_windows(
    spark, warehouse, tmp_path
):
    station_rows = [{"code": code, "licht_verhoogd": 100} for code in "abcd"]
    warehouse.station_table.append(stations(*station_rows))
    warehouse.append_facts(
        facts(
            make_fact("2024-01-02", 150, 1),
            make_fact("2024-01-02", 150, 1),
            make_fact("2024-01-05", 150, 1),
            make_fact("2024-01-08 00:00:01", 101, 1),
            make_fact("2024-01-04", 120, 2),
            make_fact("2024-01-04 01:00", 999, 2, quality_code=25),
            make_fact("2024-01-03 12:30", 130, 3),
            make_fact("2024-01-06 00:00:01", 140, 4),
            make_fact("2024-02-01", 100, 4),
        )
    )
    links_df = table(STATION_LINKS_SCHEMA, ["ab", "ab", "bb", "cb", "bd"])
    waves_df = publish_flood_waves(warehouse, links_df, str(tmp_path))
    assert collect_rows(waves_df, "id", "wave_id", "travel_hours", "wave_stations") == [
        (1, 1, 0, 3),
        (4, 4, 0, 1),
        (5, 1, 48, 3),
        (7, 1, 36.5, 3),
        (8, 8, 0, 1),
    ]
    publish_flood_waves(
        warehouse, links_df, str(tmp_path), crest_hours=73, travel_hours=49
    )
    published_df = read_published(spark, f"{tmp_path}/flood_waves")
    assert collect_rows(published_df, "id", "wave_id") == [
        (1, 1),
        (5, 1),
        (7, 1),
        (8, 1),
    ]


def test_alarm_heights_match_exceedance_frequency_of_nearest_reference_per_alarm(
    warehouse, tmp_path
):
    warehouse.station_table.append(stations("a", "b", "c"))
    peaks = {1: [100, 300, 200, 50], 3: [7, 9, 9, None, 99]}
    good_facts = [
        make_fact(f"2024-01-0{n}", cm, station_id)
        for station_id in peaks
        for n, cm in enumerate(peaks[station_id], 1)
    ]
    warehouse.append_facts(
        facts(make_fact("2024-01-01 12:00", 500, 3, quality_code=25), *good_facts)
    )
    official_levels = [
        ("a", "yellow", None, 200),
        ("a", "yellow", None, 250),
        ("a", "red", None, 301),
    ]
    official_levels += [
        ("b", "orange", None, 5),
        ("b", "yellow", "winter", 1),
        ("x", "red", None, 1),
    ]
    links_df = table(STATION_LINKS_SCHEMA, ["ab", "bx", "xc", "cx"])
    heights_df = publish_alarm_heights(
        table(ALARM_LEVELS_SCHEMA, official_levels), links_df, warehouse, str(tmp_path)
    )
    assert collect_rows(heights_df) == [
        ("a", "orange", "none", None, None, None, None),
        ("a", "red", "official", 301, None, None, None),
        ("a", "yellow", "official", 200, None, None, None),
        ("b", "orange", "official", 5, None, None, None),
        ("b", "red", "none", None, "a", 0, 0),
        ("b", "yellow", "none", None, "a", 0, 0),
        ("c", "orange", "none", None, "b", 0, 0),
        ("c", "red", "none", None, "a", 3, 0),
        ("c", "yellow", "illustrative", 9, "a", 3, 2),
    ]
    assert (
        warehouse.station_table.last_number() == warehouse.fact_table.last_number() == 1
    )
