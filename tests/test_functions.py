from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, to_json, transform

from riverstage.domain import BACKFILL_PERIOD, CALENDAR_PERIOD, Period
from riverstage.functions import numbers, times
from riverstage.functions.documents import to_compact_json, parse_json_object
from riverstage.functions.geo import great_circle_km
from riverstage.reports.rollups import round_for_report
from tests.building import collect_rows, table


def evaluate_expression(expression: Column, data_type: str, inputs) -> dict:
    """Evaluate ``expression`` with each input in column ``x`` and map the inputs to their results."""
    result_df = table(f"n INT, x {data_type}", enumerate(inputs)).select(
        "n", expression.alias("y")
    )
    return dict(zip(inputs, [y for _, y in collect_rows(result_df)], strict=True))


def test_parse_timestamp_requires_valid_date_and_time_zone():
    expected = {
        "2024-01-01T00:30:00.000+01:00": "2023-12-31 23:30",
        "2024-02-29T12:00:05Z": "2024-02-29 12:00:05",
        "2024-06-01T12:00-0330": "2024-06-01 15:30",
        "2024-06-01T12:00:00.000": None,
        "2024-06-01 12:00:00Z": None,
        "2024-06-01T12:00:00Z\n": None,
        "2023-02-29T12:00:00Z": None,
        "00-00-0000 00:00": None,
        "": None,
        None: None,
    }
    assert (
        evaluate_expression(times.parse_timestamp("x"), "STRING", expected) == expected
    )


def test_date_and_hour_are_extracted_in_utc():
    timestamps = ["2024-01-01 00:00", "2023-12-31 23:59:59", "1969-12-31 23:00"]
    days = evaluate_expression(times.utc_date("x"), "TIMESTAMP", timestamps)
    hours = evaluate_expression(times.utc_hour("x"), "TIMESTAMP", timestamps)
    assert list(days.values()) == ["2024-01-01", "2023-12-31", "1969-12-31"]
    assert list(hours.values()) == [0, 23, 23]


def test_add_seconds_ignores_daylight_saving_time():
    expected = {"2024-03-12 12:00": "2024-03-05 12:00"}
    assert (
        evaluate_expression(times.add_seconds("x", -7 * 86400), "TIMESTAMP", expected)
        == expected
    )


def test_format_utc_seconds_truncates_fractional_seconds():
    expected = {"2024-03-10 05:04:03.900": "2024-03-10T05:04:03.000+00:00"}
    assert (
        evaluate_expression(times.format_utc_seconds("x"), "TIMESTAMP", expected)
        == expected
    )


def test_calendar_labels():
    def evaluate_label(expression: Column) -> object:
        return evaluate_expression(expression, "DATE", ["2023-01-01"])["2023-01-01"]

    assert evaluate_label(times.date_key("x")) == 20230101
    assert evaluate_label(times.month_label("x")) == "2023-01"
    assert evaluate_label(times.iso_year("x")) == 2022
    assert (
        evaluate_label(times.year_span_label("x", lit(date(2026, 3, 31))))
        == "2023 – 2026"
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        times.timestamp_literal(datetime(2024, 1, 1))


def test_period_bounds_are_inclusive():
    assert (BACKFILL_PERIOD.days, BACKFILL_PERIOD.slots) == (1186, 170784)
    assert CALENDAR_PERIOD.days == 1461
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_to_stored_decimal_parses_strings():
    expected = {
        "1.0005": 1.001,
        "-1.0005": -1.001,
        "999998.9996": 999999.0,
        "999999": None,
        "9.99999999E8": None,
        "-9999": -9999.0,
        "-Infinity": None,
        "NaN": None,
        "--": None,
        " 12.5 ": None,
        None: None,
    }
    assert (
        evaluate_expression(numbers.to_stored_decimal("x"), "STRING", expected)
        == expected
    )


def test_to_stored_decimal_rounds_doubles_by_their_string_representation():
    expected = {1.0005: 1.001, 2.6745: 2.675, float("inf"): None, float("nan"): None}
    assert (
        evaluate_expression(numbers.to_stored_decimal("x"), "DOUBLE", expected)
        == expected
    )


def test_parse_quality_code_accepts_only_integers():
    expected = {"00": 0, "25.0": 25, "2.5": None, "70000": None, "x": None, "": None}
    assert (
        evaluate_expression(numbers.parse_quality_code("x"), "STRING", expected)
        == expected
    )


def test_means_round_ties_away_from_zero_and_near_ties_down():
    ratios = [(-0.5, 2), (4999999, 100000000), (0.5, 2), (1, 0)]
    sums_df = table("total DECIMAL(28,3), n BIGINT", ratios)
    means_df = sums_df.select(
        round_for_report(numbers.exact_ratio("total", "n")).alias("mean")
    )
    assert collect_rows(means_df) == [(None,), (-0.3,), (0.0,), (0.3,)]


def test_parse_json_object_accepts_only_a_single_well_formed_object():
    # The malformed documents are synthetic.
    expected = {
        '{"v": 1, "other": [{}]}': '{"v":1.0}',
        ' {"v": 1, "v": 2}\n': '{"v":2.0}',
        '{"v": "text"}': "{}",
        "{}": "{}",
        '{"v": 1': None,
        '{"v": 1}}': None,
        '{"v": 1} {"v": 2}': None,
        '{"v": 1},{"v": 2}': None,
        '{"v": 1},"x":1': None,
        '{"v": 1},"closed":true} <html>': None,
        '{"v": 1}],"x":[1': None,
        '{"v": "text"},{}]}': None,
        '{"v": 1, "other": [1,]}': None,
        "{'v': 1}": None,
        '{"v": NaN}': None,
        '[{"v": 1}]': None,
        "null": None,
        "": None,
        None: None,
    }
    assert (
        evaluate_expression(
            to_json(parse_json_object("x", "v: DOUBLE")), "STRING", expected
        )
        == expected
    )


def test_parse_json_object_nulls_only_array_elements_with_schema_mismatch():
    # The malformed documents are synthetic.
    expected = {
        '{"a": [{"b": [{"v": 1}, 7, [], {"v": 2}]}]}': [[1, None, None, 2]],
        '{"a": ["x", {"b": {}}, {"b": [{"v": [1]}, {"v": 3}]}]}': [
            None,
            None,
            [None, 3],
        ],
        '{"a": [7, {"b": []}]': None,
    }
    parsed = parse_json_object("x", "a: ARRAY<STRUCT<b: ARRAY<STRUCT<v: DOUBLE>>>>")
    values = transform(parsed["a"], lambda item: item["b"]["v"])
    assert evaluate_expression(values, "STRING", expected) == expected


def test_compact_json_preserves_nulls_and_non_ascii_characters():
    expected = {None: '{"x":null}', 'Ë "q"': '{"x":"Ë \\"q\\""}'}
    assert evaluate_expression(to_compact_json("x"), "STRING", expected) == expected


def test_great_circle_distance_along_equator():
    zero = lit(0.0)
    distances = evaluate_expression(
        great_circle_km(zero, zero, zero, col("x")), "DOUBLE", [0.0, 1.0, 180.0]
    )
    assert list(distances.values()) == pytest.approx([0, 111.194927, 20015.086796])
