"""Tests for parsing JSON with type mismatches. All malformed documents are synthetic."""

import json
import random
import timeit

from pyspark.sql import functions as F
from pyspark.sql.functions import struct, transform

from riverstage.functions.documents import parse_json_object
from riverstage.ingest.observations import decode_responses, flatten_observations
from riverstage.reports.documents import count_response_field_types
from tests.building import make_response, responses, collect_rows, series, table

DOCUMENT_SCHEMA = "a: ARRAY<STRUCT<b: ARRAY<STRUCT<v: DOUBLE>>, c: STRUCT<v: DOUBLE>>>"


def parse_values(documents: list[str]) -> list:
    """Parse each document and return ``(b[*].v, c.v)`` for every element of its array ``a``."""
    items_col = parse_json_object("text", DOCUMENT_SCHEMA)["a"]
    values_col = transform(
        items_col, lambda item: struct(item["b"]["v"], item["c"]["v"])
    )
    rows = collect_rows(
        table("n INT, text STRING", enumerate(documents)).select(
            "n", values_col.alias("a")
        )
    )
    return [items and [tuple(item.values()) for item in items] for _, items in rows]


def reference_parse_values(document: str):
    def get_typed_field(obj, name: str, expected_type: type):
        value = obj.get(name) if isinstance(obj, dict) else None
        return value if type(value) is expected_type else None

    def extract_values(item):
        points = get_typed_field(item, "b", list)
        point_values = points and [
            get_typed_field(point, "v", float) for point in points
        ]
        return point_values, get_typed_field(
            get_typed_field(item, "c", dict), "v", float
        )

    items = get_typed_field(json.loads(document), "a", list)
    return items and [extract_values(item) for item in items]


def test_parsing_matches_reference_parser_on_random_type_mismatches():
    rng = random.Random(0)

    def maybe_corrupt(value):
        corrupt_values = [
            json.dumps(value),
            [value],
            {"v": value},
            None,
            7.5,
            True,
            "",
            "{x: [y]}",
        ]
        return rng.choice(corrupt_values) if rng.random() < 0.2 else value

    def make_point():
        return maybe_corrupt({"v": maybe_corrupt(rng.random()), "b": "c"})

    def make_item():
        return maybe_corrupt(
            {
                "v": "b",
                "b": maybe_corrupt([make_point(), make_point()]),
                "c": make_point(),
            }
        )

    documents = [
        json.dumps({"a": maybe_corrupt([make_item(), make_item()])}) for _ in range(500)
    ]
    assert parse_values(documents) == [
        reference_parse_values(document) for document in documents
    ]


def test_duplicate_key_uses_last_value_and_its_type():
    stringified_array = json.dumps('[{"v": 1.0}]')
    documents = [
        f'{{"a": [7, {{"b": {stringified_array}, "b": [{{"v": 2.0, "v": 3.0}}]}}]}}',
        f'{{"x": 1, "x": 2, "a": [{{"b": [{{"v": 2.0}}], "b": {stringified_array}}}]}}',
    ]
    assert parse_values(documents) == [[(None, None), ([3], None)], [(None, None)]]


def test_stringified_arrays_and_points_yield_no_values_and_appear_in_audit():
    string_list_series, string_point_series = (
        series(("2024-01-01", 1), ("2024-01-02", 2)) for _ in range(2)
    )
    string_list_series["MetingenLijst"] = json.dumps(
        string_list_series["MetingenLijst"]
    )
    string_point_series["MetingenLijst"][0] = json.dumps(
        string_point_series["MetingenLijst"][0]
    )
    failed_response = make_response("c", string_list_series, http_status=500)
    responses_df = responses(
        make_response("a", string_list_series, string_list_series),
        make_response("b", string_point_series),
        failed_response,
    )

    readings_df = flatten_observations(decode_responses(responses_df))
    assert collect_rows(readings_df, "station_code", "point_no", "value_cm") == [
        ("b", 0, None),
        ("b", 1, 2),
    ]
    assert collect_rows(
        count_response_field_types(responses_df).filter("found_type != expected_type")
    ) == [
        ("$.WaarnemingenLijst[*].AquoMetadata.Grootheid", "object", "missing", 3, 2, 1),
        ("$.WaarnemingenLijst[*].MetingenLijst", "array", "string", 2, 1, 1),
        ("$.WaarnemingenLijst[*].MetingenLijst[*]", "object", "string", 1, 1, 2),
    ]


def test_audit_distinguishes_json_types_and_skips_undecodable_bodies():
    values = [
        "null",
        "true",
        "-1",
        "1.5e3",
        '"[]"',
        "[]",
        "{}",
        '1, "WaarnemingenLijst": []',
    ]
    bodies = [
        f'{{"WaarnemingenLijst": {value}}}' for value in (*values, "NaN", "[]} {")
    ]
    responses_df = responses(
        *[make_response("a", body=body) for body in ("{}", *bodies, "[]", "", None)]
    )
    assert collect_rows(
        count_response_field_types(responses_df),
        "found_type",
        "occurrences",
        "first_request_id",
    ) == [
        ("array", 2, 7),
        ("boolean", 1, 3),
        ("missing", 1, 1),
        ("null", 1, 2),
        ("number", 2, 4),
        ("object", 1, 8),
        ("string", 1, 6),
    ]


def test_audit_runtime_is_comparable_to_decoding_for_large_response():
    responses_df = responses(
        make_response("a", series(*[("2024-01-01", 1.5)] * 60_000))
    )
    audit_rows = []

    def audit():
        audit_rows[:] = collect_rows(
            count_response_field_types(responses_df),
            "path",
            "found_type",
            "occurrences",
        )

    def decode():
        collect_rows(
            flatten_observations(decode_responses(responses_df)).agg(
                F.sum("value_cm").alias("total")
            )
        )

    audit_seconds, decode_seconds = (
        min(timeit.repeat(job, number=1, repeat=2)) for job in (audit, decode)
    )
    assert (
        "$.WaarnemingenLijst[*].MetingenLijst[*].Tijdstip",
        "string",
        60_000,
    ) in audit_rows
    assert audit_seconds < 4 * decode_seconds
