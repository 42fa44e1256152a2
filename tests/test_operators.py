import random
import statistics
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id

from riverstage.operators.dedup import first_per_key, last_per_key
from riverstage.operators.joins import (
    broadcast_limit,
    fits_broadcast,
    join_lookup,
    salted_join,
)
from riverstage.operators.merge import update_by_key
from riverstage.operators.ranking import (
    order_statistics,
    top_per_group,
    with_row_number,
)
from riverstage.operators.search import match_terms
from riverstage.operators.sequences import consecutive_pairs, with_run_number
from riverstage.session import session_settings
from tests.building import collect_rows, table
from tests.comparing import assert_same_rows


def max_partition_share(df) -> float:
    sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(
            df.select(spark_partition_id().alias("task"))
        )
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def skewed():
    """Return skewed rows: about two thirds share one hot key, and some have a null key."""
    rng = random.Random(0)
    keys = rng.choices(["hot", "b", "c", "d", None], weights=[8, 1, 1, 1, 1], k=3000)
    return [(key, n, float(rng.randrange(200))) for n, key in enumerate(keys)]


def test_deduplication_keeps_entire_row_including_nulls():
    duplicates_df = table(
        "k STRING, file STRING, line INT, v INT", [("a", "x", 9), ("a", "y", 1, 5)]
    )
    assert collect_rows(first_per_key(duplicates_df, ["k"], ["file", "line"])) == [
        ("a", "x", 9, None)
    ]
    assert collect_rows(last_per_key(duplicates_df, ["k"], ["file", "line"])) == [
        ("a", "y", 1, 5)
    ]


def test_update_by_key_overwrites_with_nulls_adds_columns_and_does_not_insert():
    stored_df = table("k STRING, old INT, other INT", [("a", 1, 7), ("b", 2, 8)])
    updates_df = table("k STRING, old INT, new INT", [("a", None, 3), ("z", 9, 9)])
    assert collect_rows(update_by_key(stored_df, updates_df, ["k"])) == [
        ("a", None, 7, 3, True),
        ("b", 2, 8, None, False),
    ]


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("64", 64), ("2MB", 2 << 20)]
)
def test_broadcast_limit_is_read_from_session_config(spark, setting, limit):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == limit
        assert fits_broadcast(table("text STRING", [("x" * 100,)])) == (limit > 100)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_and_salted_joins_match_plain_join(skewed, how):
    left_df = table("k STRING, n INT, v DOUBLE", skewed)
    lookup_df = table(
        "k STRING, label STRING", [("hot", "1"), ("hot", "2"), ("b", "3"), (None, "4")]
    )
    expected_df = left_df.join(lookup_df, "k", how)
    assert_same_rows(join_lookup(left_df, lookup_df, ["k"], ["n"], how), expected_df)
    assert_same_rows(salted_join(left_df, lookup_df, ["k"], ["n"], how), expected_df)


def test_salted_join_spreads_hot_key_across_partitions(skewed, as_if_large):
    left_df = table("k STRING, n INT, v DOUBLE", skewed)
    lookup_df = table("k STRING", [("hot",)])
    assert max_partition_share(left_df.join(lookup_df, "k")) == 1
    assert max_partition_share(salted_join(left_df, lookup_df, ["k"], ["n"])) < 0.3


def test_row_numbers_are_contiguous_across_range_partitions(skewed, as_if_large):
    counts, expected = Counter(), {}
    for key, n, _ in sorted(skewed, key=lambda row: (-row[2], row[1])):
        counts[key] += 1
        expected[n] = counts[key]
    source_df = table("k STRING, n INT, v DOUBLE", skewed)
    numbered_df = with_row_number(source_df, "place", [desc("v"), "n"], group=["k"])
    assert dict(collect_rows(numbered_df, "n", "place")) == expected


def test_duplicate_rows_get_consecutive_numbers_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(900, numPartitions=6).select(lit(1).alias("v"))
    numbered_df = with_row_number(duplicates_df, "place", ["v"])
    assert collect_rows(numbered_df, "place") == [
        (row_number,) for row_number in range(1, 901)
    ]
    assert max_partition_share(numbered_df.filter("place > 0")) < 0.6


@pytest.mark.parametrize("count", [3, 1500])
def test_top_rows_per_group(skewed, count):
    top_df = top_per_group(
        table("k STRING, n INT", skewed), "place", ["n"], ["k"], count
    )
    hot_key_values = [n for key, n, _ in skewed if key == "hot"][:count]
    assert collect_rows(top_df.filter("k = 'hot'"), "place", "n") == list(
        enumerate(hot_key_values, 1)
    )


def test_order_statistics_computes_exact_medians(skewed, as_if_large):
    records = [
        *skewed,
        ("even", 0, 1.0),
        ("even", 1, 4.0),
        ("even", 2, None),
        ("lone", 0, 2.0),
    ]
    result_df = order_statistics(
        table("k STRING, n INT, v DOUBLE", records), ["k"], "v"
    )
    expected = set()
    for group in {key for key, _, _ in records}:
        values = [v for key, _, v in records if key == group and v is not None]
        expected.add(
            (group, len(values), min(values), statistics.median(values), max(values))
        )
    assert set(collect_rows(result_df)) == expected


def test_consecutive_pairs_span_empty_blocks():
    times = sorted(random.Random(1).choices(range(2000), k=150))
    source_df = table("s STRING, t INT", [*[("a", t) for t in times], ("lone", 5)])
    pairs_df = consecutive_pairs(source_df, ["s"], col("t"), block=floor(col("t") / 10))
    assert collect_rows(pairs_df) == [("a", *pair) for pair in pairwise(times)]


def test_run_gap_is_measured_from_running_max_of_interval_ends():
    intervals_df = table(
        "s INT, a INT, b INT", [(1, 0, 50), (1, 5, 6), (1, 52, 52), (1, 55, 60)]
    )
    runs_df = with_run_number(intervals_df, ["s"], col("a"), col("b"), max_gap=2)
    assert collect_rows(runs_df, "a", "run_no") == [(0, 0), (5, 0), (52, 0), (55, 1)]


@pytest.mark.parametrize("max_inline_terms", [0, 100])
def test_both_search_strategies_match_literal_substrings(max_inline_terms):
    places = [
        ("Dijk.Haven", "a_e"),
        ("dijkxhaven", "abe 100%"),
        (None, "Ëiland"),
        ("", None),
    ]
    terms = ["dijk.haven", "dijk", "dijk", "a_e", "%", "ëi", "n", "", "Dijk", "havena"]
    matches_df = match_terms(
        table(
            "n INT, name STRING, code STRING",
            [(n, *place) for n, place in enumerate(places)],
        ),
        table("term STRING", [(term,) for term in terms]),
        ["name", "code"],
        max_inline_terms,
    )
    assert collect_rows(matches_df, "n", "term") == sorted(
        (n, term)
        for n, place in enumerate(places)
        for term in set(terms)
        if any(term in (text or "").lower() for text in place)
    )
