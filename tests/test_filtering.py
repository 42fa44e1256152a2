"""Tests that the Bloom filter and n-gram index prune most rows without false negatives."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    format_string,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from riverstage.domain import FACT_KEY
from riverstage.ingest.cleaning import get_new_facts, get_candidate_stored_keys
from riverstage.operators.bloom import BLOCK_BYTES, apply_bloom_filter
from riverstage.operators.search import find_ngram_candidates, match_terms
from riverstage.session import session_settings
from tests.building import collect_rows, table


def limit_broadcast_size(spark, blocks: int):
    conf = {"spark.sql.autoBroadcastJoinThreshold": str(blocks * BLOCK_BYTES)}
    return session_settings(spark, conf)


@pytest.fixture(scope="module")
def dense_days(spark):
    """Return two days of fact keys for 1,000 stations reporting every ten minutes."""
    return spark.range(288_000).select(
        "id",
        (col("id") % 1000).alias("station_id"),
        timestamp_seconds(floor(col("id") / 1000) * 600).alias("measured_at"),
        lit("meting").alias("proces_type"),
        lit("WATHTE").alias("grootheid"),
    )


@pytest.mark.parametrize(
    ("blocks", "most_others"), [(1000, 1000), (10, 100_000), (0, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, blocks, most_others):
    key_hash = when(col("id") >= 0, xxhash64("id"))
    with limit_broadcast_size(spark, blocks):
        filtered_df = apply_bloom_filter(
            spark.range(-5, 110_000), spark.range(10_000), key_hash, 10_000
        )
    is_member = col("id") < 10_000
    member_count, false_positive_count = filtered_df.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert member_count == 10_005
    assert false_positive_count <= most_others


@pytest.mark.parametrize(
    "blocks", [1000, 70, 4], ids=["by instant", "by hour", "by day"]
)
def test_candidate_keys_have_low_false_positive_rate_on_dense_days(
    spark, dense_days, blocks
):
    incoming_df = dense_days.filter("station_id < 50")
    with limit_broadcast_size(spark, blocks):
        assert (
            14_400
            <= get_candidate_stored_keys(incoming_df, dense_days).count()
            < 14_400 + 288_000 * 0.02
        )
        assert get_new_facts(incoming_df, dense_days, ["id"]).count() == 0


def test_late_reading_is_filtered_precisely_when_another_day_exceeds_filter_capacity(
    spark, dense_days
):
    incoming_df = dense_days.filter("id = 7 OR id >= 144000")
    with limit_broadcast_size(spark, 1):
        candidates_df = get_candidate_stored_keys(incoming_df, dense_days)
    assert (
        candidates_df.count()
        == candidates_df.join(incoming_df, list(FACT_KEY)).count()
        == 144_001
    )


def test_ngram_index_stays_selective_for_terms_with_common_prefix(spark):
    name_col = format_string("gauge at the lock of place %05d", "id")
    locations_df = spark.range(20_000).select(name_col.alias("name"))
    terms_df = spark.range(15_000, 25_000).select(name_col.alias("term"))
    assert find_ngram_candidates(locations_df, terms_df, ["name"]).count() == 5000
    assert (
        match_terms(locations_df, terms_df, ["name"]).filter("name = term").count()
        == 5000
    )


def test_ngram_index_matches_brute_force_search(as_if_large):
    rng = random.Random(0)

    def make_random_text(max_length: int) -> str:
        return "".join(rng.choices("aab🌊", k=rng.randint(0, max_length)))

    locations = [
        (make_random_text(30).upper(), rng.choice([None, make_random_text(9)]))
        for _ in range(200)
    ] * 2
    terms = [make_random_text(11) for _ in range(900)]
    terms_df = table("term STRING", zip([*terms, None]))
    matches_df = match_terms(
        table("name STRING, code STRING", locations), terms_df, ["name", "code"]
    )
    assert sorted(collect_rows(matches_df), key=str) == sorted(
        (
            (*location, term)
            for location in locations
            for term in set(terms)
            if any(term in (value or "").lower() for value in location)
        ),
        key=str,
    )
