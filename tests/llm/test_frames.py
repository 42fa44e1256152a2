from collections import Counter

import pytest
from pyspark.sql.functions import col, nullifzero

from riverstage.llm import frames
from riverstage.llm.mixing import mix_sources
from tests.llm.corpus import make_partitioned_df


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Disable lookup broadcasts and record the input row count of each shuffle join."""
    row_counts, salted_join = [], frames.salted_join

    def count_and_join(df, *args):
        row_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "salted_join", count_and_join)
    return row_counts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_wide_skips_shuffle_for_unmatched_rows(spark, shuffled, how):
    df = spark.range(4000).select(nullifzero(col("id") % 2000).alias("key"), "id")
    lookup_df = spark.range(0, 3000, 20).select(
        col("id").alias("key"), (-col("id")).alias("mark")
    )
    joined_df = frames.join_wide(df, lookup_df, ["key"], how)
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )
    assert 198 <= shuffled[0] < 300


def test_mix_sources_skips_shuffle_for_source_sampled_in_full_epochs(
    shuffled, monkeypatch
):
    corpus = [(n, "whole" if n < 1000 else "part", n % 50 + 1) for n in range(1500)]
    docs_df = make_partitioned_df("doc_id long, source string, size long", corpus)
    weights_df = make_partitioned_df(
        "source string, weight double", [("whole", 9.0), ("part", 1.0)]
    )
    results = []
    for max_broadcast_rows in (1000, 2):
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
        results.append(
            Counter(mix_sources(docs_df, col("size"), weights_df, 1.5, 2).collect())
        )
    assert results[0] == results[1]
    assert 0 < shuffled[-1] < 550
