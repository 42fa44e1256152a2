import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import bitwise_not, col, lit

from riverstage.llm import radix_sort
from riverstage.llm.radix_sort import with_radix_rank
from riverstage.llm.resampling import (
    SamplingConfig,
    ImportanceModel,
    select_sampled_documents,
    fit_importance,
    resample,
)
from tests.building import collect_rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    records,
    make_partitioned_df,
    add_conflicting_columns,
)


def hash_feature_buckets(text) -> list[int]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return [
        zlib.crc32(feature) % 10_000
        for feature in words + [*map(b" ".join, pairwise(words))]
    ]


def brute_force_resample(corpus, target, config: SamplingConfig) -> Counter:
    features = [hash_feature_buckets(text) for _, text, *_ in corpus]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target for bucket in hash_feature_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        n: math.floor(
            1000
            * math.log(
                (target_counts[n] + 1)
                * source_total
                / ((source_counts[n] + 1) * target_total)
            )
        )
        for n in source_counts
    }
    scored = []
    for (doc_id, *_), buckets in zip(corpus, features, strict=True):
        hash_key = f"{config.seed}:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        noise = math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))
        scored.append([doc_id, len(buckets), weight, weight + noise, None])
    candidates = [row for row in scored if row[1] >= 2 * config.min_words - 1]
    candidates.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        candidates[: config.percent * len(candidates) // 100], 1
    ):
        row[4] = rank
    return Counter(map(tuple, scored))


def fit_model(corpus_df, target) -> ImportanceModel:
    return fit_importance(corpus_df, table("text string", zip(target)))


def test_radix_rank_matches_stable_sort(as_if_large):
    rng = random.Random(0)
    keys = [
        (rng.choice([7, 7, None, rng.randint(-20, 20)]), n % 9) for n in range(3000)
    ]
    keys_df = table(
        "major long, minor int, n int", [(*key, n) for n, key in enumerate(keys)]
    )
    keys_df = keys_df.repartitionByRange(5, "n").sortWithinPartitions("n")
    ranked_df = with_radix_rank(
        keys_df, [bitwise_not("major"), col("minor")], digit_bits=3
    )
    order = sorted(
        range(3000), key=lambda n: (keys[n][0] is None, -(keys[n][0] or 0), keys[n][1])
    )
    assert collect_rows(ranked_df, "rank", "n") == list(enumerate(order, 1))


def test_radix_rank_supports_full_bigint_range_and_skips_constant_bits(monkeypatch):
    passes = []
    counting_pass = radix_sort._counting_pass
    monkeypatch.setattr(
        radix_sort,
        "_counting_pass",
        lambda *args: passes.append(1) or counting_pass(*args),
    )
    wide = [-(2**63), -1, 0, 2**40, 2**63 - 1]
    narrow = [2**62 - 5, 2**62, 2**62 + 60_000]
    for values, expected_passes in [(wide, 4), (narrow, 1), ([3, 3, 3], 1), ([], 1)]:
        passes.clear()
        ranked_df = with_radix_rank(
            make_partitioned_df("key long", zip(values)), [col("key")]
        )
        assert collect_rows(ranked_df, "rank", "key") == list(enumerate(values, 1))
        assert len(passes) == expected_passes


def test_resample_matches_brute_force_and_favours_texts_similar_to_target():
    corpus = [
        (n, make_random_text(n, 15 + n % 40, 5000 if n % 4 else 30)) for n in range(400)
    ]
    target = [make_random_text(-n, 300, 30).upper() for n in range(1, 20)]
    actual = collect_rows(
        resample(documents(corpus), fit_model(documents(corpus), target))
    )
    assert Counter(actual) == brute_force_resample(corpus, target, SamplingConfig())
    is_similar = [doc_id % 4 == 0 for doc_id, *_, rank in actual if rank]
    assert sum(is_similar) / len(is_similar) > 0.45


@pytest.mark.parametrize("target", [[], [None, "", "The same, ROW"]])
def test_resample_handles_edge_case_rows_and_conflicting_columns(target):
    edge_case_df = add_conflicting_columns(
        documents(EDGE_CASE_ROWS), "score", "rank", "found"
    )
    config = SamplingConfig(80, min_words=0)
    actual = collect_rows(
        resample(edge_case_df, fit_model(edge_case_df, target), config)
    )
    assert Counter(actual) == brute_force_resample(EDGE_CASE_ROWS, target, config)


def test_ties_are_broken_by_ascending_id_with_nulls_last(monkeypatch):
    monkeypatch.setattr(SamplingConfig, "noise", lambda _: lit(0))
    corpus_df = documents((doc_id, "word") for doc_id in [5, None, -3, 2**40, 5])
    ranked_df = resample(
        corpus_df, ImportanceModel(np.zeros(10, int)), SamplingConfig(100, min_words=1)
    )
    assert collect_rows(ranked_df, "rank", "doc_id") == [
        (1, -3),
        (2, 5),
        (3, 5),
        (4, 2**40),
        (5, None),
    ]


def test_sampled_rows_are_returned_unchanged():
    corpus_df = add_conflicting_columns(
        documents(
            [(n, make_random_text(n, 10 + n)) for n in range(50)] + EDGE_CASE_ROWS
        ),
        "score",
    )
    model = fit_model(corpus_df, [make_random_text(3, 40)])
    sampled_rows = records(select_sampled_documents(corpus_df, model))
    ranked_ids = collect_rows(
        resample(corpus_df, model).filter("rank IS NOT NULL"), "doc_id"
    )
    assert sorted((row["doc_id"],) for row in sampled_rows) == ranked_ids
    assert len(sampled_rows) == 10 and list(sampled_rows[0]) == corpus_df.columns
    assert_conflicting_columns_preserved(sampled_rows)
