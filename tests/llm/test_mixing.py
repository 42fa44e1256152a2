import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riverstage.llm.budget_fitting import closest_subset, fit_budget
from riverstage.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from riverstage.llm.words import word_count
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    records,
    make_partitioned_df,
    add_conflicting_columns,
)

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def nearest_subset_sum(available: dict[int, int], budget: int) -> int:
    sums = {0}
    for length, count in available.items():
        sums = {
            total + num_selected * length
            for total in sums
            for num_selected in range(count + 1)
        }
    return min(sums, key=lambda total: (abs(total - budget), total))


def assert_finds_nearest_subset_sum(
    solver, available: dict[int, int], budget: int, **options
):
    lengths, counts = np.array(list(available.items())).T
    selected_counts = solver(lengths, counts, budget, seed=1, **options)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ lengths == nearest_subset_sum(available, budget)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(0, 9), min_size=1),
    st.integers(0, 400),
)
def test_knapsack_finds_nearest_sum(available, budget):
    assert_finds_nearest_subset_sum(closest_subset, available, budget)


def test_fit_budget_finds_nearest_sum_with_minimal_initial_search():
    rng = random.Random(0)
    for _ in range(1500):
        available = {rng.randint(1, 14): rng.choice([1, 2, 90]) for _ in range(3)}
        budget = rng.randint(0, sum(length * n for length, n in available.items()) + 9)
        assert_finds_nearest_subset_sum(fit_budget, available, budget, searched=1)


@pytest.mark.parametrize(
    ("available", "budget"),
    [
        ({24_000: 1, 38_000: 1, 41_000: 1, 192_000: 1}, 216_000),
        ({20_000: 11, 19_000: 11}, 220_000),
        ({10**9 + 7: 3, 10**9: 4, 5: 2}, 4 * 10**9 + 500),
    ],
)
def test_fit_budget_finds_nearest_sum_for_long_documents(available, budget):
    assert_finds_nearest_subset_sum(fit_budget, available, budget)


def test_fit_budget_avoids_exhaustive_search_for_large_unreachable_budget():
    lengths = np.array([1, 1000])
    assert (
        fit_budget(lengths, np.array([1, 10**10]), 10**12 + 400, seed=0) @ lengths
        == 10**12 + 1
    )


def test_plan_mix_finds_nearest_achievable_sum_per_source():
    rng = random.Random(0)
    corpus = [(n, f"source {n % 4}", rng.randrange(10**5)) for n in range(36)]
    weights = make_partitioned_df(
        WEIGHTS_SCHEMA, [(f"source {n}", 4.0 + n) for n in range(4)]
    )
    plan = plan_mix(
        make_partitioned_df(SIZED_DOCUMENTS_SCHEMA, corpus),
        col("size"),
        weights,
        0.5,
        1,
    ).toPandas()
    for _, group in plan.groupby("source"):
        sizes = group["size"]
        target = round(group.target.max())
        assert sizes @ group.copies == nearest_subset_sum(Counter(sizes), target)


def test_fit_budget_meets_large_budget_exactly_with_proportional_sampling():
    lengths = np.arange(7, 5000, 3)
    counts = 10**12 // lengths**2
    budget = int(lengths @ counts) * 3 // 10 + 1
    selected_counts = fit_budget(lengths, counts, budget, seed=0)
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=0.001)


def test_weights_cycle_over_sources_in_code_point_order():
    sources = ["B", "a10", "a2", "\uffee", "\U0001f30a", None]
    weights = assign_cyclic_weights(
        documents((1, "", source) for source in sources * 2), [5, 2, 1, 7]
    )
    assert dict(collect_rows(weights)) == dict(
        zip(sources, [5, 2, 1, 7, 5, 2], strict=True)
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {
        "tiny": 10,
        "small": 100,
        "large": 500,
        None: 290,
        "unweighted": 100,
        "empty": 0,
    }
    corpus = [
        (n, source, size // 10) for source, size in sizes.items() for n in range(10)
    ]
    weights = [
        ("tiny", 5.0),
        ("small", 1.0),
        ("large", 2.0),
        ("large", 1.0),
        (None, 1.0),
    ]
    weights += [("empty", 1.0), ("absent", 9.0), ("unweighted", None)]
    plan = plan_mix(
        make_partitioned_df(SIZED_DOCUMENTS_SCHEMA, corpus),
        col("size"),
        make_partitioned_df(WEIGHTS_SCHEMA, weights),
        1.5,
        2,
    )
    totals = plan.groupBy("source", "source_size", "target").agg(
        F.sum("copies").alias("copies")
    )
    assert collect_rows(totals) == [
        (None, 290, 320, 11),
        ("empty", 0, 0, 0),
        ("large", 500, 960, 19),
        ("small", 100, 200, 20),
        ("tiny", 10, 20, 20),
        ("unweighted", 100, 0, 0),
    ]


def test_sampling_meets_targets_and_depends_only_on_seed(as_if_large):
    rng = random.Random(0)
    corpus = [(n, "hot", 50) for n in range(2000, 3000)]
    corpus += [
        (n, rng.choice(["hot", "cold"]), rng.randrange(400)) for n in range(2000)
    ]
    weights = make_partitioned_df(WEIGHTS_SCHEMA, [("hot", 1.0), ("cold", 2.0)])

    def build_plan(num_partitions, seed):
        plan_df = plan_mix(
            make_partitioned_df(SIZED_DOCUMENTS_SCHEMA, corpus, num_partitions),
            col("size"),
            weights,
            1,
            3,
            seed,
        )
        return plan_df.toPandas().sort_values("doc_id", ignore_index=True)

    baseline = build_plan(3, seed=1)
    for _, group in baseline.groupby("source"):
        assert group["size"] @ group.copies == round(group.target.iloc[0])
        assert group.copies.max() - group.copies.min() == 1
    assert baseline.equals(build_plan(5, seed=1))
    assert not baseline.equals(build_plan(3, seed=2))


def test_mix_sources_repeats_edge_case_rows_unchanged():
    input_df = add_conflicting_columns(documents(EDGE_CASE_ROWS), "size", "copies")
    weights = assign_cyclic_weights(input_df, [1])
    mixed_rows = records(
        mix_sources(input_df, word_count(col("text")), weights, 5, max_repeats=2)
    )
    assert list(mixed_rows[0]) == input_df.columns
    assert Counter(tuple(row.values())[:3] for row in mixed_rows) == Counter(
        EDGE_CASE_ROWS * 2
    )
    assert_conflicting_columns_preserved(mixed_rows)
