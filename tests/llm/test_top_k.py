from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riverstage.llm import top_k
from riverstage.llm.sorted_lists import SortedListIndex, top_k_in_block
from riverstage.llm.top_k import quantise, top_k_inner_products
from tests.building import collect_rows
from tests.llm.corpus import make_partitioned_df, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list, vectors: list, k: int) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        matches += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(matches)


@pytest.mark.parametrize("largest", [1, 1000, 10**9])
@given(data=st.data(), k=st.integers(1, 5))
def test_block_search_is_exact_with_ties_and_large_scores(largest, data, k):
    vector_strategy = st.lists(st.integers(-largest, largest), min_size=3, max_size=3)
    vectors = data.draw(st.lists(vector_strategy, min_size=1, max_size=40))
    matrix = np.array(vectors)
    ids = np.arange(len(vectors))
    actual = [
        (query, rank, index, score)
        for query, indices, scores in top_k_in_block(matrix, ids, matrix, ids, k)
        for rank, (index, score) in enumerate(
            zip(indices, scores.tolist(), strict=True), 1
        )
    ]
    assert sorted(actual) == brute_force_top_k(
        list(enumerate(vectors)), list(enumerate(vectors)), k
    )


def test_scan_stops_early_when_no_other_vector_can_enter_top_k(monkeypatch):
    unread_counts = []
    original_intervals = SortedListIndex.intervals

    def spy_intervals(index):
        unread_counts.append(index.unread)
        return original_intervals(index)

    monkeypatch.setattr(SortedListIndex, "intervals", spy_intervals)
    matrix = np.random.default_rng(0).integers(-10, 10, (1000, 4))
    matrix[:2] = [[500, -500, 0, 0], [900, -900, 0, 0]]
    query = np.array([[1, -1, 1, 0]])
    ((_, indices, scores),) = top_k_in_block(
        query, np.array([-1]), matrix, np.arange(1000), 2
    )
    assert (indices.tolist(), scores.tolist(), unread_counts) == (
        [1, 0],
        [1800, 1000],
        [250],
    )


def test_later_rounds_compute_bounds_only_for_remaining_candidates(monkeypatch):
    bounds_per_round = Counter()
    original_bounds = SortedListIndex.bounds

    def spy_bounds(index, round_no, queries, candidate_indices):
        lower, upper = original_bounds(index, round_no, queries, candidate_indices)
        bounds_per_round[round_no] += lower.size
        return lower, upper

    monkeypatch.setattr(SortedListIndex, "bounds", spy_bounds)
    matrix = np.random.default_rng(0).normal(0, 128, (4000, 32)).astype(int)
    ids = np.arange(4000)
    for query, _, scores in top_k_in_block(matrix[:50], ids[:50], matrix, ids, 10):
        exact_scores = np.delete(matrix, query, axis=0) @ matrix[query]
        assert scores.tolist() == sorted(exact_scores, reverse=True)[:10]
    assert (
        0 < bounds_per_round.total() - bounds_per_round[0] < 0.05 * bounds_per_round[0]
    )


@pytest.mark.parametrize(
    ("floor", "expected"), [(None, [5, 0, 0]), (0, [5, 0, 0]), (1, [5]), (6, [])]
)
def test_minimum_score_filter_is_inclusive(floor, expected):
    matrix = np.array([[0], [5], [-3], [0], [0]])
    ((*_, scores),) = top_k_in_block(
        np.array([[1]]), np.array([9]), matrix, np.arange(5), 3, [floor]
    )
    assert scores.tolist() == expected


@pytest.fixture
def waves(monkeypatch) -> list[tuple[int, int]]:
    """Record the tile count and match count of each search pass."""
    pass_stats, original_search = [], top_k._search

    def spy_search(queries, query_blocks, vectors, vector_blocks, k):
        matches_df = original_search(queries, query_blocks, vectors, vector_blocks, k)
        pass_stats.append((len(query_blocks) * len(vector_blocks), matches_df.count()))
        return matches_df

    monkeypatch.setattr(top_k, "_search", spy_search)
    return pass_stats


def test_later_passes_prune_matches_below_current_top_k(waves):
    vectors = list(
        enumerate(np.random.default_rng(2).integers(-9, 9, (3000, 4)).tolist())
    )
    result_df = top_k_inner_products(
        make_partitioned_df(VECTORS_SCHEMA, vectors[:20]),
        make_partitioned_df(VECTORS_SCHEMA, vectors),
        4,
        200,
    )
    assert collect_rows(result_df) == brute_force_top_k(vectors[:20], vectors, 4)
    _, (num_tiles, num_matches) = waves
    assert num_matches < num_tiles * 20 * 4 / 4


def test_oversized_vector_adds_one_query_block_and_one_vector_block(waves):
    vectors = list(
        enumerate(np.random.default_rng(3).integers(-9, 9, (2000, 8)).tolist())
    )
    vectors[0] = (0, [1] * 100_000)
    result_df = top_k_inner_products(
        make_partitioned_df(VECTORS_SCHEMA, vectors[::100]),
        make_partitioned_df(VECTORS_SCHEMA, vectors),
        3,
    )
    assert collect_rows(result_df) == brute_force_top_k(vectors[::100], vectors, 3)
    assert [num_tiles for num_tiles, _ in waves] == [4]


def test_matches_brute_force_with_many_tiles_and_skewed_vectors():
    matrix = np.random.default_rng(1).integers(-50, 50, (900, 8))
    matrix[::3] = 40
    vectors = list(enumerate(matrix.tolist()))
    queries = vectors[::7]
    result_df = top_k_inner_products(
        make_partitioned_df(VECTORS_SCHEMA, queries),
        make_partitioned_df(VECTORS_SCHEMA, vectors),
        5,
        800,
    )
    assert collect_rows(result_df) == brute_force_top_k(queries, vectors, 5)


def test_quantise_drops_invalid_vectors():
    embeddings = [(1, [0.5, -0.0001]), (2, None), (3, [1.0, None]), (4, [float("nan")])]
    embeddings += [(5, [float("-inf")]), (None, [1.0]), (6, [])]
    edge_case_df = add_conflicting_columns(
        make_partitioned_df("vec_id int, embedding array<float>", embeddings), "vector"
    )
    assert collect_rows(quantise(edge_case_df)) == [(1, [512, -1]), (6, [])]


def test_handles_duplicate_rows_mixed_dimensions_and_fewer_than_k_vectors():
    vectors = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, []), (4, [1] * 5000)]
    df = add_conflicting_columns(make_partitioned_df(VECTORS_SCHEMA, vectors), "score")
    assert collect_rows(top_k_inner_products(df, df, 10)) == brute_force_top_k(
        vectors, vectors, 10
    )


def test_scores_are_clamped_on_overflow():
    df = make_partitioned_df(
        VECTORS_SCHEMA, [(1, [2**62]), (2, [2**61]), (3, [-(2**63)])]
    )
    assert collect_rows(top_k_inner_products(df.filter("vec_id = 1"), df, 2)) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 1 - 2**63),
    ]


def test_returns_no_rows_for_empty_input_or_self_match_only():
    single_df = make_partitioned_df(VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_partitioned_df(VECTORS_SCHEMA, [])
    for queries_df, vectors_df in [
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ]:
        assert collect_rows(top_k_inner_products(queries_df, vectors_df, 3)) == []
