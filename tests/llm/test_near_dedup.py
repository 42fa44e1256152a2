import random
from collections import Counter
from itertools import combinations, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riverstage.llm import alignment, near_dedup, queries
from riverstage.llm.alignment import is_within_edit_distance
from riverstage.llm.components import EDGE_SCHEMA, linked_components
from riverstage.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from riverstage.llm.order_minhash import (
    ParityBitmaps,
    OrderedParityBitmaps,
    OrderMinHash,
)
from riverstage.llm.rivals import find_duplicate_edges, find_candidate_buckets
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    records,
    make_partitioned_df,
    make_string_array,
    add_conflicting_columns,
    split_words,
)


def lcs_length(first, second) -> int:
    row, second = np.zeros(len(second) + 1, int), np.array(
        [hash(item) for item in second]
    )
    for item in first:
        matches = second == hash(item)
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], (row[:-1] + 1) * matches))
    return int(row[-1])


def split_and_pad_words(text) -> list[str]:
    words = split_words((text or "").lower())
    return words + [""] * (5 - len(words))


def get_words_in_shared_shingles(words: list[str], other_words: list[str]) -> list[str]:
    other_shingles = {
        tuple(other_words[start : start + 5]) for start in range(len(other_words) - 4)
    }
    starts = [
        start
        for start in range(len(words) - 4)
        if tuple(words[start : start + 5]) in other_shingles
    ]
    return [
        words[index]
        for index in sorted({start + n for start in starts for n in range(5)})
    ]


def are_similar(first, second) -> bool:
    first = split_and_pad_words(first)
    second = split_and_pad_words(second)
    min_overlap = 2 * (len(first) + len(second)) / 5
    shared_words = get_words_in_shared_shingles(
        first, second
    ), get_words_in_shared_shingles(second, first)
    return (
        min(map(len, shared_words)) >= min_overlap
        and lcs_length(*shared_words) >= min_overlap
    )


def brute_force_clusters(corpus: list[str]) -> list[tuple[int, int]]:
    labels = list(range(len(corpus)))
    for first, second in combinations(labels, 2):
        if labels[first] != labels[second] and are_similar(
            corpus[first], corpus[second]
        ):
            low, high = sorted([labels[first], labels[second]])
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"new{rng.random()}"]
    return " ".join(words)


def swap_halves(text: str) -> str:
    words = text.split()
    return " ".join(words[len(words) // 2 :] + words[: len(words) // 2])


@pytest.fixture
def aligned(monkeypatch) -> list[int]:
    """Record how many candidate pairs the first pass sends for alignment."""
    counts, original_verify = [], near_dedup._verified

    def count_and_verify(pairs, *args):
        counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    return counts


@pytest.mark.parametrize("strip", [3, 1024])
@given(
    st.lists(st.integers(0, 4), max_size=40), st.lists(st.integers(0, 5), max_size=40)
)
def test_banded_alignment_matches_full_dp_table(strip, first, second):
    distance = len(first) + len(second) - 2 * lcs_length(first, second)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "ROWS_PER_STRIP", strip)
        for limit in range(max(distance - 2, 0), distance + 3):
            assert is_within_edit_distance(
                np.array(first), np.array(second), limit
            ) == (distance <= limit)


def test_aligns_long_repetitive_sequences():
    first = np.random.default_rng(0).integers(0, 3, 300_000)
    second = np.delete(first, range(0, len(first), 1000))
    assert is_within_edit_distance(first, second, 60_000)
    assert not is_within_edit_distance(first, second, 299)


@given(st.lists(st.text("ab ", max_size=400), min_size=2, max_size=2))
def test_parity_bitmaps_give_lower_bound_on_multiset_difference(pair):
    sketch = OrderMinHash().sketch(make_string_array(*pair))
    bitmaps = ParityBitmaps(
        sketch.field("bitmap").to_pylist(), sketch.field("words").to_numpy()
    )
    first, second = (Counter(split_and_pad_words(text)) for text in pair)
    num_unmatched = (first - second).total() + (second - first).total()
    assert bitmaps.least_difference(0)[1] <= num_unmatched / (
        first.total() + second.total()
    )


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=1, max_size=30), min_size=2, max_size=8
    )
)
def test_ordered_bitmaps_give_lower_bound_on_edit_distance(sequences):
    first = sequences[0]
    sequences += [first + sequences[1], sequences[1] + first, first[1:] + first[:1]]
    texts = make_string_array(*[" ".join(map(str, sequence)) for sequence in sequences])
    sketch = OrderMinHash(shingle_words=1).sketch(texts)
    full_bitmaps, front_bitmaps = (
        sketch.field(name).to_pylist() for name in ("bitmap", "front")
    )
    bounds = OrderedParityBitmaps(
        full_bitmaps, front_bitmaps, sketch.field("words").to_numpy()
    ).least_difference(0)
    for other, bound in zip(sequences, bounds, strict=True):
        total_length = len(first) + len(other)
        assert round(bound * total_length) <= total_length - 2 * lcs_length(
            first, other
        )


def test_signatures_depend_on_order_and_repetition():
    minhash = OrderMinHash(minima=4, signatures=200)

    def bucket_overlap(first, second):
        left, right = minhash.sketch(make_string_array(first, second)).to_pylist()
        return len(set(left["buckets"]) & set(right["buckets"])) / len(
            set(left["buckets"])
        )

    text = make_random_text(1, 1100)
    suffix = f" {make_random_text(2, 10)}"
    assert bucket_overlap(text, apply_random_edits(text, 3, random.Random(0))) > 0.8
    assert bucket_overlap(text, swap_halves(text)) < 0.25
    assert bucket_overlap(text + suffix * 2, text + suffix * 50) < 0.4


@pytest.mark.parametrize("block_size", [4, 1024])
def test_clusters_match_brute_force(block_size):
    rng, corpus = random.Random(3), []
    for seed, size in enumerate([30, 62, 70, 131, 200]):
        variants = [make_random_text(seed, size)]
        for _ in range(20):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randrange(size // 5), rng)
            )
        corpus += [
            *variants,
            swap_halves(variants[0]),
            apply_random_edits(swap_halves(variants[0]), 1, rng),
        ]
    corpus += [
        f"{make_random_text(50, 60)} {make_random_text(seed, 14 + seed % 5)}"
        for seed in range(100, 130)
    ]
    rng.shuffle(corpus)

    expected = brute_force_clusters(corpus)
    assert 10 < len({label for _, label in expected}) < len(corpus) / 2
    clusters_df = cluster_near_duplicates(
        documents(enumerate(corpus)), block_size=block_size
    )
    assert collect_rows(clusters_df, "doc_id", "class_id") == expected


def test_each_chain_spanning_multiple_tasks_forms_one_component():
    nodes = random.Random(0).sample(range(1000), 200)
    chains = [nodes[:150], nodes[150:]]
    edges_df = make_partitioned_df(
        EDGE_SCHEMA, [edge for chain in chains for edge in pairwise(chain)]
    )
    expected = sorted((node, min(chain)) for chain in chains for node in chain)
    assert collect_rows(linked_components(edges_df, links_per_task=40)) == expected


def test_similarity_threshold_is_inclusive():
    texts = [
        make_random_text(1, 44),
        make_random_text(1, 66),
        make_random_text(2, 44),
        make_random_text(2, 67),
    ]
    clusters_df = cluster_near_duplicates(documents(enumerate(texts)))
    assert collect_rows(clusters_df, "doc_id", "class_id", "class_size", "kept") == [
        (0, 0, 2, True),
        (1, 0, 2, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
    ]


def test_large_cluster_is_merged_with_few_alignments(aligned):
    rng = random.Random(0)
    text = make_random_text(0, 200)
    variants = [(doc_id, apply_random_edits(text, 1, rng)) for doc_id in range(600)]
    clusters_df = cluster_near_duplicates(documents(variants), block_size=100)
    assert set(collect_rows(clusters_df, "class_id", "class_size")) == {(0, 600)}
    assert sum(aligned) < 20 * len(variants)


def test_avoids_all_pairs_alignment_between_original_and_reordered_clusters(aligned):
    def shares_bucket_when_reordered(text):
        left, right = (
            OrderMinHash()
            .sketch(make_string_array(text, swap_halves(text)))
            .to_pylist()
        )
        return set(left["buckets"]) & set(right["buckets"])

    text = next(
        filter(
            shares_bucket_when_reordered,
            (make_random_text(seed, 400) for seed in range(9)),
        )
    )
    rng = random.Random(0)
    originals = [text, swap_halves(text)]
    corpus = [
        (doc_id, apply_random_edits(originals[doc_id % 2], 1, rng))
        for doc_id in range(400)
    ]
    clusters_df = cluster_near_duplicates(documents(corpus))
    assert collect_rows(clusters_df, "doc_id", "class_id") == [
        (doc_id, doc_id % 2) for doc_id, _ in corpus
    ]
    assert sum(aligned) < 20 * len(corpus)


def test_tile_links_same_nodes_as_brute_force_with_fewer_alignments_than_nodes(
    monkeypatch,
):
    rng = random.Random(0)
    text = make_random_text(0, 100)
    calls = []
    original_are_similar = OrderMinHash.are_similar
    monkeypatch.setattr(
        OrderMinHash,
        "are_similar",
        lambda *args: calls.append(1) or original_are_similar(*args),
    )
    variants = [
        apply_random_edits(base_text, 3, rng)
        for base_text in [text] * 200 + [swap_halves(text)] * 100
    ]
    singletons = [apply_random_edits(text, 14, rng) for _ in range(40)]
    components = [0] * 200 + [1] * 100 + [*range(300, 340)]
    tile = {
        "node": range(340),
        "component": components,
        "side": [0] * 340,
        "text": variants + singletons,
    }
    edges = find_duplicate_edges(pa.table(tile), OrderMinHash())
    linked_nodes = {
        node for column in edges.columns for node in column.to_pylist() if node >= 300
    }
    assert linked_nodes == {
        node
        for node, singleton in enumerate(singletons, 300)
        if any(
            are_similar(singleton, other)
            for other in variants + singletons
            if other != singleton
        )
    }
    assert 5 < len(linked_nodes) < 35 and len(calls) < 340


def test_alignment_count_is_linear_for_templated_pages_just_below_threshold(
    aligned, monkeypatch
):
    monkeypatch.delattr(near_dedup, "_tiles_across_components")
    pages = [
        (n, f"{make_random_text(0, 400)} {make_random_text(n, 105)}")
        for n in range(1, 601)
    ]
    assert set(
        collect_rows(cluster_near_duplicates(documents(pages)), "class_size")
    ) == {(1,)}
    assert sum(aligned) < 10 * len(pages)


def test_prefix_filter_finds_all_similar_pairs_with_few_false_positives():
    rng = random.Random(0)
    passages = [make_random_text(seed, 5 + 3 * seed) for seed in range(12)]
    pages = [" ".join(sorted(rng.choices(passages, k=3))) for _ in range(120)]
    pages = [
        f"{page} {make_random_text(100 + n, n % 25)}" for n, page in enumerate(pages)
    ]
    singleton_rows = [(n, n, page) for n, page in enumerate(pages)]
    nodes_df = make_partitioned_df(
        "node long, component long, text string", singleton_rows
    )
    groups = (
        find_candidate_buckets(nodes_df, OrderMinHash())
        .toPandas()
        .groupby("bucket")
        .component
    )
    candidate_pairs = {
        pair for _, group in groups for pair in combinations(sorted(group), 2)
    }
    all_pairs = list(combinations(range(len(pages)), 2))
    similar_pairs = {
        (left, right)
        for left, right in all_pairs
        if are_similar(pages[left], pages[right])
    }
    assert len(similar_pairs) > 20 and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < len(all_pairs) / 3


def test_recall_is_at_least_90_percent_for_pairs_with_90_percent_similarity(
    spark, medium_data
):
    data_dir = medium_data.with_name("sf0.1")
    candidates = duckdb.sql(
        rf"""
        WITH texts AS MATERIALIZED (
            SELECT min(doc_id) AS id, regexp_extract_all(lower(text), '\S+') AS words
            FROM '{data_dir}/documents.parquet' GROUP BY words),
        triples AS MATERIALIZED (
            FROM (SELECT DISTINCT id, len(words) AS size,
                         hash(unnest(words), unnest(words[2:]), unnest(words[3:])) AS triple
                  FROM texts)
            QUALIFY count(*) OVER (PARTITION BY triple) BETWEEN 2 AND 100),
        pairs AS (
            SELECT a.id AS one, b.id AS other FROM triples a JOIN triples b USING (triple)
            WHERE a.id < b.id GROUP BY a.id, b.id
            HAVING count(*) > max(greatest(a.size, b.size)) / 3)
        SELECT one, other, a.words, b.words
        FROM pairs JOIN texts a ON a.id = one JOIN texts b ON b.id = other"""
    ).fetchall()
    similar_pairs = [
        ids for *ids, a, b in candidates if 2 * lcs_length(a, b) >= 0.9 * len(a + b)
    ]
    cluster_ids = dict(
        collect_rows(
            queries.near_duplicates(spark, str(data_dir)), "doc_id", "class_id"
        )
    )
    num_found = sum(
        cluster_ids[left] == cluster_ids[right] for left, right in similar_pairs
    )
    assert len(similar_pairs) > 1000 and num_found / len(similar_pairs) >= 0.9


def test_keeps_one_row_per_cluster_on_edge_case_rows_without_broadcast(as_if_large):
    long_copy = apply_random_edits(EDGE_CASE_ROWS[-1][1], 500, random.Random(0))
    corpus = [
        *EDGE_CASE_ROWS,
        (7, long_copy, "copy"),
        (8, "A  ROW without an\nid", None),
    ]
    deduped_rows = records(
        drop_near_duplicates(add_conflicting_columns(documents(corpus), "kept"))
    )
    assert sorted(row["doc_id"] for row in deduped_rows) == [
        7,
        8,
        901,
        904,
        905,
        905,
        906,
    ]
    assert {(row["doc_id"], row["text"], row["source"]) for row in deduped_rows} <= set(
        corpus
    )
    assert_conflicting_columns_preserved(deduped_rows)
