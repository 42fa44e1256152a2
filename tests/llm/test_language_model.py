import math
import random
import shutil
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkFiles

from riverstage.llm import ngram_counts, queries, task_files
from riverstage.llm.arrays import mix64
from riverstage.llm.hash_arrays import MappedArrays, ShardFiles, merge_shards
from riverstage.llm.language_model import (
    FALLBACK_DISCOUNTS,
    load_language_model,
    estimate_discounts,
    score_texts,
    train_language_model,
)
from riverstage.scratch import get_shared_folder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    records,
    add_conflicting_columns,
    split_words,
)

START, END = "start of text", "end of text"


def tokenize_text(text) -> list:
    return [word.encode().lower() for word in split_words(text)] + [END]


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the modified Kneser-Ney model."""

    def __init__(self, corpus: list, order: int) -> None:
        self.order = order
        self.unigrams = Counter(
            token for text in corpus for token in tokenize_text(text)
        )
        counts = Counter(ngram for text in corpus for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.masses = {}
        for length in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = (
                0,
                *estimate_discounts(*[counts_of_counts[n] for n in range(1, 5)]),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        for context, followers in self.followers.items():
            applied_discounts = [
                self.discounts[len(context) + 1][min(n, 3)] for n in followers.values()
            ]
            self.masses[context] = sum(followers.values()), sum(applied_discounts)

    def ngrams(self, text) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize_text(text)
        return list(
            zip(*[padded[offset:] for offset in range(self.order)], strict=False)
        )

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if context not in self.masses:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.masses[context],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text) -> dict:
        counts = [self.unigrams[token] for token in tokenize_text(text)]
        smoothed_total = self.unigrams.total() + 0.5 * (len(self.unigrams) + 1)
        score = sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))
        return {
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "base_score": sum(
                math.log10((count + 0.5) / smoothed_total) for count in counts
            ),
            "score": score,
            "perplexity": 10 ** (-score / len(counts)),
        }


def make_skewed_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    words = [
        f"{rng.choice('wW')}{int(rng.paretovariate(0.7))}" for _ in range(20 * count)
    ]
    return [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(count)]


def assert_scores_match(scored: list[dict], reference: ReferenceKneserNey) -> None:
    for row in scored:
        expected = reference.scores(row["text"])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 25, 10) == pytest.approx((0.5, 1.25, 2.2))
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(9, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNey(make_skewed_texts(0, 300), 3)
    for context in [
        (START, START),
        (b"w1", b"w2"),
        (b"unseen", b"w1"),
        (b"w1", b"unseen"),
    ]:
        total = sum(
            reference.probability((*context, token))
            for token in [*reference.unigrams, b"unseen"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"), [(1, 999), (2, 999), (3, 300), (5, 999)]
)
def test_scores_match_reference_model(order, tokens_per_shard):
    train_texts = make_skewed_texts(0, 300)
    model = train_language_model(
        documents(enumerate(train_texts)), order, tokens_per_shard
    )
    assert model.levels[-1].discounts[1:] != FALLBACK_DISCOUNTS
    scored = records(
        score_texts(
            documents(enumerate(train_texts[:50] + make_skewed_texts(1, 50))), model
        )
    )
    assert len(scored) == 100
    assert_scores_match(scored, ReferenceKneserNey(train_texts, order))


def test_multi_stage_shuffle_produces_same_model(monkeypatch):
    monkeypatch.setattr(ngram_counts, "MAX_PARCELS", 3)
    train_texts = make_skewed_texts(0, 300)
    model = train_language_model(
        documents(enumerate(train_texts)), tokens_per_shard=600
    )
    assert len(ngram_counts._plan_shuffle_stages(model.levels[-1].table)) > 2
    scored = records(
        score_texts(documents(enumerate(train_texts + make_skewed_texts(1, 50))), model)
    )
    assert len(scored) == 350
    assert_scores_match(scored, ReferenceKneserNey(train_texts, 3))


def test_trains_on_and_scores_all_edge_case_rows():
    edge_case_df = add_conflicting_columns(documents(EDGE_CASE_ROWS), "score")
    scored = records(score_texts(edge_case_df, train_language_model(edge_case_df)))
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert_scores_match(
        scored, ReferenceKneserNey([text for _, text, _ in EDGE_CASE_ROWS], 3)
    )
    assert_conflicting_columns_preserved(scored)


def test_saved_model_is_relocatable_and_never_overwritten(spark, tmp_path):
    train_texts = make_skewed_texts(0, 50)
    model_dir = str(tmp_path / "original")
    corpus_df = documents(enumerate(train_texts))
    train_language_model(corpus_df, order=2, folder=model_dir)
    model = load_language_model(
        spark, str(shutil.copytree(model_dir, tmp_path / "a copy [1]"))
    )
    assert all("a copy [1]" in level.table.folder for level in model.levels)
    assert_scores_match(
        records(score_texts(corpus_df, model)), ReferenceKneserNey(train_texts, 2)
    )
    with pytest.raises(FileExistsError):
        train_language_model(corpus_df, folder=model_dir)


def test_model_trained_on_empty_corpus_has_no_known_tokens():
    model = train_language_model(documents([]))
    (row,) = records(score_texts(documents([(1, "two words")]), model))
    assert (model.tokens, row["n_tokens"], row["n_known"], row["score"]) == (0, 3, 0, 0)


def test_executors_fetch_remote_model_and_shards_are_cleaned_up(spark, tmp_path):
    train_texts = make_skewed_texts(0, 50)
    corpus_df = documents(enumerate(train_texts))
    with patch.object(task_files, "MOUNTED_SCHEMES", ("",)):
        train_language_model(corpus_df, folder=str(tmp_path))
        scored = records(
            score_texts(corpus_df, load_language_model(spark, str(tmp_path)))
        )
    assert_scores_match(scored, ReferenceKneserNey(train_texts, 3))
    stored = {path.read_bytes() for path in tmp_path.rglob("*.npy")}
    fetched = {
        path.read_bytes()
        for path in Path(SparkFiles.getRootDirectory()).rglob("fetched/*")
    }
    assert stored and stored <= fetched
    assert not list(Path(get_shared_folder(spark)).glob("shards-*"))


def make_merged_table(spark, folder, size: int, num_shards: int, tail_bytes: int = 4):
    """Return a table of ``size`` keys, present and absent lookup keys, and their expected values."""
    shard_files = ShardFiles(
        f"file://{folder}/the shards", num_shards, width=2, tail_bytes=tail_bytes
    )
    keys = mix64(np.arange(2 * size + 100))
    values = np.stack([np.arange(len(keys)) % 7 + 1, np.arange(len(keys)) << 20])
    values[:, size:] = 0
    sorted_indices = np.argsort(keys[:size])
    shard_ids = shard_files.shard_of(keys[sorted_indices])
    for shard in (0, *range(num_shards)):
        shard_indices = sorted_indices[shard_ids == shard]
        shard_files.write_shard(
            shard, keys[shard_indices], list(values[:, shard_indices])
        )
    table = merge_shards(spark, shard_files, f"file://{folder}/a table")
    table.write_volume(0, shard_files)
    return table, keys, values


@pytest.mark.parametrize("shards", [3, 49])
@pytest.mark.parametrize(
    ("size", "tail_bytes"), [(0, 4), (2, 4), (50_000, 4), (50_000, 8)]
)
def test_hash_arrays_are_memory_mapped_and_return_zeros_for_missing_keys(
    spark, tmp_path, size, shards, tail_bytes
):
    table, keys, values = make_merged_table(spark, tmp_path, size, shards, tail_bytes)
    assert (MappedArrays(table).lookup(keys) == values).all()
    assert not any(array.flags.writeable for array in table.map_volume(0))


def test_search_and_file_counts_do_not_grow_with_shard_count(spark, tmp_path):
    costs = []
    for num_shards in (12, 1200):
        folder = tmp_path / str(num_shards)
        table, keys, values = make_merged_table(spark, folder, 50_000, num_shards)
        mapped_arrays = MappedArrays(table)
        with patch.object(
            mapped_arrays, "_search", wraps=mapped_arrays._search
        ) as search_spy:
            assert (mapped_arrays.lookup(keys) == values).all()
        costs.append((search_spy.call_count, len(list(folder.rglob("*.npy")))))
    assert costs[0] == costs[1]


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, medium_data):
    scored = queries.language_model_scores(spark, str(medium_data)).toPandas()
    held_out = scored[scored.held_out]
    assert 0.1 < len(held_out) / len(scored) < 0.3
    assert held_out.score.sum() > held_out.base_score.sum()
    assert set(scored.train_tokens) == {scored.n_tokens.sum() - held_out.n_tokens.sum()}
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
