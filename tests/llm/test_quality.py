import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riverstage.llm import queries
from riverstage.llm.dual_descent import FEATURE_TYPE, DescentConfig, fit_hinge_loss
from riverstage.llm.indicators import ngram_indicators
from riverstage.llm.quality import (
    INTERCEPT,
    QualityModel,
    filter_by_quality,
    load_quality_model,
    log_count_ratios,
    save_quality_model,
    score_quality,
    train_quality_model,
)
from tests.building import collect_rows, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    records,
    make_partitioned_df,
    make_string_array,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def corrupt_text(text: str, kind: int) -> str:
    """Return one of four synthetic low-quality variants of the text."""
    words = text.split()
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "#% ".join(words),
        f"{words[0]} " * 30,
    ]
    return variants[kind % 4]


CORPUS = [(n, make_random_text(n, 30 + n % 50)) for n in range(400)]
CORPUS = [(n, text if n % 5 else corrupt_text(text, n // 5)) for n, text in CORPUS]


def collect_feature_slots(*texts, **options) -> list[tuple[int, int]]:
    batches = ngram_indicators(make_string_array(*texts), **options)
    return [
        pair
        for text_indices, slots in batches
        for pair in zip(text_indices, slots, strict=True)
    ]


def make_training_examples(labelled_features):
    packed_rows = [
        (label, np.array(features, FEATURE_TYPE).tobytes())
        for label, features in labelled_features
    ]
    numbered_rows = [(row_no, *row) for row_no, row in enumerate(packed_rows)]
    return make_partitioned_df(
        "row_no long, label boolean, features binary", numbered_rows
    )


@pytest.fixture(scope="module")
def model() -> QualityModel:
    labels = table(
        LABELS_SCHEMA,
        [(n, int(n % 5 > 0)) for n in range(300)] + [(None, 1), (301, None)],
    )
    return train_quality_model(
        add_conflicting_columns(documents(CORPUS), "quality", "label"), labels
    )


@given(st.lists(st.text("aB1! \n", max_size=50)), st.integers(1, 30))
def test_ngram_features_are_independent_of_adjacent_texts_and_chunk_size(
    texts, chunk_size
):
    expected = [
        (text_index, slot)
        for text_index, text in enumerate(texts)
        for _, slot in collect_feature_slots(text)
    ]
    assert (
        collect_feature_slots(*texts, portion_bytes=chunk_size)
        == expected
        == sorted(set(expected))
    )


def test_features_are_binary_indicators_of_unigrams_bigrams_and_shapes():
    assert collect_feature_slots("a b " * 3) == collect_feature_slots("a b " * 300)
    assert len(collect_feature_slots("a b c")) == 3 + 2 + 3
    assert (
        len(set(collect_feature_slots("a b c")) & set(collect_feature_slots("x y z")))
        == 3
    )
    assert (
        len(set(collect_feature_slots("a b c")) & set(collect_feature_slots("x x x")))
        == 1
    )


def test_log_count_ratios_compare_feature_frequency_between_classes():
    examples = [
        (True, [1, 2]),
        (True, [1, 2]),
        (True, [1, 9]),
        (False, [2, 3]),
        (False, [3]),
    ]
    ratios = log_count_ratios(
        make_training_examples(
            (label, [*features, INTERCEPT]) for label, features in examples
        ),
        2,
    )
    assert np.flatnonzero(ratios).tolist() == [1, 2, 3]
    counts = [(3, 0), (2, 1), (0, 2)]
    expected = [
        math.log((positives * 8 / 5 + 1) / (negatives * 8 / 3 + 1))
        for positives, negatives in counts
    ]
    assert ratios[1:4] == pytest.approx(expected)


@pytest.mark.parametrize("features_per_block", [10_000, 150])
def test_dual_descent_converges_to_dense_solver_optimum(features_per_block):
    rng, cost = np.random.default_rng(0), 0.05
    features = np.column_stack([rng.random((90, 12)) < 0.3, np.ones(90, bool)])
    scales = rng.normal(size=13)
    signs = np.sign(features @ rng.normal(size=13) + rng.normal(size=90))
    signed_features = signs[:, None] * features * scales
    duals = np.zeros(90)
    kernel = signed_features @ signed_features.T
    step_size = 1 / np.linalg.norm(kernel, 2)
    for _ in range(20_000):
        duals = np.clip(duals + step_size * (1 - kernel @ duals), 0, cost)

    def objective(weights):
        return (
            weights @ weights / 2
            + cost * np.maximum(1 - signed_features @ weights, 0).sum()
        )

    examples_df = make_training_examples(
        zip((signs > 0).tolist(), map(np.flatnonzero, features), strict=True)
    )
    config = DescentConfig(cost, tolerance=0.005, features_per_block=features_per_block)
    fitted_weights = fit_hinge_loss(examples_df, scales, config).weights / scales
    assert objective(fitted_weights) == pytest.approx(
        objective(duals @ signed_features), rel=0.005
    )


def test_filters_out_unseen_low_quality_documents(model):
    filtered_df = filter_by_quality(documents(CORPUS[300:]), model)
    assert collect_rows(filtered_df, "doc_id") == [
        (n,) for n in range(300, 400) if n % 5
    ]


def test_edge_case_scores_equal_sigmoid_of_summed_weights(model):
    long_row = (908, make_random_text(908, 500_000), None)
    scored_rows = records(
        score_quality(
            add_conflicting_columns(documents([*EDGE_CASE_ROWS, long_row]), "score"),
            model,
        )
    )
    assert_conflicting_columns_preserved(scored_rows)
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1
    weights = dict(zip(model.slots, model.weights, strict=True))
    for row in scored_rows:
        slots = collect_feature_slots(row["text"] or "", portion_bytes=1 << 30)
        log_odds = model.bias + sum(weights.get(slot, 0) for _, slot in slots)
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-log_odds)))
        assert row["predicted"] == (row["score"] >= 0.7)


def test_score_threshold_is_inclusive():
    empty_model = QualityModel(np.empty(0, int), np.empty(0), bias=0.0)
    scored_df = score_quality(documents(CORPUS[:1]), empty_model, threshold=0.5)
    assert collect_rows(scored_df, "score", "predicted") == [(0.5, 1)]


@pytest.mark.parametrize(
    ("labels", "share"), [([], 1 / 2), ([(1, 1), (2, 1), (901, 1)], 4 / 5)]
)
def test_scores_fall_back_to_smoothed_prior_with_fewer_than_two_classes(labels, share):
    corpus = documents(CORPUS[:9] + EDGE_CASE_ROWS[:3])
    scored_df = score_quality(
        corpus, train_quality_model(corpus, table(LABELS_SCHEMA, labels))
    )
    assert [score for (score,) in collect_rows(scored_df, "score")] == pytest.approx(
        [share] * 12, abs=0.01
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    save_quality_model(spark, model, str(tmp_path))
    corpus = documents(random.Random(0).sample(CORPUS, 20))
    loaded_model = load_quality_model(spark, str(tmp_path))
    assert collect_rows(score_quality(corpus, loaded_model)) == collect_rows(
        score_quality(corpus, model)
    )


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = pq.read_table(medium_data / "labels.parquet").to_pylist()
    held_out = [
        row for row in labels if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    scored_rows = collect_rows(queries.quality_scores(spark, str(medium_data)))
    predictions = {
        doc_id: prediction
        for doc_id, is_held_out, _, prediction in scored_rows
        if is_held_out
    }
    for label in (0, 1):
        class_predictions = [
            predictions[row["doc_id"]] for row in held_out if row["quality"] == label
        ]
        assert class_predictions.count(label) / len(class_predictions) >= 0.9

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(medium_data / "documents.parquet")
    assert collect_rows(queries.quality_scores(spark, str(tmp_path))) == scored_rows
