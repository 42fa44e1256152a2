import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riverstage.llm import queries
from riverstage.llm.toxicity import (
    ToxicityModel,
    count_ngrams,
    drop_toxic,
    load_toxicity_model,
    save_toxicity_model,
    score_toxicity,
    train_toxicity_model,
)
from tests.building import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    add_toxic_words,
    make_random_text,
    records,
    make_partitioned_df,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model():
    corpus = [(n, make_random_text(n, 20 + 3 * n)) for n in range(200)]
    corpus = [
        (n, add_toxic_words(text, n) if n % 5 == 0 else text) for n, text in corpus
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (901, 0), (904, 0), (5000, 1)]
    return train_toxicity_model(
        add_conflicting_columns(documents(corpus + EDGE_CASE_ROWS), "toxic"),
        add_conflicting_columns(
            make_partitioned_df(LABELS_SCHEMA, labels + edge_case_labels), "text"
        ),
    )


def test_ngrams_are_character_level_and_case_insensitive():
    assert np.array_equal(count_ngrams("ÉÉ漢"), count_ngrams("éé漢"))
    assert [count_ngrams(text)[1].sum() for text in ("", "é", "éé", "éé漢")] == [
        0,
        0,
        1,
        3,
    ]


def test_ngram_counts_match_substring_counts_for_any_chunk_size():
    text = f"İ漢 {make_random_text(0, 80, vocabulary=12)} 🌊"
    padded = f" {text} ".lower()
    ngrams = Counter(
        padded[i : i + n] for n in (4, 5) for i in range(len(padded) - n + 1)
    )
    assert sorted(count_ngrams(text)[1]) == sorted(ngrams.values())
    for step in (1, 4, 5, 64, len(padded) - 1):
        assert np.array_equal(count_ngrams(text, step), count_ngrams(text))


def test_scores_match_reference_implementation(model):
    weights = dict(zip(model.slots.tolist(), model.weights[:-1], strict=True))
    for row in records(
        score_toxicity(
            documents([(1, add_toxic_words("w1", 0)), *EDGE_CASE_ROWS]), model
        )
    ):
        counts = dict(zip(*count_ngrams(row["text"] or "", step=999), strict=True))
        margin = sum(
            weights.get(bucket, 0) * math.log2(1 + n) for bucket, n in counts.items()
        )
        margin += model.bias + model.weights[-1] * math.log2(
            1 + max(len(counts) - 1, 0) / 1000
        )
        assert row["score"] == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-4)


def test_score_equal_to_threshold_is_toxic():
    neutral_model = ToxicityModel(np.empty(0, int), np.zeros(1), 0.0)
    corpus_df = documents([(1, "text")])
    assert collect_rows(
        score_toxicity(corpus_df, neutral_model, 0.5), "score", "predicted"
    ) == [(0.5, 1)]
    assert drop_toxic(corpus_df, neutral_model, 0.5).count() == 0


def test_all_discriminative_ngrams_are_selected_as_features():
    clean, toxic = (
        "".join(random.Random(n).choices(string.ascii_letters, k=8000)) for n in (0, 1)
    )
    corpus_df = documents(enumerate([clean, toxic] * 30))
    model = train_toxicity_model(
        corpus_df, make_partitioned_df(LABELS_SCHEMA, enumerate([1, 0] + [0, 1] * 29))
    )
    discriminative = np.setxor1d(count_ngrams(clean)[0], count_ngrams(toxic)[0])
    assert len(discriminative) > 30_000 and np.isin(discriminative, model.slots).all()


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    labels = pq.read_table(small_data / "labels.parquet").to_pylist()
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(small_data / "documents.parquet")
    before, after = (
        collect_rows(queries.toxicity_scores(spark, path))
        for path in (small_data, tmp_path)
    )
    assert np.array(after) == pytest.approx(np.array(before), abs=1e-6)


def test_unseen_documents_are_classified_on_full_text(model):
    unseen = [
        (1, make_random_text(1000, 100)),
        (2, add_toxic_words(make_random_text(1001, 100), 0).upper()),
        (3, make_random_text(1002, 100_000)),
        (4, add_toxic_words(make_random_text(1002, 100_000), 0)),
    ]
    scored_df = score_toxicity(documents(unseen), model)
    assert collect_rows(scored_df, "doc_id", "predicted") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1),
    ]
    assert collect_rows(drop_toxic(documents(unseen), model), "doc_id") == [(1,), (3,)]


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    folder = str(tmp_path / "model")
    unseen_df = documents([(1, add_toxic_words("w1 w2", 0)), (2, None)])
    save_toxicity_model(spark, model, folder)
    loaded_model = load_toxicity_model(spark, folder)
    before, after = (
        collect_rows(score_toxicity(unseen_df, m), "score")
        for m in (model, loaded_model)
    )
    assert before == after
    with pytest.raises(FileExistsError):
        save_toxicity_model(spark, model, folder)


def test_edge_case_rows_are_non_toxic_and_keep_their_columns(model):
    edge_case_df = add_conflicting_columns(documents(EDGE_CASE_ROWS), "score")
    scored_rows = records(score_toxicity(edge_case_df, model))
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row["score"] < 0.7 and row["predicted"] == 0 for row in scored_rows)
    assert len({row["score"] for row in scored_rows if not row["text"]}) == 1
    assert_conflicting_columns_preserved(scored_rows)
    assert collect_rows(drop_toxic(edge_case_df, model), "score") == [("mine",)] * len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(1, 0), (2, 0)], 1 / 4), ([(1, 1), (2, 0), (3, 0)], 2 / 5)],
    ids=["no labels", "one class", "nothing telling"],
)
def test_scores_fall_back_to_smoothed_class_prior_without_informative_features(
    labels, score
):
    corpus_df = documents([(1, None), (2, ""), (3, "some words")])
    scored_df = score_toxicity(
        corpus_df,
        train_toxicity_model(corpus_df, make_partitioned_df(LABELS_SCHEMA, labels)),
    )
    assert [actual for (actual,) in collect_rows(scored_df, "score")] == pytest.approx(
        [score] * 3
    )


def test_training_respects_max_training_rows():
    corpus_df = documents((n, "text") for n in range(50))
    labels = [(n, 0) for n in range(50)]
    model = train_toxicity_model(
        corpus_df, make_partitioned_df(LABELS_SCHEMA, labels), max_training_rows=9
    )
    assert np.exp(model.bias) == pytest.approx(1 / 10)


def test_recall_and_precision_on_held_out_labels(spark, medium_data):
    folder = str(medium_data.with_name("sf0.1"))
    held_out_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labels_df = queries.read_table(spark, folder, "labels")
    outcomes = collect_rows(held_out_df.join(labels_df, "doc_id"), "toxic", "predicted")
    true_pos, false_neg, false_pos = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos / (true_pos + false_neg) > 0.9
    assert true_pos / (true_pos + false_pos) > 0.95
