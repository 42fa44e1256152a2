"""Text quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each feature is a binary n-gram indicator, scaled by that n-gram's log-count ratio between good and
poor texts. A linear hinge-loss model over these features produces a margin, and Platt scaling
(Platt, 1999), fitted on the training margins, calibrates it into a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id

from riverstage.llm.arrays import lengths_to_offsets
from riverstage.llm.dual_descent import (
    DescentConfig,
    fit_hinge_loss,
    pack_features,
    unpack_features,
)
from riverstage.llm.frames import num_partitions_for, text_bytes
from riverstage.llm.indicators import SLOTS, ngram_indicators
from riverstage.llm.labelled import MAX_TRAINING_ROWS, sample_labelled_texts
from riverstage.llm.model_files import read_model_file, write_model_file
from riverstage.llm.workers import frugal
from riverstage.scratch import temporary_table

DEFAULT_QUALITY_THRESHOLD = 0.7
DEFAULT_DESCENT = DescentConfig()
# The intercept is a constant feature, indexed after the n-gram slots and scaled like an
# informative n-gram.
INTERCEPT, INTERCEPT_SCALE = SLOTS, 2.0
TEXTS_PER_COUNTING_TASK = 10_000
NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityModel:
    """The hash ``slots`` of the known n-grams, their log-odds ``weights``, and a ``bias``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that each text in a binary column is of good quality."""

        @arrow_udf("double")
        @frugal
        def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dense_weights = np.zeros(SLOTS)
            dense_weights[self.slots] = self.weights
            for texts in batches:
                log_odds = np.full(len(texts), self.bias)
                for text_indices, slots in ngram_indicators(
                    texts, wanted=dense_weights != 0
                ):
                    log_odds += np.bincount(
                        text_indices, dense_weights[slots], len(texts)
                    )
                yield pa.array(_sigmoid(log_odds))

        # Prevent predicate pushdown, which would evaluate the UDF twice when filtering on the score.
        return predict_quality.asNondeterministic()(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    min_doc_freq: int = 5,
    descent_config: DescentConfig = DEFAULT_DESCENT,
) -> QualityModel:
    """Train on the full text of the documents that appear in ``labels`` (``doc_id``, ``quality``).

    At most ``max_training_rows`` labelled ids are used, sampled by hash. An n-gram must occur in at
    least ``min_doc_freq`` of their texts to become a feature; a rarer one's ratio would only
    memorize the labels. Label rows containing a null are ignored, an id with conflicting labels is
    treated as good, and duplicate rows all count. With a single class or no labels, every text
    scores the smoothed fraction of good labels.
    """
    texts = sample_labelled_texts(documents, labels, "quality", max_training_rows)
    texts = texts.select(col("quality").alias("label"), text_bytes().alias("text"))
    examples = texts.mapInArrow(_extract_examples, "label boolean, features binary")
    with temporary_table(
        examples.withColumn("row_no", monotonically_increasing_id())
    ) as training_df:
        scales = np.append(log_count_ratios(training_df, min_doc_freq), INTERCEPT_SCALE)
        fit = fit_hinge_loss(training_df, scales, descent_config)
    slope, offset = _fit_sigmoid(fit.decisions, fit.labels)
    weights = slope * fit.weights
    slots = np.flatnonzero(fit.weights[:SLOTS])
    return QualityModel(slots, weights[slots], float(weights[INTERCEPT] + offset))


def save_quality_model(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save a model so later batches are scored consistently. ``folder`` must not already hold one."""
    fields = {
        "slots": model.slots.tolist(),
        "weights": model.weights.tolist(),
        "bias": model.bias,
    }
    write_model_file(spark, folder, fields)


def load_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Load a model written by ``save_quality_model``. It reproduces the original scores exactly."""
    fields = read_model_file(spark, folder)
    slots = np.array(fields["slots"], np.int64)
    weights = np.array(fields["weights"])
    return QualityModel(slots, weights, fields["bias"])


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the text, so duplicate texts score the same. Null, empty and blank
    texts have no n-grams and get the model's base score; very long texts are processed in chunks
    without truncation. Empty input gives empty output. Existing ``score`` and ``predicted`` columns
    are overwritten, and all others pass through.
    """
    scored = documents.withColumn("score", model.score(text_bytes()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return documents.filter(model.score(text_bytes()) >= threshold)


def log_count_ratios(examples: DataFrame, min_doc_freq: int) -> np.ndarray:
    """Return each slot's log-count ratio between the two classes, or 0 below ``min_doc_freq``."""
    counts = (
        examples.coalesce(num_partitions_for(examples.count(), TEXTS_PER_COUNTING_TASK))
        .mapInArrow(_count_slots, "slot int, poor int, good int")
        .groupBy("slot")
        .agg(*[F.sum(name).cast("int").alias(name) for name in ("poor", "good")])
        .filter(col("poor") + col("good") >= min_doc_freq)
        .toArrow()
    )
    slots, poor_counts, good_counts = (column.to_numpy() for column in counts.columns)
    ratios = np.zeros(SLOTS)
    if poor_counts.any() and good_counts.any():
        # Split one pseudo-count in proportion to the class totals, so that smoothing favours
        # neither class however imbalanced they are.
        good_fraction = good_counts.sum() / (poor_counts.sum() + good_counts.sum())
        ratios[slots] = np.log(
            (good_counts / good_fraction + 1) / (poor_counts / (1 - good_fraction) + 1)
        )
    return ratios


@frugal
def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        feature_counts = np.zeros(batch.num_rows, np.int64)
        slot_chunks = []
        for text_indices, slots in ngram_indicators(batch["text"]):
            feature_counts += np.bincount(text_indices, minlength=batch.num_rows)
            slot_chunks.append(slots.astype(np.int32))
        features = np.insert(
            np.concatenate(slot_chunks), feature_counts.cumsum(), INTERCEPT
        )
        packed = pack_features(features, lengths_to_offsets(feature_counts + 1))
        yield pa.record_batch({"label": batch["label"], "features": packed})


@frugal
def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, SLOTS), np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for label in np.unique(labels):
            slots, _ = unpack_features(batch["features"].filter(labels == label))
            counts[int(label)] += np.bincount(slots)[:SLOTS]
    seen_slots = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {
            "slot": seen_slots,
            "poor": counts[0, seen_slots],
            "good": counts[1, seen_slots],
        }
    )


def _fit_sigmoid(decisions: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and offset that map decision values to log-odds."""
    order = np.lexsort([labels, decisions])
    num_good = labels.sum()
    # Smooth the labels with one pseudo-example per class to keep the fit finite on separable data.
    targets = np.where(
        labels[order], (num_good + 1) / (num_good + 2), 1 / (len(labels) - num_good + 2)
    )
    inputs = np.stack([decisions[order], np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probabilities = _sigmoid(coefficients @ inputs)
        hessian = inputs * probabilities * (1 - probabilities) @ inputs.T
        coefficients += (
            np.linalg.pinv(hessian, 1e-10) @ inputs @ (targets - probabilities)
        )
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
