"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each feature is the log count of an
n-gram, scaled by how much more likely that n-gram is in toxic texts, and a logistic regression on
these features produces the score. Counts are not normalised by text length, so a long clean
document does not dilute a toxic passage. Instead, the number of distinct n-grams is an extra
feature, which offsets the discriminative n-grams that a long text contains by chance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, log, make_valid_utf8, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riverstage.llm.arrays import run_starts
from riverstage.llm.frames import num_partitions_for, text_or_empty
from riverstage.llm.labelled import MAX_TRAINING_ROWS, sample_labelled_texts
from riverstage.llm.model_files import read_model_file, write_model_file
from riverstage.llm.workers import frugal
from riverstage.scratch import temporary_table

NGRAM_LENGTHS = (4, 5)
SLOT_BITS = 22
SLICE_CHARACTERS = 1 << 20
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
DEFAULT_TOXICITY_THRESHOLD = 0.7
# Critical value of the likelihood-ratio test (G-test) for feature selection, at p = 0.0001.
MIN_EVIDENCE = 15.14
# The distinct n-gram count is treated as a pseudo n-gram that occurs once per VARIETY_UNIT
# distinct n-grams and has a moderate log-count ratio.
VARIETY_UNIT, VARIETY_RATIO = 1000, 2.5
VECTORS_PER_BATCH = 500
ROWS_PER_FIT_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the hash ``slots`` of the selected n-grams.

    ``weights`` has one entry per slot, followed by one for the distinct n-gram count.
    """

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""

        @arrow_udf("double")
        @frugal
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = _FeatureExtractor(self.slots)
            for texts in batches:
                features = (extractor.find(text.as_py() or "") for text in texts)
                margins = [
                    self.weights[indices] @ values for indices, values in features
                ]
                yield pa.array(
                    np.exp(-np.logaddexp(0, -(np.array(margins) + self.bias)))
                )

        # Mark as nondeterministic so that a filter on the score is not pushed down, which would
        # evaluate the UDF twice.
        return predict_toxicity.asNondeterministic()(make_valid_utf8(text))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    regularisation: float = 0.01,
) -> ToxicityModel:
    """Train a model on the documents that have a row in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_training_rows`` labelled ids are sampled by hash. Labels containing a null are
    ignored, an id with conflicting labels is toxic, and duplicate rows all count. Every
    statistically significant n-gram becomes a feature, up to the number of hash slots. If no n-gram
    separates the classes, for example with a single class or no labels, every text is scored with
    the smoothed fraction of toxic examples.
    """
    labelled = sample_labelled_texts(documents, labels, "toxic", max_training_rows)
    with temporary_table(
        labelled.withColumn("text", make_valid_utf8(text_or_empty()))
    ) as examples:
        return _fit_model(examples, regularisation)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save a model so later batches are scored consistently. ``folder`` must not contain one."""
    fields = {
        "slots": model.slots.tolist(),
        "weights": model.weights.tolist(),
        "bias": model.bias,
    }
    write_model_file(spark, folder, fields)


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model saved by ``save_toxicity_model``. It reproduces the original scores exactly."""
    fields = read_model_file(spark, folder)
    slots = np.array(fields["slots"], np.int64)
    weights = np.array(fields["weights"])
    return ToxicityModel(slots, weights, fields["bias"])


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0) to every row.

    The score depends only on the text, so duplicate texts get the same score. Null or empty text
    has no n-grams and gets the model's base score. Very long text is processed in slices without
    truncation. Empty input produces empty output.
    """
    scored = documents.withColumn("score", model.score(col("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.where(model.score(col("text")) < threshold)


def count_ngrams(
    text: str, step: int = SLICE_CHARACTERS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram hash slots of the lower-cased, space-padded text, and their counts.

    Text longer than ``step`` is counted in overlapping slices to bound memory usage.
    """
    padded = f" {text} ".lower()
    if len(padded) <= step:
        slots = np.sort(_hash_ngrams(padded, step))
        starts = run_starts(slots)
        return slots[starts], np.diff(starts, append=len(slots))
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for start in range(0, len(padded), step):
        np.add.at(
            counts,
            _hash_ngrams(padded[start : start + step + max(NGRAM_LENGTHS)], step),
            1,
        )
    slots = np.flatnonzero(counts)
    return slots, counts[slots]


def _hash_ngrams(text: str, num_starts: int) -> np.ndarray:
    """Return the hash slot of every n-gram that starts in the first ``num_starts`` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    hashes, slots = code_points * HASH_MULTIPLIER, []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        prefixes = hashes[:-1]
        hashes = (
            prefixes ^ (prefixes >> 15) ^ code_points[length - 1 :]
        ) * HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            slots.append(hashes[:num_starts] >> (32 - SLOT_BITS))
    return np.concatenate(slots)


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts + 1, dtype=np.float32)


class _FeatureExtractor:
    """Extracts one feature per slot in sorted ``slots``, followed by the distinct n-gram count."""

    def __init__(self, slots: np.ndarray) -> None:
        self._slots = slots
        self._is_feature = np.zeros(1 << SLOT_BITS, bool)
        self._is_feature[slots] = True

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the text's features and their values before ratio scaling."""
        slots, counts = count_ngrams(text)
        scaled_distinct_count = max(len(slots) - 1, 0) / VARIETY_UNIT
        matched = np.flatnonzero(self._is_feature.take(slots))
        indices = np.append(self._slots.searchsorted(slots[matched]), len(self._slots))
        return indices, _log_scale_counts(
            np.append(counts[matched], scaled_distinct_count)
        )


def _fit_model(examples: DataFrame, regularisation: float) -> ToxicityModel:
    num_toxic, num_clean = examples.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    with temporary_table(_aggregate_slot_counts(examples)) as counts:
        slots, ratios = _log_count_ratios(counts)
    if not (num_toxic and num_clean and len(slots)):
        return ToxicityModel(
            slots[:0], np.zeros(1), math.log((num_toxic + 1) / (num_clean + 1))
        )
    ratios = np.append(ratios, VARIETY_RATIO)

    # Balance the class weights so that a score threshold does not depend on the class distribution.
    training_df = _build_scaled_features(examples, slots, ratios).select(
        "features",
        col("toxic").cast("double").alias("label"),
        when(col("toxic"), num_clean / num_toxic).otherwise(1.0).alias("weight"),
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=regularisation,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    with temporary_table(training_df) as materialized_df:
        fitted = regression.fit(
            materialized_df.coalesce(
                num_partitions_for(num_toxic + num_clean, ROWS_PER_FIT_TASK)
            )
        )
    return ToxicityModel(
        slots, fitted.coefficients.toArray() * ratios, fitted.intercept
    )


@frugal
def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the log-scaled counts per slot in a partition, separately for clean and toxic texts."""
    counts = np.zeros((2, 1 << SLOT_BITS), np.float32)
    for batch in batches:
        for text, is_toxic in zip(
            batch["text"], batch["toxic"].to_pylist(), strict=True
        ):
            slots, occurrences = count_ngrams(text.as_py())
            counts[int(is_toxic)][slots] += _log_scale_counts(occurrences)
    seen = np.flatnonzero(counts[0] + counts[1] > 0)
    yield pa.record_batch(
        {"slot": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _aggregate_slot_counts(examples: DataFrame) -> DataFrame:
    return (
        examples.mapInArrow(_count_slots, "slot long, clean float, toxic float")
        .groupBy("slot")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _log_count_ratios(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select discriminative slots with a G-test and return them, sorted, with log-count ratios."""
    toxic, clean = col("toxic"), col("clean")
    totals = counts.agg(F.sum(toxic), F.sum(clean)).first()
    toxic_total, clean_total = ((total or 0) + 1 for total in totals)
    toxic_share = toxic_total / (toxic_total + clean_total)

    def g_test_term(count: Column, share: float) -> Column:
        return when(
            count > 0, count * log(count / ((toxic + clean) * share))
        ).otherwise(0)

    g_statistic = 2 * (
        g_test_term(toxic, toxic_share) + g_test_term(clean, 1 - toxic_share)
    )
    # Smooth with one pseudo-count, split by class share, so an unseen n-gram has a log ratio of 0.
    ratio = log((toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1))
    selected = (
        counts.where(g_statistic >= MIN_EVIDENCE)
        .select("slot", ratio.alias("ratio"))
        .toArrow()
        .sort_by("slot")
    )
    return selected["slot"].to_numpy(), selected["ratio"].to_numpy()


def _build_scaled_features(
    examples: DataFrame, slots: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return the ``toxic`` label and a sparse ``features`` vector scaled by ``ratios``."""
    vector_type = VectorUDT()

    @frugal
    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _FeatureExtractor(slots)
        tables = (pa.Table.from_batches([batch]) for batch in batches)
        for batch in (
            chunk for table in tables for chunk in table.to_batches(VECTORS_PER_BATCH)
        ):
            vectors = [
                vector_type.serialize(
                    SparseVector(len(ratios), indices, values * ratios[indices])
                )
                for indices, values in (
                    extractor.find(text.as_py()) for text in batch["text"]
                )
            ]
            features = pa.array(vectors, to_arrow_type(vector_type))
            yield pa.record_batch({"toxic": batch["toxic"], "features": features})

    schema = StructType().add("toxic", "boolean").add("features", vector_type)
    return examples.mapInArrow(vectorise, schema)
