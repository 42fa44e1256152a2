"""Importance resampling towards a target corpus (DSIR; Xie et al., 2023).

A text's features are its unigrams and bigrams, hashed into buckets. A bucket's gain is the log
ratio of its probability in the target to that in the source corpus. Adding Gumbel noise to each
text's mean gain and taking the top k samples texts without replacement, in proportion to their
importance. Gains and noise are fixed-point integers (thousandths), so sampling is deterministic.

Words are runs of digits, letters and non-ASCII characters. Only A-Z is lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    ceil,
    col,
    concat_ws,
    conv,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
    zeroifnull,
)

from riverstage.llm.arrays import run_starts
from riverstage.llm.checksums import Checksums
from riverstage.llm.frames import text_bytes, unnest_row, nest_row
from riverstage.llm.portions import WordSplitter
from riverstage.llm.radix_sort import with_radix_rank
from riverstage.llm.workers import frugal
from riverstage.scratch import materialize_as_parquet

NUM_BUCKETS = 10_000
SCALE = 1000
SPLITTER = WordSplitter(
    gaps=bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class SamplingConfig:
    """Settings to sample ``percent`` (rounded down) of the documents with at least ``min_words``."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7

    def noise(self) -> Column:
        """Derive Gumbel noise from the SHA-256 of ``seed:doc_id``, treating a null id as empty."""
        hash_key = concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string"))
        hash_value = conv(substring(sha2(hash_key, 256), 1, 8), 16, 10).cast("long")
        return floor(-SCALE * log(-log((hash_value + 0.5) / 2**32)))


DEFAULT_SAMPLING_CONFIG = SamplingConfig()


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios (``gains``), shipped to every task as one array."""

    gains: np.ndarray

    def weigh(self, text: Column) -> Column:
        """Return a struct of ``n_features`` and ``weight`` for a binary text column.

        The weight is the floored mean gain, or 0 for a text with no features.
        """

        @arrow_udf("n_features long, weight long")
        @frugal
        def compute_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                counts, sums = np.zeros((2, len(texts)), np.int64)
                for text_indices, buckets in extract_hashed_features(
                    texts, len(self.gains)
                ):
                    starts = run_starts(text_indices)
                    counts[text_indices[starts]] += np.diff(
                        starts, append=len(text_indices)
                    )
                    sums[text_indices[starts]] += np.add.reduceat(
                        self.gains.take(buckets), starts
                    )
                means = sums // np.maximum(counts, 1)
                yield pa.StructArray.from_arrays(
                    [counts, means], ["n_features", "weight"]
                )

        # Prevent predicate pushdown, which would evaluate the UDF twice when filtering on the result.
        return compute_weights.asNondeterministic()(text)


def fit_importance(
    documents: DataFrame, target: DataFrame, num_buckets: int = NUM_BUCKETS
) -> ImportanceModel:
    """Fit per-bucket gains from the ``text`` columns of both tables, either of which may be empty.

    Add-one smoothing on both sides keeps every gain finite.
    """
    source_counts, target_counts = (
        _count_buckets(df, num_buckets) + 1 for df in (documents, target)
    )
    ratios = (target_counts * float(source_counts.sum())) / (
        source_counts * float(target_counts.sum())
    )
    return ImportanceModel(
        np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])
    )


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    config: SamplingConfig = DEFAULT_SAMPLING_CONFIG,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each document.

    Sampled documents are ranked from 1 by descending score; the others have a null rank. Ties are
    broken by ascending id, with nulls last. Duplicate rows count separately and get consecutive
    ranks. Null and empty texts have no features, and very long texts are processed in chunks
    without truncation. Empty input gives empty output, and other columns are ignored.
    """
    scored = materialize_as_parquet(
        _score_documents(documents, model, config).drop("row")
    )
    eligible = scored.filter("takes_part")
    sample_size = config.percent * eligible.count() // 100
    ranked = with_radix_rank(eligible, _sampling_order())
    return (
        ranked.withColumn("rank", when(col("rank") <= sample_size, col("rank")))
        .unionByName(scored.filter(~col("takes_part")), allowMissingColumns=True)
        .drop("takes_part")
    )


def select_sampled_documents(
    documents: DataFrame,
    model: ImportanceModel,
    config: SamplingConfig = DEFAULT_SAMPLING_CONFIG,
) -> DataFrame:
    """Return the rows that ``resample`` selects, unchanged, plus any duplicates of the last one.

    Documents are rescored and filtered against that row's sort key to avoid shuffling the texts.
    """
    score, doc_id = _sampling_order()
    sort_key = array(
        score, doc_id.isNull().cast("long"), zeroifnull(doc_id).cast("long")
    )
    ranked = resample(documents, model, config).filter(col("rank").isNotNull())
    cutoff_key = ranked.agg(F.max(sort_key)).scalar()
    scored = _score_documents(documents, model, config)
    return unnest_row(scored.filter(col("takes_part") & (sort_key <= cutoff_key)))


def extract_hashed_features(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield features in chunks, as ascending text indices and CRC-32s modulo ``num_buckets``."""
    space_checksum = Checksums(pa.array([b" "]))
    for chunk in SPLITTER.portions(texts, longest_ngram=2):
        checksums = Checksums(chunk.vocabulary)
        words = chunk.words
        ends = chunk.ends(1)
        yield chunk.owners[ends], (checksums.values % num_buckets).take(words[ends])
        ends = chunk.ends(2)
        prefix_checksums = space_checksum.appended(checksums.values, 0).take(
            words[ends - 1]
        )
        yield chunk.owners[ends], checksums.appended(
            prefix_checksums, words[ends]
        ) % num_buckets


def _count_buckets(documents: DataFrame, num_buckets: int) -> np.ndarray:
    @frugal
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for _, buckets in extract_hashed_features(batch["text"], num_buckets):
                counts += np.bincount(buckets, minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    totals = (
        documents.select(text_bytes().alias("text"))
        .mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _score_documents(
    documents: DataFrame, model: ImportanceModel, config: SamplingConfig
) -> DataFrame:
    weighted = nest_row(
        documents, doc_id=col("doc_id"), found=model.weigh(text_bytes())
    )
    num_words = ceil(col("n_features") / 2)
    return weighted.select("row", "doc_id", "found.*").withColumns(
        {
            "score": col("weight") + config.noise(),
            "takes_part": num_words >= config.min_words,
        }
    )


def _sampling_order() -> list[Column]:
    return [bitwise_not("score"), col("doc_id")]
