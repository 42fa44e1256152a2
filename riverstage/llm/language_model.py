"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Tokens are the words of a text, with A-Z lower-cased, plus one end token. The model stores exact
counts for every n-gram in its training texts, without pruning or sampling. Scoring is a single
shuffle-free pass in which workers look up the memory-mapped counts.
"""

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, lit, octet_length

from riverstage.llm.arrays import hash_rows, lengths_to_offsets, iter_text_slices
from riverstage.llm.frames import num_partitions_for, unnest_row, nest_row
from riverstage.llm.hash_arrays import (
    HashArrays,
    MappedArrays,
    ShardFiles,
    merge_shards,
)
from riverstage.llm.model_files import (
    read_model_file,
    require_no_existing_model,
    write_model_file,
)
from riverstage.llm.ngram_counts import (
    TALLIES,
    count_ngrams,
    count_vocabulary,
    hash_tokens,
    prepend_start_tokens,
)
from riverstage.scratch import new_scratch_path
from riverstage.sources.files import HadoopFiles

TOKENS_PER_SHARD = 1_000_000
# Tasks shuffle far fewer words than they read, so vocabulary shards are sized on the assumption of
# one shuffled word per this many bytes of text.
TEXT_BYTES_PER_WORD_SENT = 32
SLICE_BYTES = 4 << 20
# Used when an order's counts are too sparse or too uniform to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramOrderStats:
    """The count table and smoothing statistics for one n-gram order.

    ``discounts`` are subtracted from counts of 0, 1, 2 and 3+. ``total`` is the sum of all counts
    and ``discounted`` is the total discount mass.
    """

    table: HashArrays
    discounts: tuple[float, float, float, float]
    total: int
    discounted: float


@dataclass(frozen=True)
class LanguageModel:
    """A lightweight handle to stored counts, with the number of training ``tokens`` and ``types``."""

    vocabulary: HashArrays
    levels: tuple[NgramOrderStats, ...]
    tokens: int
    types: int


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    folder: str | None = None,
) -> LanguageModel:
    """Train a model on ``text`` and save it to ``folder``, by default a new scratch folder.

    A null or empty text is one end token, and duplicate rows are all counted. With empty input,
    every token is unknown and has probability 1. ``tokens_per_shard`` bounds task memory and does
    not affect the model. Use ``load_language_model`` to load the model in a later session.
    """
    if order < 1:
        raise ValueError("a model needs an order of at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    folder = require_no_existing_model(
        spark, folder or new_scratch_path(spark, "language-model")
    )
    files = HadoopFiles(spark)

    def create_shard_files(num_tokens: int, width: int, tail_bytes: int) -> ShardFiles:
        num_shards = max(
            num_partitions_for(num_tokens, tokens_per_shard),
            spark.sparkContext.defaultParallelism,
        )
        scratch_path = files.qualified(new_scratch_path(spark, "shards"))
        return ShardFiles(scratch_path, num_shards, width, tail_bytes)

    def finalize_table(shard_files: ShardFiles) -> HashArrays:
        # Executors cache fetched files by path, so a later model must never reuse one.
        table = merge_shards(spark, shard_files, f"{folder}/ngrams-{uuid.uuid4().hex}")
        files.remove(shard_files.folder)
        return table

    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    vocabulary_shards = create_shard_files(
        text_bytes // TEXT_BYTES_PER_WORD_SENT, width=2, tail_bytes=8
    )
    token_count, type_count = count_vocabulary(texts, vocabulary_shards)
    vocabulary = finalize_table(vocabulary_shards)

    widths = [len(TALLIES)] * (order - 1) + [1]
    tables = [create_shard_files(token_count, width, tail_bytes=4) for width in widths]
    count_ngrams(texts, vocabulary, tables)
    order_stats = tuple(
        NgramOrderStats(finalize_table(table), *smoothing)
        for table, smoothing in zip(
            tables, _compute_smoothing_stats(spark, tables), strict=True
        )
    )
    model = LanguageModel(vocabulary, order_stats, token_count, type_count)
    write_model_file(spark, folder, asdict(model))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model in ``folder``, whether it was trained there or copied there later."""
    metadata, folder = read_model_file(spark, folder), HadoopFiles(spark).qualified(
        folder
    )

    def resolve_table(fields: dict) -> HashArrays:
        name = posixpath.basename(fields["folder"])
        return HashArrays(**fields | {"folder": f"{folder}/{name}"})

    order_stats = tuple(
        NgramOrderStats(
            resolve_table(stats["table"]),
            tuple(stats["discounts"]),
            stats["total"],
            stats["discounted"],
        )
        for stats in metadata["levels"]
    )
    return LanguageModel(
        resolve_table(metadata["vocabulary"]),
        order_stats,
        metadata["tokens"],
        metadata["types"],
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add language model scores for each full ``text``, treating null as empty.

    ``n_tokens`` includes the end token and ``n_known`` counts the tokens seen in training.
    ``score`` is the text's log10 probability and ``perplexity`` is the inverse geometric mean of
    its token probabilities. ``base_score`` is the log10 probability under an add-half unigram
    baseline. Empty input produces empty output.
    """

    @arrow_udf(SCORE_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model)
        for texts in batches:
            slices = iter_text_slices(texts, SLICE_BYTES)
            yield pa.concat_arrays(
                [scorer.score(texts[text_slice]) for text_slice in slices]
            )

    field_names = ("n_tokens", "n_known", "base_score", "score")
    score_cols = {name: col("scores")[name] for name in field_names}
    perplexity = F.pow(10.0, -score_cols["score"] / score_cols["n_tokens"])
    return unnest_row(
        nest_row(documents, scores=score_batches("text")),
        **score_cols,
        perplexity=perplexity,
    )


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    base = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * base * n2 / n1, 2 - 3 * base * n3 / n2, 3 - 4 * base * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _compute_smoothing_stats(
    spark: SparkSession, tables: list[ShardFiles]
) -> list[tuple[tuple, int, float]]:
    """Compute the smoothing fields of each ``NgramOrderStats`` from its counts of counts.

    Counts above 4 are grouped into bucket 5.
    """

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for level, table in enumerate(tables):
                arrays = table.read_shard(shard)
                counts = arrays["values"][:: table.width].astype(np.int64)
                num_ngrams = np.bincount(arrays["codes"], minlength=len(counts))
                levels = np.full(len(counts), level)
                yield pa.record_batch(
                    {"level": levels, "count": counts, "ngrams": num_ngrams}
                )

    summary_df = (
        spark.range(tables[0].shards)
        .mapInArrow(count_frequencies, "level long, count long, ngrams long")
        .groupBy("level", least("count", lit(5)))
        .agg(F.sum("ngrams"), F.sum(col("ngrams") * col("count")))
    )
    histograms, totals = np.zeros((2, len(tables), 6), np.int64)
    for level, count, num_ngrams, total in summary_df.collect():
        histograms[level, count], totals[level, count] = num_ngrams, total

    smoothing_stats = []
    for histogram, total in zip(histograms.tolist(), totals.sum(axis=1), strict=True):
        discounts = (0.0, *estimate_discounts(*histogram[1:5]))
        discount_mass = sum(
            discounts[min(count, 3)] * frequency
            for count, frequency in enumerate(histogram)
        )
        smoothing_stats.append((discounts, int(total), discount_mass))
    return smoothing_stats


class _Scorer:
    """Scores batches of texts against a model's memory-mapped tables."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._vocabulary = MappedArrays(model.vocabulary)
        self._tables = [MappedArrays(stats.table) for stats in model.levels]

    def score(self, texts: pa.Array) -> pa.StructArray:
        model = self._model
        hashes, lengths = hash_tokens(texts)
        codes, unique_hashes = pd.factorize(hashes)
        token_ids, counts = self._vocabulary.lookup(hash_rows([unique_hashes]))
        unigram_log_probs = np.log10(
            (counts + 0.5) / (model.tokens + 0.5 * (model.types + 1))
        )
        padded_ids, non_padding = prepend_start_tokens(
            token_ids[codes], lengths, len(model.levels) - 1
        )

        starts = lengths_to_offsets(lengths)[:-1]
        fields = {
            "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0)[codes], starts, dtype=np.int64),
            "base_score": np.add.reduceat(unigram_log_probs[codes], starts),
            "score": np.add.reduceat(
                np.log10(self._probabilities(padded_ids)[non_padding]), starts
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's conditional probability, interpolating up from the uniform distribution.

        Each order contributes ``(count - discount) / total`` and weights the next lower order by
        ``discounted / total``. For an unseen context, it backs off to the lower order entirely.
        """
        unigram_stats = self._model.levels[0]
        total = max(unigram_stats.total, 1)
        backoff_mass = unigram_stats.discounted or 1.0
        probability = np.full(len(token_ids), 1 / (self._model.types + 1))
        ngram_columns = [token_ids]
        for stats, table in zip(self._model.levels, self._tables, strict=True):
            if len(ngram_columns) == 1:
                codes, unique_ids = pd.factorize(token_ids)
                count, *context_stats = table.lookup(hash_rows([unique_ids])).take(
                    codes, axis=1
                )
            else:
                count, *context_stats = table.lookup(hash_rows(ngram_columns))
            discounts = np.array(stats.discounts)
            probability = (
                count - discounts[np.minimum(count, 3)] + backoff_mass * probability
            ) / total
            if context_stats:
                # The n-gram that ends just before a token is that token's context in the next order.
                context_total, *counts_of_counts = np.roll(context_stats, 1, axis=1)
                total = np.maximum(context_total, 1)
                next_discounts = self._model.levels[len(ngram_columns)].discounts[1:]
                backoff_mass = sum(
                    map(np.multiply, next_discounts, counts_of_counts)
                ) + (context_total == 0)
                ngram_columns.insert(0, np.roll(ngram_columns[0], 1))
        return probability
