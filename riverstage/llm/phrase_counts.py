"""Count the words, bigrams and selected longer n-grams of a corpus.

Texts are ASCII-lowercased and split into segments at ``.,;:!?`` and line breaks, then into words at
spaces and tabs. Phrases never cross a segment boundary. A word is identified by a 64-bit hash of
its bytes and language, and a phrase by its ``words`` array. Each task pre-aggregates its counts,
so frequent phrases do not skew the shuffle.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, bit_or, col

from riverstage.llm.arrays import hash_rows
from riverstage.llm.portions import WordChunk, WordSplitter
from riverstage.llm.workers import frugal

SPLITTER = WordSplitter(breaks=b".,;:!?\n\v\f\r")
SIEVE_PHRASES_PER_CELL = 4
# Each cell is 64 bits, so this caps a Bloom filter at 32 MB.
MAX_SIEVE_CELLS = 1 << 22

# Takes a chunk and its word hashes; yields same-length phrases as one array per word position.
PhraseFinder = Callable[[WordChunk, np.ndarray], Iterator[list[np.ndarray]]]


@dataclass(frozen=True)
class PhraseBloomFilter:
    """A size-bounded Bloom filter of phrases. False positives only cost extra counting."""

    cells: np.ndarray

    def passes(self, words: Sequence[np.ndarray]) -> np.ndarray:
        cell_indices, masks = _bloom_cells_and_masks(words, len(self.cells))
        return self.cells.take(cell_indices) & masks == masks


def build_bloom_filter(phrases: DataFrame) -> PhraseBloomFilter:
    """Build a Bloom filter from the ``words`` column of a materialized phrase table."""
    num_cells = min(phrases.count() // SIEVE_PHRASES_PER_CELL + 1, MAX_SIEVE_CELLS)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].values.to_numpy()
            offsets = batch["words"].offsets.to_numpy()
            lengths = np.diff(offsets)
            for length in np.unique(lengths).tolist():
                ends = offsets[1:][lengths == length] - 1
                cell_indices, masks = _bloom_cells_and_masks(
                    _ngrams_ending_at(words, ends, length), num_cells
                )
                yield pa.record_batch({"place": cell_indices, "marks": masks})

    masks_df = phrases.select("words").mapInArrow(
        compute_masks, "place long, marks long"
    )
    cell_masks = masks_df.groupBy("place").agg(bit_or("marks").alias("marks")).toArrow()
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks["place"].to_numpy()] = cell_masks["marks"].to_numpy()
    return PhraseBloomFilter(cells)


def count_words(texts: DataFrame) -> DataFrame:
    """Count the words in ``texts`` (``language``, ``text``).

    Returns ``language``, ``word`` (the hash), ``spelling`` and ``count``.
    """

    @frugal
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, languages in _iter_hashed_chunks(batches, longest=1):
            indices, counts = _count_unique_keys(words)
            spellings = chunk.vocabulary.take(chunk.words[indices]).cast(pa.binary())
            columns = [languages[indices], words[indices], spellings, counts]
            yield pa.record_batch(columns, ["language", "word", "spelling", "count"])

    return (
        texts.mapInArrow(
            count_partition, "language long, word long, spelling binary, count long"
        )
        .groupBy("language", "word", "spelling")
        .agg(F.sum("count").alias("count"))
    )


def count_pairs(texts: DataFrame, min_count: int) -> DataFrame:
    """Return ``words`` and ``count`` for the bigrams that occur at least ``min_count`` times."""

    def find_bigrams(chunk: WordChunk, words: np.ndarray) -> Iterator[list[np.ndarray]]:
        yield _ngrams_ending_at(words, chunk.ends(2), 2)

    return _count_phrases(texts, find_bigrams, 2, min_count)


def count_extensions(
    texts: DataFrame,
    stem_filter: PhraseBloomFilter,
    bigram_filter: PhraseBloomFilter,
    longest: int,
    min_count: int,
) -> DataFrame:
    """Return ``words`` and ``count`` for frequent phrases that add one word to either end of a stem.

    ``bigram_filter`` holds the frequent bigrams. A phrase containing any other bigram cannot be
    frequent, so it is pruned.
    """

    def find_extensions(
        chunk: WordChunk, words: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        is_bigram_end = np.append(False, bigram_filter.passes([words[:-1], words[1:]]))
        ends = np.flatnonzero(is_bigram_end)
        for length in range(3, longest + 1):
            ends = ends[chunk.before[ends] >= length - 1]
            ends = ends[is_bigram_end[ends - (length - 2)]]
            ngrams = _ngrams_ending_at(words, ends, length)
            has_stem = stem_filter.passes(ngrams[:-1]) | stem_filter.passes(ngrams[1:])
            yield [column[has_stem] for column in ngrams]

    return _count_phrases(texts, find_extensions, longest, min_count)


def _count_phrases(
    texts: DataFrame, find_phrases: PhraseFinder, longest: int, min_count: int
) -> DataFrame:
    word_columns = [f"word_{i}" for i in range(longest)]
    column_names = [*word_columns, "count"]

    @frugal
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, _ in _iter_hashed_chunks(batches, longest):
            for ngrams in find_phrases(chunk, words):
                indices, counts = _count_unique_keys(hash_rows(ngrams))
                padding = [pa.nulls(len(counts), pa.int64())] * (longest - len(ngrams))
                yield pa.record_batch(
                    [*[column[indices] for column in ngrams], *padding, counts],
                    column_names,
                )

    return (
        texts.mapInArrow(
            count_partition, ", ".join(f"{name} long" for name in column_names)
        )
        .groupBy(*word_columns)
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
        .select(array_compact(array(*word_columns)).alias("words"), "count")
    )


def _iter_hashed_chunks(
    batches: Iterator[pa.RecordBatch], longest: int
) -> Iterator[tuple[WordChunk, np.ndarray, np.ndarray]]:
    """Yield each chunk with the hash and language of every word."""
    for batch in batches:
        for chunk in SPLITTER.portions(batch["text"], longest):
            languages = batch["language"].to_numpy().take(chunk.owners)
            yield chunk, chunk.hashes().view(np.int64) ^ languages, languages


def _ngrams_ending_at(
    words: np.ndarray, ends: np.ndarray, length: int
) -> list[np.ndarray]:
    return [words.take(ends - offset) for offset in reversed(range(length))]


def _count_unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the occurrence count of each distinct key."""
    codes, unique_keys = pd.factorize(keys)
    indices = np.empty(len(unique_keys), np.int64)
    indices[codes] = np.arange(len(codes))
    return indices, np.bincount(codes)


def _bloom_cells_and_masks(
    words: Sequence[np.ndarray], num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's cell index and the mask of its three bits within that cell."""
    hashes, one = hash_rows(words), np.uint64(1)
    masks = (
        one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    )
    return ((hashes >> 32) * np.uint64(num_cells) >> 32).view(np.int64), masks.view(
        np.int64
    )
