"""Vectorised word counting and hashing for batches of text, tokenised on ASCII whitespace."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from riverstage.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    positions_in_runs,
    to_bytes_and_offsets,
    iter_text_slices,
)
from riverstage.llm.workers import frugal

# Tokenise in chunks small enough to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
LANE_BYTES = 8


def word_count(text: Column) -> Column:
    """Return the number of words as a bigint, or 0 for null."""

    @arrow_udf("long")
    @frugal
    def count_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [
                _split_words(texts[chunk])[3]
                for chunk in iter_text_slices(texts, CHUNK_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return count_words(text)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, ignoring ASCII case, and the word count of each text."""
    hashes, counts = [], []
    for chunk in iter_text_slices(texts, CHUNK_BYTES):
        data, starts, lengths, words_per_text = _split_words(texts[chunk])
        is_upper = data - np.uint8(ord("A")) < 26
        hashes.append(hash_spans(data + is_upper * np.uint8(32), starts, lengths))
        counts.append(words_per_text)
    return np.concatenate(hashes), np.concatenate(counts)


def _split_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes (with a space after each text), word starts, lengths and counts per text."""
    data, offsets = to_bytes_and_offsets(texts.fill_null(""))
    data = np.insert(data, offsets[1:], ord(" "))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    first_word_indices = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return data, starts, ends - starts, np.diff(first_word_indices)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
    lane_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_lanes(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(LANE_BYTES - remaining_bytes, 0)).astype(
            np.uint64
        )
        return hash_rows([lane_view[positions] << excess_bits, remaining_bytes])

    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > LANE_BYTES)
    num_tail_lanes = (lengths[long_spans] - 1) // LANE_BYTES
    span_ids = np.repeat(long_spans, num_tail_lanes)
    offsets = LANE_BYTES * (positions_in_runs(num_tail_lanes) + 1)
    tail_hashes = hash_lanes(starts[span_ids] + offsets, lengths[span_ids] - offsets)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(num_tail_lanes)[:-1]
    )
    return hashes
