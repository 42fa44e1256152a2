"""Tokenize a batch of texts into word chunks of bounded size, regardless of text length."""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riverstage.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    to_bytes_and_offsets,
    iter_text_slices,
)
from riverstage.llm.words import hash_spans

CHUNK_BYTES = 1 << 20

# Separators are normalized to these bytes: GAP ends a word, and BREAK also ends a segment.
GAP, BREAK = b" ", b"\n"
SEPARATOR = re.compile(b"[ \n]")


@dataclass(frozen=True)
class WordChunk:
    """A dictionary-encoded sequence of consecutive words.

    ``words`` holds indices into the chunk's ``vocabulary``, and ``owners`` the index of each word's
    source text. ``before`` counts the preceding words in the same segment. It is -1 for words that
    overlap the previous chunk, so every n-gram ends in exactly one chunk.
    """

    vocabulary: pa.Array
    words: np.ndarray
    owners: np.ndarray
    before: np.ndarray

    def ends(self, length: int) -> np.ndarray:
        """Return the end positions of the n-grams of ``length`` words that lie within a segment."""
        return np.flatnonzero(self.before >= length - 1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        data, offsets = to_bytes_and_offsets(self.vocabulary)
        return hash_spans(data, offsets[:-1], np.diff(offsets)).take(self.words)


class WordSplitter:
    """Splits on ASCII whitespace and the extra delimiters in ``gaps``. N-grams never span ``breaks``."""

    def __init__(
        self, gaps: bytes = b"", breaks: bytes = b"", lower_case: bool = True
    ) -> None:
        gaps += string.whitespace.encode()
        table = bytes.maketrans(gaps + breaks, GAP * len(gaps) + BREAK * len(breaks))
        self._table = table.lower() if lower_case else table

    def portions(
        self, texts: pa.Array, longest_ngram: int, size: int = CHUNK_BYTES
    ) -> Iterator[WordChunk]:
        """Split non-null texts into chunks of up to twice ``size`` bytes, skipping blank chunks."""
        for text_slice in iter_text_slices(texts, size):
            data, offsets = to_bytes_and_offsets(texts[text_slice])
            data = np.frombuffer(data.tobytes().translate(self._table), np.uint8)
            stream = np.insert(data, offsets[1:], ord(BREAK)).tobytes()
            text_starts = offsets + np.arange(len(offsets))
            start, overlap = 0, []
            while start < len(stream):
                end = SEPARATOR.search(
                    stream, min(start + 2 * size, len(stream) - 1)
                ).end()
                chunk = GAP.join([*overlap, stream[start:end]])
                if not chunk.isspace():
                    relative_starts = text_starts - (end - len(chunk))
                    yield _split_chunk(
                        chunk, relative_starts, text_slice.start, len(overlap)
                    )
                tail_words = chunk[chunk.rfind(BREAK) + 1 :].rsplit(None, longest_ngram)
                start = end
                overlap = tail_words[max(len(tail_words) - longest_ngram + 1, 0) :]


def _split_chunk(
    chunk: bytes, text_starts: np.ndarray, first_text_index: int, num_overlap_words: int
) -> WordChunk:
    data = np.frombuffer(chunk, np.uint8)
    is_break = data == ord(BREAK)
    boundaries = np.flatnonzero(np.diff(is_break | (data == ord(GAP)), prepend=True))
    starts = boundaries[::2].copy()
    buffers = lengths_to_offsets(boundaries[1::2] - starts), chunk.translate(
        None, GAP + BREAK
    )
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()

    words_per_text = np.diff(starts.searchsorted(text_starts))
    text_indices = np.repeat(
        np.arange(first_text_index, first_text_index + len(words_per_text)),
        words_per_text,
    )
    segment_ends = starts.searchsorted(np.flatnonzero(is_break))
    segment_positions = positions_in_runs(
        np.diff(segment_ends, prepend=0, append=len(starts))
    )
    segment_positions[:num_overlap_words] = -1
    return WordChunk(
        words.dictionary,
        words.indices.to_numpy().astype(np.int64),
        text_indices,
        segment_positions,
    )
