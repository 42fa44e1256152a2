"""Order MinHash sketches of word shingles (Marcais et al., 2019) and their similarity measure.

Each shingle is labelled with its occurrence number, which turns a text into a set. A signature
consists of the few shingles with the lowest values under one hash function, in text order. Two
texts share a signature only if they contain those shingles in the same order.

The similarity of two texts is the fraction of their combined words matched by the best alignment,
where only words inside a shared shingle can match. An edited word therefore costs about one match
rather than five, coincidental word matches are ignored, and reordered passages score lower.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riverstage.llm.alignment import fast_isin, is_within_edit_distance
from riverstage.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    positions_in_runs,
    run_starts,
    mix64,
    iter_text_slices,
)
from riverstage.llm.words import hash_words

SKETCH_SCHEMA = "words int, buckets array<long>, bitmap binary, front binary"
SLICE_BYTES = 1 << 20
HASH_BATCH_SIZE = 1 << 20
BITS_PER_WORD = 2
# Floating-point tolerance, so that a similarity exactly at the threshold is accepted.
EPSILON = 1e-9


class Text(NamedTuple):
    """A tokenised text: its word hashes and the hashes of its overlapping shingles."""

    words: np.ndarray
    shingles: np.ndarray

    def words_shared_with(self, other: "Text") -> np.ndarray:
        """Return the words covered by a shingle that also occurs in ``other``."""
        shingle_size = len(self.words) - len(self.shingles) + 1
        return self.words[
            np.convolve(fast_isin(self.shingles, other.shingles), np.ones(shingle_size))
            > 0
        ]


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and locality-sensitive hashing scheme for near-duplicate detection.

    Two texts share a given signature with probability about j ** ``minima``, where j is the Jaccard
    similarity of their shingles. The default threshold corresponds to about one changed word in
    nine. At that point j is about 0.38, and 2 in 1,000 pairs share none of the ``signatures``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 2
    signatures: int = 40

    def __post_init__(self) -> None:
        if not 0.7 <= self.threshold <= 1:
            raise ValueError("the similarity threshold must lie between 0.7 and 1")

    def split(self, texts: pa.Array) -> Iterator[Text]:
        """Lowercase, tokenise and shingle each text, padding short texts to one full shingle."""
        shingle_size = self.shingle_words
        for text_slice in iter_text_slices(texts, SLICE_BYTES):
            words, word_counts = hash_words(pc.utf8_lower(texts[text_slice]))
            padding = np.maximum(shingle_size - word_counts, 0)
            words = np.insert(words, np.repeat(np.cumsum(word_counts), padding), 0)
            shingles = hash_rows(
                np.lib.stride_tricks.sliding_window_view(words, shingle_size).T
            )
            for start, end in pairwise(
                lengths_to_offsets(word_counts + padding).tolist()
            ):
                yield Text(words[start:end], shingles[start : end - shingle_size + 1])

    def are_similar(self, left: Text, right: Text) -> bool:
        """Return whether a banded alignment of the two full texts meets the threshold."""
        total_words = len(left.words) + len(right.words)
        shared_words = left.words_shared_with(right), right.words_shared_with(left)
        edit_budget = int(self.max_difference() * total_words) - (
            total_words - sum(map(len, shared_words))
        )
        return edit_budget >= 0 and is_within_edit_distance(*shared_words, edit_budget)

    def longest_partner(
        self, num_words: int, num_matches: np.ndarray | int
    ) -> np.ndarray:
        """Return the maximum length of a near-duplicate that matches ``num_matches`` of ``num_words``."""
        return np.int64(2 * num_matches / (1 - self.max_difference())) - num_words

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``SKETCH_SCHEMA`` fields for each text.

        A bucket key combines a signature with a power-of-two length class. Each text is also added
        to the class of its longest possible near-duplicate, so texts of similar length can collide
        and texts of very different length cannot. ``bitmap`` covers all words, and ``front`` covers
        the first half.
        """
        multipliers = mix64(np.arange(self.signatures)) | np.uint64(1)
        word_counts = []
        min_shingles = []
        length_classes = []
        bitmaps = []
        front_bitmaps = []
        for words, shingles in self.split(texts):
            positions = self._lowest_places(
                _with_occurrence_labels(shingles), multipliers
            )
            max_duplicate_length = int(self.longest_partner(len(words), len(words)))
            word_counts.append(len(words))
            min_shingles.append(shingles[positions])
            length_classes.append(
                sorted({len(words).bit_length(), max_duplicate_length.bit_length()})
            )
            labelled_words = _with_occurrence_labels(words)
            num_bits = BITS_PER_WORD << length_classes[-1][-1]
            bitmaps.append(_parity_bitmap(labelled_words, num_bits))
            front_bitmaps.append(
                _parity_bitmap(
                    labelled_words[: len(labelled_words) // 2], num_bits // 2
                )
            )

        class_counts = np.array([len(classes) for classes in length_classes])
        signatures = hash_rows([*np.moveaxis(min_shingles, 2, 0), multipliers]).repeat(
            class_counts, axis=0
        )
        buckets = (
            hash_rows([signatures, np.concatenate(length_classes)[:, None]])
            .ravel()
            .view(np.int64)
        )
        fields = {
            "words": pa.array(word_counts, pa.int32()),
            "buckets": pa.ListArray.from_arrays(
                lengths_to_offsets(class_counts * self.signatures), buckets
            ),
            "bitmap": pa.array(bitmaps, pa.binary()),
            "front": pa.array(front_bitmaps, pa.binary()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def max_difference(self) -> float:
        """Return the maximum fraction of unmatched words allowed between near-duplicates."""
        return 1 - self.threshold + EPSILON

    def _lowest_places(
        self, labelled_shingles: np.ndarray, multipliers: np.ndarray
    ) -> np.ndarray:
        """Return the sorted positions of the lowest-hashing shingles for each hash function."""
        if len(labelled_shingles) <= self.minima:
            all_positions = np.minimum(
                np.arange(self.minima), len(labelled_shingles) - 1
            )
            return np.tile(all_positions, (len(multipliers), 1))
        batch_size = max(1, HASH_BATCH_SIZE // len(labelled_shingles))
        positions = []
        for start in range(0, len(multipliers), batch_size):
            hashes = multipliers[start : start + batch_size, None] * labelled_shingles
            positions.append(
                np.sort(hashes.argpartition(self.minima - 1)[:, : self.minima])
            )
        return np.concatenate(positions)


class ParityBitmaps:
    """Parity bitmaps for the texts in one bucket, XOR-folded to a common width.

    Shared words cancel out when two bitmaps are XORed, so each differing bit implies an unshared
    word. This prunes most pairs without reading their texts, with no false negatives.
    """

    def __init__(self, bitmaps: Sequence[bytes], word_counts: np.ndarray) -> None:
        width = min(map(len, bitmaps))
        folded = b"".join(
            bitmap if len(bitmap) == width else _fold_bitmap(bitmap, width)
            for bitmap in bitmaps
        )
        self._bits = np.frombuffer(folded, np.uint64).reshape(len(bitmaps), -1)
        self._sizes = word_counts

    def least_difference(self, index: int) -> np.ndarray:
        """Return a lower bound on the unmatched word fraction between text ``index`` and each text."""
        hamming_distances = np.bitwise_count(self._bits ^ self._bits[index]).sum(axis=1)
        return hamming_distances / (self._sizes + self._sizes[index])


class OrderedParityBitmaps(ParityBitmaps):
    """Order-aware parity bitmaps that also distinguish most reorderings of a text's passages.

    Alignment matches never cross, so one text's front half has all its matches in the other's front
    half. The front halves therefore differ by at most the number of unmatched words plus the
    difference in length between the back halves.
    """

    def __init__(
        self,
        bitmaps: Sequence[bytes],
        front_bitmaps: Sequence[bytes],
        word_counts: np.ndarray,
    ) -> None:
        super().__init__(bitmaps, word_counts)
        self._fronts = ParityBitmaps(front_bitmaps, word_counts)
        self._back_sizes = word_counts - word_counts // 2

    def least_difference(self, index: int) -> np.ndarray:
        total_words = self._sizes + self._sizes[index]
        slack = np.abs(self._back_sizes - self._back_sizes[index]) / total_words
        order_bound = self._fronts.least_difference(index) - slack
        return np.maximum(super().least_difference(index), order_bound)


def _with_occurrence_labels(hashes: np.ndarray) -> np.ndarray:
    """Rehash repeated words or shingles with their occurrence number to make them distinct."""
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] != sorted_hashes[:-1]).all():
        return hashes
    occurrence = np.empty(len(hashes), np.int64)
    run_lengths = np.diff(run_starts(sorted_hashes), append=len(sorted_hashes))
    occurrence[np.argsort(hashes, kind="stable")] = positions_in_runs(run_lengths)
    return np.where(occurrence == 0, hashes, hash_rows([hashes, occurrence]))


def _parity_bitmap(labelled_words: np.ndarray, num_bits: int) -> bytes:
    num_bits = max(num_bits, 64)
    counts = np.bincount(
        labelled_words.view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(counts & 1).tobytes()


def _fold_bitmap(bitmap: bytes, width: int) -> bytes:
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint8).reshape(-1, width)
    ).tobytes()
