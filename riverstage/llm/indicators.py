"""Hashed indicator features for the word n-grams and word-shape n-grams in each text.

A word's shape is the set of character classes it contains, and whether it repeats the previous
word. Shapes generalize to words and languages that are absent from the labelled data.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riverstage.llm.arrays import GOLDEN_RATIO_64, distinct, to_bytes_and_offsets, mix64
from riverstage.llm.portions import CHUNK_BYTES, WordChunk, WordSplitter

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
LONGEST_WORD_NGRAM, LONGEST_SHAPE_NGRAM = 2, 4
WORD_SPLITTER = WordSplitter(lower_case=False)

# All unlisted characters, such as lowercase letters and non-ASCII, share one additional class.
CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, *string.punctuation)
REPEATED_WORD_MARKER = np.uint64(1 << 63)


def ngram_indicators(
    texts: pa.Array, wanted: np.ndarray | None = None, portion_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct (text index, n-gram hash slot) pairs in ascending order.

    A text's pairs are never split across batches. ``wanted`` is a mask of the slots to include.
    """
    class_masks = np.ones(256, np.uint64)
    for bit, characters in enumerate(CHARACTER_CLASSES, 1):
        class_masks[list(characters.encode())] = 1 << bit

    pending = np.empty(0, np.int64)
    for chunk in WORD_SPLITTER.portions(texts, LONGEST_SHAPE_NGRAM, portion_bytes):
        keys = distinct(
            np.concatenate([pending, *_iter_packed_keys(chunk, class_masks, wanted)])
        )
        complete, pending = np.split(
            keys, [keys.searchsorted(chunk.owners[-1] << SLOT_BITS)]
        )
        yield complete >> SLOT_BITS, complete & (SLOTS - 1)
    yield pending >> SLOT_BITS, pending & (SLOTS - 1)


def _iter_packed_keys(
    chunk: WordChunk, class_masks: np.ndarray, wanted: np.ndarray | None
) -> Iterator[np.ndarray]:
    """Yield the text index and hash slot of every n-gram, packed into one integer."""
    data, offsets = to_bytes_and_offsets(chunk.vocabulary)
    shapes = np.bitwise_or.reduceat(class_masks.take(data), offsets[:-1]).take(
        chunk.words
    )
    is_repeat = np.diff(chunk.words, prepend=-1) == 0
    word_hashes = chunk.hashes()
    text_prefixes = chunk.owners << SLOT_BITS
    # An n-gram's first word is never marked as a repeat, as its predecessor is outside the n-gram.
    sequences = [
        (word_hashes, word_hashes, LONGEST_WORD_NGRAM),
        (
            mix64(shapes),
            mix64(np.where(is_repeat, REPEATED_WORD_MARKER, shapes)),
            LONGEST_SHAPE_NGRAM,
        ),
    ]
    for hashes, continuation_hashes, max_order in sequences:
        for context_length in range(max_order):
            if context_length:
                hashes = (
                    hashes[:-1] * GOLDEN_RATIO_64 + continuation_hashes[context_length:]
                )
            slots = (hashes >> (64 - SLOT_BITS)).view(np.int64)
            keep_mask = chunk.before[context_length:] >= context_length
            if wanted is not None:
                keep_mask &= wanted.take(slots)
            yield (text_prefixes[context_length:] | slots)[keep_mask]
