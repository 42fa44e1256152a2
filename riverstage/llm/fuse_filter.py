"""Approximate membership filter for a static set of 64-bit keys, using about nine bits per key.

See Graf and Lemire, "Binary Fuse Filters".
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from riverstage.llm.arrays import mix64

SEEDS_PER_SIZE = 4


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter with 8-bit fingerprints.

    Each key maps to one slot in each of three adjacent segments. The values in those slots XOR to
    the key's fingerprint.
    """

    seed: int
    segment_length: int
    cells: bytes

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with no false negatives and a 1/256 false positive rate."""
        cells = np.frombuffer(self.cells, np.uint8)
        slots, fingerprints = _compute_slots_and_fingerprints(
            keys, self.seed, self.segment_length, len(cells)
        )
        return np.bitwise_xor.reduce(cells[slots]) == fingerprints


def build_fuse_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from ``keys``, which may be empty or contain duplicates."""
    keys = np.unique(keys)
    # Sizing follows the paper's formulas for three slots per key.
    size = max(len(keys), 2)
    segment_length = 1 << min(18, int(math.log(size, 3.33) + 2.25))
    cells_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
    num_segments = max(3, math.ceil(size * cells_per_key / segment_length))

    for seed in count():
        cells = np.zeros(
            (num_segments + seed // SEEDS_PER_SIZE) * segment_length, np.uint8
        )
        slots, fingerprints = _compute_slots_and_fingerprints(
            keys, seed, segment_length, len(cells)
        )
        layers = _peel(slots, len(cells))
        if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
            break
    for key_indices, assigned_slots in reversed(layers):
        cells[assigned_slots] = fingerprints[key_indices] ^ np.bitwise_xor.reduce(
            cells[slots[:, key_indices]]
        )
    return FuseFilter(seed, segment_length, cells.tobytes())


def _compute_slots_and_fingerprints(
    keys: np.ndarray, seed: int, segment_length: int, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``(3, len(keys))`` array of slot indices and the keys' fingerprints."""
    hashes = mix64(mix64(keys) + np.uint64(seed))
    first_segment = (hashes >> np.uint64(8)) % np.uint64(
        cell_count // segment_length - 2
    )
    segment_offsets = np.arange(3, dtype=np.uint64)[:, None]
    slot_offsets = (mix64(hashes) >> segment_offsets * np.uint64(20)) & np.uint64(
        segment_length - 1
    )
    slots = (first_segment + segment_offsets) * np.uint64(segment_length) + slot_offsets
    return slots.astype(np.int64), hashes.astype(np.uint8)


def _peel(slots: np.ndarray, cell_count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys that are the only occupant of a slot.

    Returns the removed key indices and their singleton slots for each peeling round.
    """
    key_counts = np.bincount(slots.ravel(), minlength=cell_count)
    # When a slot has one key left, the sum of its key indices is that key's index.
    key_index_sums = np.zeros(cell_count, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slots[:, key_indices].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(key_indices, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers
