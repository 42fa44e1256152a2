"""One-dimensional bin packing of a bounded pool using best-fit decreasing and local search.

Following Loh, Golden and Wasil (2008), the local search swaps items to increase the sum of squared
bin loads. The sum grows whenever the receiving bin ends up fuller than the source bin was, so the
least loaded bins are gradually emptied and eliminated.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from riverstage.llm.arrays import run_starts

NO_ITEM = -1


def pack_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item of length 1 to ``capacity`` a bin id. Ids are consecutive from 0."""
    bin_ids = improve_by_swaps(
        lengths, best_fit_decreasing(lengths, capacity), capacity
    )
    return np.unique(bin_ids, return_inverse=True)[1]


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bin_ids = np.empty(len(lengths), np.int64)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        index = bisect_left(residuals, length)
        if index == len(residuals):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residuals[index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[index]
        bin_ids[item] = bin_id
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bin_ids


def improve_by_swaps(
    lengths: np.ndarray, bin_ids: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items between underfull bins until no swap helps or the bin count is at its minimum."""
    bin_ids = bin_ids.copy()
    loads = np.bincount(bin_ids, lengths).astype(np.int64)
    min_bins = -(-lengths.sum() // capacity)
    improved = True
    while improved and np.count_nonzero(loads) > min_bins:
        improved = False
        movable = np.flatnonzero(loads[bin_ids] < capacity)
        movable = movable[np.argsort(lengths[movable], kind="stable")]
        movable_lengths = lengths[movable]
        movable_bin_ids = bin_ids[movable]
        underfull_bins = np.unique(movable_bin_ids)
        for bin_id in underfull_bins[
            np.argsort(loads[underfull_bins], kind="stable")
        ].tolist():
            while _apply_best_swap(
                bin_id, movable_lengths, movable_bin_ids, loads, capacity
            ):
                improved = True
        bin_ids[movable] = movable_bin_ids
    return bin_ids


def _apply_best_swap(
    bin_id: int,
    lengths: np.ndarray,
    bin_ids: np.ndarray,
    loads: np.ndarray,
    capacity: int,
) -> bool:
    """Apply the best swap of up to two items in bin ``bin_id`` for one item in another bin.

    The gain is convex in the transferred load, so for each item in another bin only the smallest
    and largest feasible candidates can be optimal. ``lengths`` must be sorted in ascending order.
    """
    if not 0 < loads[bin_id] < capacity:
        return False
    sums, candidates = _enumerate_swap_candidates(
        np.flatnonzero(bin_ids == bin_id), lengths
    )
    other_loads = loads[bin_ids]
    smallest = sums.searchsorted(lengths - (capacity - loads[bin_id]))
    largest = sums.searchsorted(lengths + (capacity - other_loads), side="right") - 1
    candidate_indices = np.stack([np.minimum(smallest, largest), largest])
    load_deltas = lengths - sums[candidate_indices]
    is_feasible = (smallest <= largest) & (bin_ids != bin_id)
    gains = load_deltas * (load_deltas + loads[bin_id] - other_loads) * is_feasible
    side, item = np.unravel_index(gains.argmax(), gains.shape)
    if gains[side, item] <= 0:
        return False
    other_bin_id = bin_ids[item]
    outgoing = candidates[candidate_indices[side, item]]
    bin_ids[outgoing[outgoing != NO_ITEM]], bin_ids[item] = other_bin_id, bin_id
    loads[bin_id] += load_deltas[side, item]
    loads[other_bin_id] -= load_deltas[side, item]
    return True


def _enumerate_swap_candidates(
    items: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct length sums of up to two items, and an item pair for each sum."""
    # Two items per distinct length suffice, which limits the pairs even in a bin of tiny items.
    starts = run_starts(lengths[items])
    items = items[np.union1d(starts, np.minimum(starts + 1, len(items) - 1))]
    padded_items = np.append(items, [NO_ITEM, NO_ITEM])
    padded_lengths = np.append(lengths[items], [0, 0])
    pairs = np.transpose(np.triu_indices(len(padded_items), 1))
    sums, pair_indices = np.unique(padded_lengths[pairs].sum(axis=1), return_index=True)
    return sums, padded_items[pairs[pair_indices]]
