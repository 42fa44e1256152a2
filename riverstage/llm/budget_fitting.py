"""Choose how many documents of each length to sample to best match a token budget."""

import numpy as np

# Tokens allocated by the initial knapsack search. Affects runtime only, never the resulting sum.
INITIAL_SEARCH_TOKENS = 1 << 16


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int,
    searched: int = INITIAL_SEARCH_TOKENS,
) -> np.ndarray:
    """Return the number of documents to select per length so the total is closest to ``budget``.

    ``counts`` gives the documents available for each positive length. Ties go to the lower total.
    All but ``searched`` tokens are first allocated proportionally, which preserves the length
    distribution, and a bounded knapsack fills the remainder. If a closer total may exist, the
    proportional allocation is reduced and the search is repeated over a wider range.

    The loop terminates because some optimal solution differs from the fully proportional one by at
    most ``2 * max(lengths)`` documents: any larger set of exchanges has a subset that cancels out
    (Eisenbrand and Weismantel, 2018). The search size is therefore independent of the source size.
    """
    target_sum = _nearest_candidate_sum(lengths, counts, budget)
    proportional = _allocate_proportionally(lengths, counts, budget)
    min_counts = np.maximum(
        proportional - 2 * lengths.max() // np.gcd.reduce(lengths), 0
    )
    while True:
        fixed = _allocate_proportionally(
            lengths, counts, max(budget - searched, 0)
        ).clip(min_counts, proportional)
        selected = fixed + closest_subset(
            lengths, counts - fixed, budget - int(fixed @ lengths), seed
        )
        if selected @ lengths == target_sum or (fixed == min_counts).all():
            return selected
        searched *= 4


def closest_subset(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``, preferring the lower on ties.

    Each count is split into knapsack items of 1, 2, 4, ... documents, which are visited in seeded
    random order to avoid favouring any length. The dynamic programming table stores only reachable
    sums, up to the first at or above the budget, and the item that first reached each. It
    therefore stays small when there are only a few long documents.
    """
    items = [
        (length_idx, quantity)
        for length_idx, (length, count) in enumerate(
            zip(lengths.tolist(), counts.tolist(), strict=True)
        )
        for quantity in _binary_split(min(count, budget // length + 1))
    ]
    target_sum = _nearest_candidate_sum(lengths, counts, budget)
    sums = np.zeros(1, np.int64)
    backpointers = np.zeros(1, np.int32)
    for item_idx in np.random.RandomState(seed).permutation(len(items)).tolist():
        if target_sum in sums[-2:]:
            break
        length_idx, quantity = items[item_idx]
        weight = quantity * lengths[length_idx]
        candidate_sums = sums[: sums.searchsorted(budget - weight) + 1] + weight
        positions = sums.searchsorted(candidate_sums)
        is_new = sums.take(positions, mode="clip") != candidate_sums
        sums = np.insert(sums, positions[is_new], candidate_sums[is_new])
        end = sums.searchsorted(budget) + 1
        sums = sums[:end]
        backpointers = np.insert(backpointers, positions[is_new], item_idx)[:end]

    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros(len(lengths), np.int64)
    while total:
        length_idx, quantity = items[backpointers[sums.searchsorted(total)]]
        selected[length_idx] += quantity
        total -= quantity * lengths[length_idx]
    return selected


def _nearest_candidate_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> int:
    """Round ``budget`` to the nearest multiple of the lengths' GCD, capped at the total tokens."""
    gcd = int(np.gcd.reduce(lengths))
    return min((budget + (gcd - 1) // 2) // gcd * gcd, int(lengths @ counts))


def _binary_split(count: int) -> list[int]:
    """Split ``count`` into powers of two and a remainder, whose subset sums cover 0..count."""
    powers = [1 << bit for bit in range((count + 1).bit_length() - 1)]
    return powers + [count - sum(powers)] * (count > sum(powers))


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length, rounded down.

    Tokens left over from rounding carry over to the next shorter length.
    """
    selected = np.zeros(len(lengths), np.int64)
    total_tokens = max(int(lengths @ counts), 1)
    cumulative_tokens = 0
    used_tokens = 0
    for length_idx in np.argsort(-lengths).tolist():
        length = int(lengths[length_idx])
        count = int(counts[length_idx])
        cumulative_tokens += length * count
        selected[length_idx] = min(
            count, (budget * cumulative_tokens // total_tokens - used_tokens) // length
        )
        used_tokens += int(selected[length_idx]) * length
    return selected
