"""Banded alignment of two sequences under insertions and deletions."""

import numpy as np

# Number of rows to build match masks for at a time, to bound memory usage.
ROWS_PER_STRIP = 1024


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> bool:
    """Return whether the insertion/deletion edit distance is at most ``max_edits``."""
    min_matches = -(-(len(first) + len(second) - max_edits) // 2)
    # Items absent from the other sequence never match; a common prefix or suffix always does.
    first, second = first[fast_isin(first, second)], second[fast_isin(second, first)]
    if min(len(first), len(second)) < min_matches:
        return False
    for _ in ("front", "back"):
        prefix_length = _common_prefix_length(first, second)
        first, second, min_matches = (
            first[prefix_length:][::-1],
            second[prefix_length:][::-1],
            min_matches - prefix_length,
        )
    # For long sequences, try a narrow band first; it is enough for most near-duplicates.
    narrow_band_target = max(min_matches, min(len(first), len(second)) - ROWS_PER_STRIP)
    targets = sorted({narrow_band_target, min_matches}, reverse=True)
    return min_matches <= 0 or any(
        _banded_lcs_length(first, second, target) >= min_matches for target in targets
    )


def fast_isin(items: np.ndarray, test_items: np.ndarray) -> np.ndarray:
    """Like ``np.isin``, but several times faster on the hashes of a single document."""
    if not len(test_items):
        return np.zeros(len(items), bool)
    test_items = np.sort(test_items)
    return test_items.take(test_items.searchsorted(items), mode="clip") == items


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _banded_lcs_length(rows: np.ndarray, columns: np.ndarray, min_matches: int) -> int:
    """Return the longest common subsequence length, or a lower bound if below ``min_matches``.

    An alignment with that many matches skips few items, so it stays in a band around the diagonal.
    The band is computed in strips using the bit-parallel recurrence of Hyyrö (2004): bit j of
    ``no_match_bits`` is set when column j adds no match in the current row.
    """
    lower_bandwidth = len(rows) - min_matches
    upper_bandwidth = len(columns) - min_matches
    no_match_bits = start = end = finalized_matches = 0
    for strip_start in range(0, len(rows), ROWS_PER_STRIP):
        strip = rows[strip_start : strip_start + ROWS_PER_STRIP]
        num_dropped = max(0, strip_start - lower_bandwidth) - start
        num_added = min(len(columns), strip_start + len(strip) + upper_bandwidth) - end
        no_match_bits |= _low_bits_mask(num_added) << (end - start)
        finalized_matches += (
            num_dropped - (no_match_bits & _low_bits_mask(num_dropped)).bit_count()
        )
        no_match_bits = no_match_bits >> num_dropped
        start = start + num_dropped
        end = end + num_added

        window_mask = _low_bits_mask(end - start)
        for match_mask in _build_match_masks(strip, columns[start:end]):
            matched = no_match_bits & match_mask
            no_match_bits = (
                (no_match_bits + matched) | (no_match_bits - matched)
            ) & window_mask
    return finalized_matches + (end - start) - no_match_bits.bit_count()


def _build_match_masks(strip: np.ndarray, window: np.ndarray) -> list[int]:
    """Return, for each item in ``strip``, a bitmask of its positions in ``window``."""
    unique_items, inverse = np.unique(strip, return_inverse=True)
    item_indices = unique_items.searchsorted(window)
    positions = np.flatnonzero(unique_items.take(item_indices, mode="clip") == window)
    bitmaps = np.zeros((len(unique_items), len(window) // 8 + 1), np.uint8)
    np.bitwise_or.at(
        bitmaps,
        (item_indices[positions], positions >> 3),
        (1 << (positions & 7)).astype(np.uint8),
    )
    masks = [int.from_bytes(bitmap, "little") for bitmap in bitmaps]
    return [masks[index] for index in inverse.tolist()]


def _low_bits_mask(count: int) -> int:
    return (1 << count) - 1
