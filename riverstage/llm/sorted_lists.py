"""Top-k inner product search within a block, using no-random-access aggregation (Fagin et al., 2001).

Each dimension has a list of the block's vectors sorted by that component. Query weights can be
positive or negative, so the lists are scanned from both ends inwards, in one scan shared by all
queries. An unread component lies between its list's two frontiers, which gives a lower and an upper
bound on every score.

Only the first round computes bounds for all vectors. A vector whose upper bound falls below a
query's k-th lower bound is pruned, so later rounds cover only that query's remaining candidates.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np

BOUNDS_PER_BATCH = 1 << 19
MAX_EXACT_FLOAT = 2**53
MAX_SCORE = 2**63 - 1


def cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast integer matrices to float64 if all sums stay exact, and to Python integers otherwise."""
    floats = queries.astype(np.float64), vectors.astype(np.float64)
    max_magnitude = (
        4
        * vectors.shape[1]
        * np.prod([np.abs(matrix).max(initial=1) for matrix in floats])
    )
    if max_magnitude < MAX_EXACT_FLOAT:
        return floats
    return queries.astype(object), vectors.astype(object)


class SortedListIndex:
    """Per-dimension sorted lists over a block of vectors, read by sorted access only."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._members = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._members, axis=0)
        self._is_read = np.zeros(vectors.shape, bool)
        self._components = np.zeros_like(vectors)
        self._depth = 0
        self._rounds: list[tuple[np.ndarray, np.ndarray]] = []

    @property
    def unread(self) -> int:
        return max(len(self._members) - 2 * self._depth, 0)

    def read_on(self) -> None:
        """Advance the scan by three quarters of the unread entries in every list."""
        step = -(-3 * self.unread // 8)
        end = len(self._members) - self._depth
        for segment in (slice(self._depth, self._depth + step), slice(end - step, end)):
            np.put_along_axis(
                self._components, self._members[segment], self._values[segment], axis=0
            )
            np.put_along_axis(self._is_read, self._members[segment], True, axis=0)
        self._depth += step

    def intervals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum and the difference of each component's upper and lower bounds."""
        frontier = min(self._depth, len(self._members) - 1)
        low = np.where(self._is_read, self._components, self._values[frontier])
        high = np.where(self._is_read, self._components, self._values[-1 - frontier])
        return high + low, high - low

    def bounds(
        self, round_no: int, queries: np.ndarray, indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for the selected vectors, doubled to stay integral.

        Rounds are computed lazily and cached, so the scan advances only when a query first requests
        a new round.
        """
        while len(self._rounds) <= round_no:
            self.read_on()
            self._rounds.append(self.intervals())
        sums, spans = self._rounds[round_no]
        center = queries @ sums[indices].T
        radius = np.abs(queries) @ spans[indices].T
        return center - radius, center + radius


def top_k_in_block(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    vector_ids: np.ndarray,
    k: int,
    min_scores: Sequence[int | None] | None = None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's index with the indices and scores of its top ``k`` vectors, excluding its own id.

    ``vector_ids`` must be ascending, because ties go to the earlier vector. A query stops scanning
    once no vector outside its top ``k`` has an upper bound that reaches its k-th lower bound. Exact
    scores are computed only then, and are clamped to the bigint range. Scores below a query's entry
    in ``min_scores``, such as its k-th best score from other blocks, are dropped.
    """
    queries, vectors = cast_to_exact_dtype(queries, vectors)
    list_index = SortedListIndex(vectors)
    batch_size = max(1, BOUNDS_PER_BATCH // len(vectors))
    for start in range(0, len(queries), batch_size):
        lower_bounds, upper_bounds = list_index.bounds(
            0, queries[start : start + batch_size], slice(None)
        )
        for query_idx, lower, upper in zip(count(start), lower_bounds, upper_bounds):
            min_score = min_scores[query_idx] if min_scores else None
            # A score at the minimum may have been clamped from a lower one, so it cannot prune.
            min_score = -np.inf if min_score in (None, -MAX_SCORE) else min_score
            candidates = np.flatnonzero(
                (upper >= 2 * min_score) & (vector_ids != query_ids[query_idx])
            )
            lower = lower[candidates]
            upper = upper[candidates]
            for round_no in count(1):
                if len(candidates) > k:
                    candidates = candidates[
                        upper >= max(np.partition(lower, -k)[-k], 2 * min_score)
                    ]
                if len(candidates) <= k or (lower == upper).all():
                    break
                lower, upper = list_index.bounds(
                    round_no, queries[query_idx], candidates
                )
            scores = (vectors[candidates] @ queries[query_idx]).clip(
                -MAX_SCORE, MAX_SCORE
            )
            top_indices = np.argsort(-scores, kind="stable")[
                : min(k, (scores >= min_score).sum())
            ]
            yield query_idx, candidates[top_indices], scores[top_indices].astype(
                np.int64
            )
