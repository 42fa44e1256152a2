"""Train a linear support vector machine with hinge loss using dual coordinate descent.

The per-example dual update follows Hsieh et al. (2008). Each round computes all margins and then
optimizes the active set: the examples whose dual variables can still change. Tasks run in
parallel, each scaling its local weight update by the number of tasks so that all updates can be
summed safely (Ma et al., 2015). As the active set shrinks, fewer tasks run and step sizes grow.

Each round is a pure function of the materialized examples and the previous round's result, so
failed tasks are safe to retry. The driver holds one value per feature and a few per example.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length, xxhash64

from riverstage.llm.arrays import to_bytes_and_offsets
from riverstage.llm.frames import num_partitions_for
from riverstage.llm.workers import frugal

logger = logging.getLogger(__name__)

FEATURE_TYPE = np.dtype("<i4")
MAX_TASKS = 16
# Examples this close to the margin stay active, as a weight update is likely to move them inside.
MARGIN_SLACK = 0.2


@dataclass(frozen=True)
class DescentConfig:
    """Solver hyperparameters and stopping criteria.

    ``cost`` is the penalty per unit of hinge loss (the SVM's C). Training stops when the relative
    duality gap is within ``tolerance``, or after ``max_rounds``. In each round, a task loads its
    examples one block at a time and makes ``sweeps`` passes over each block.
    """

    cost: float = 0.01
    tolerance: float = 0.05
    max_rounds: int = 40
    sweeps: int = 20
    features_per_block: int = 4_000_000


@dataclass(frozen=True)
class HingeFit:
    """Fitted feature weights, with the decision values and labels of the training examples."""

    weights: np.ndarray
    decisions: np.ndarray
    labels: np.ndarray


def pack_features(features: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each example's features into one binary value.

    Spark transfers binary values much faster than arrays.
    """
    buffers = (offsets * FEATURE_TYPE.itemsize).astype(np.int32), features.astype(
        FEATURE_TYPE
    )
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack_features(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened features of all examples and the offsets that delimit each example."""
    data, offsets = to_bytes_and_offsets(packed)
    return data.view(FEATURE_TYPE), offsets // FEATURE_TYPE.itemsize


def fit_hinge_loss(
    examples: DataFrame, scales: np.ndarray, config: DescentConfig
) -> HingeFit:
    """Fit a linear SVM on binary features scaled by ``scales``.

    The returned weights apply to the unscaled features. ``examples`` must be a materialized,
    size-bounded sample with a unique ``row_no``, a boolean ``label`` and packed ``features``. Each
    example's features are distinct indices into ``scales``, at least one with a nonzero scale.
    """
    broadcast = examples.sparkSession.sparkContext.broadcast
    squared_scales = broadcast(np.square(scales, dtype=np.float32))
    weights = np.zeros(len(scales))
    duals = np.zeros(examples.count())
    for round_no in count():
        broadcast_weights = broadcast(weights.astype(np.float32))
        row_nos, labels, feature_counts, decisions = _evaluate_examples(
            examples, broadcast_weights
        )
        margins = np.where(labels, decisions, -decisions)
        l2_penalty = np.square(weights[scales != 0] / scales[scales != 0]).sum() / 2
        primal = l2_penalty + config.cost * np.maximum(1 - margins, 0).sum()
        duality_gap = primal - (duals.sum() - l2_penalty)
        logger.info(
            "round %d: objective %.5g, at most %.3g too high",
            round_no,
            primal,
            duality_gap,
        )
        if duality_gap <= config.tolerance * primal or round_no == config.max_rounds:
            return HingeFit(weights, decisions, labels)

        active = (duals > 0) | (margins < 1 + MARGIN_SLACK)
        num_tasks = min(
            num_partitions_for(
                int(feature_counts[active].sum()), config.features_per_block
            ),
            MAX_TASKS,
        )
        current_round = DescentRound(
            broadcast_weights,
            squared_scales,
            row_nos[active],
            duals[active],
            num_tasks,
            config,
        )
        deltas = current_round.run(examples)
        weights += deltas[: len(weights)]
        duals[active] += deltas[len(weights) :]
        broadcast_weights.unpersist()


@dataclass(frozen=True)
class DescentRound:
    """One round of coordinate descent over the active set, starting from ``weights``.

    ``row_nos`` lists the active examples in ascending order; ``duals`` holds their dual variables.
    """

    weights: Broadcast
    squared_scales: Broadcast
    row_nos: np.ndarray
    duals: np.ndarray
    tasks: int
    descent: DescentConfig

    def run(self, examples: DataFrame) -> np.ndarray:
        """Return the weight deltas followed by the dual variable deltas, summed across tasks."""
        updates = (
            examples.withColumn("lot", xxhash64("label", "features"))
            .coalesce(self.tasks)
            .mapInArrow(frugal(self._improve), "place int, change double")
            .toArrow()
        )
        size = len(self.weights.value) + len(self.duals)
        return np.bincount(
            updates["place"].to_numpy(), updates["change"].to_numpy(), size
        )

    def _improve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = self.weights.value.astype(float)
        duals = self.duals.copy()
        for block in self._blocks(batches):
            self._descend(block.sort_by("lot"), weights, duals)
        deltas = np.append(
            (weights - self.weights.value) / self.tasks, duals - self.duals
        )
        indices = np.flatnonzero(deltas).astype(np.int32)
        yield pa.record_batch({"place": indices, "change": deltas[indices]})

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered, block_bytes = (
            [],
            self.descent.features_per_block * FEATURE_TYPE.itemsize,
        )
        for batch in batches:
            active_rows = batch.filter(
                np.isin(batch["row_no"].to_numpy(), self.row_nos)
            )
            buffered += [active_rows] if active_rows.num_rows else []
            if sum(part.nbytes for part in buffered) >= block_bytes:
                yield pa.Table.from_batches(buffered)
                buffered = []
        if buffered:
            yield pa.Table.from_batches(buffered)

    def _descend(self, block: pa.Table, weights: np.ndarray, duals: np.ndarray) -> None:
        features, offsets = unpack_features(block["features"].combine_chunks())
        dual_indices = self.row_nos.searchsorted(block["row_no"].to_numpy())
        signs = np.where(block["label"].to_numpy(), 1.0, -1.0)
        cost = self.descent.cost
        step_scales = self.tasks * self.squared_scales.value.astype(float)
        curvatures = np.add.reduceat(step_scales.take(features), offsets[:-1])
        rng = np.random.default_rng(len(self.row_nos))
        for _ in range(self.descent.sweeps):
            # Skip examples whose dual variable is at a bound and would be pushed past it.
            margins = signs * np.add.reduceat(weights.take(features), offsets[:-1])
            can_update = np.where(
                margins < 1, duals[dual_indices] < cost, duals[dual_indices] > 0
            )
            for row in rng.permutation(np.flatnonzero(can_update)).tolist():
                row_features = features[offsets[row] : offsets[row + 1]]
                dual_idx = dual_indices[row]
                unclipped_dual = (
                    duals[dual_idx]
                    + (1 - signs[row] * weights.take(row_features).sum())
                    / curvatures[row]
                )
                delta = min(max(unclipped_dual, 0), cost) - duals[dual_idx]
                if delta:
                    duals[dual_idx] += delta
                    weights[row_features] += (
                        delta * signs[row] * step_scales.take(row_features)
                    )


def _evaluate_examples(examples: DataFrame, weights: Broadcast) -> list[np.ndarray]:
    """Return row numbers, labels, feature counts and decision values, sorted by ``row_no``."""

    @arrow_udf("double")
    def decision_function(packed: pa.Array) -> pa.Array:
        features, offsets = unpack_features(packed)
        return pa.array(
            np.add.reduceat(weights.value.take(features), offsets[:-1], dtype=float)
        )

    feature_count = (octet_length("features") / FEATURE_TYPE.itemsize).cast("int")
    scored = examples.select(
        "row_no", "label", feature_count, decision_function("features")
    ).toArrow()
    return [column.to_numpy() for column in scored.sort_by("row_no").columns]
