"""Generate and verify near-duplicate candidates across connected components of texts.

Candidates come from an exact prefix filter and are verified within tiles of full texts.

Shingles are ordered by ascending frequency. If a shingle is the rarest that two texts share, all
their matched words lie in shingles at least as frequent, which bounds the length of a possible
match. A text whose frequent shingles cover too little of it therefore emits only its rare ones as
signatures. Boilerplate that many pages share without being near-duplicates yields no candidates.

Frequencies are counted exactly, in one request/response round. Each bundle of texts pre-aggregates
its shingle counts and sends one message per shard, so a frequent shingle is shuffled once per
bundle rather than once per text. A shard replies only for the few shingles that occur in multiple
components.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, octet_length, pmod, struct, xxhash64

from riverstage.llm.arrays import lengths_to_offsets, run_starts
from riverstage.llm.frames import salted_join_by_count, join_narrow, num_partitions_for
from riverstage.llm.order_minhash import OrderedParityBitmaps, OrderMinHash, Text
from riverstage.scratch import materialize_as_parquet

# A shingle's owner is the only component that contains it, or MULTIPLE_OWNERS if there are several.
SHINGLE_COUNT_DTYPE = np.dtype([("shingle", "<i8"), ("uses", "<i8"), ("owner", "<i8")])
MULTIPLE_OWNERS = -1
MESSAGE_SCHEMA = "sender long, receiver long, parcel binary"
SIGNATURE_COLUMNS = ("component", "size", "shingle", "words", "longest_partner")
# Texts in a component share most of their shingles, so they are co-located up to this size.
BUNDLE_BYTES = 1 << 20


def find_candidate_buckets(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return ``bucket`` and ``component`` pairs that group candidate components.

    ``texts`` must be materialized and have ``node``, ``component`` and ``text``. Any two components
    that contain near-duplicates of each other share at least one bucket.
    """
    total_size = F.sum(octet_length("text") + 1).alias("size")
    component_sizes = materialize_as_parquet(texts.groupBy("component").agg(total_size))
    num_bundles = max(
        num_partitions_for(
            component_sizes.agg(F.sum("size")).first()[0] or 0, BUNDLE_BYTES
        ),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    signatures = materialize_as_parquet(
        _generate_signatures(
            join_narrow(texts, component_sizes, ["component"]), minhash, num_bundles
        )
        .groupBy("shingle", "component", "size")
        .agg(
            F.min("words").alias("words"),
            F.max("longest_partner").alias("longest_partner"),
        )
    )
    shared = _aggregate_shared_signatures(signatures, shortest=F.min("words"))
    candidates = materialize_as_parquet(
        shared.where(col("longest_partner") >= col("shortest"))
    )
    # Key each bucket by its largest component, so it is compared with all smaller candidates at once.
    bucketed = _aggregate_shared_signatures(
        candidates, bucket=F.max(struct("size", "component"))["component"]
    )
    return materialize_as_parquet(bucketed.select("bucket", "component").distinct())


def find_duplicate_edges(tile: pa.Table, minhash: OrderMinHash) -> pa.Table:
    """Return just enough near-duplicate edges (``origin``, ``target``) to merge a tile's components.

    The tile has ``node``, ``component`` and ``text``. Rows are paired with rows whose ``side`` has
    the opposite sign, or with each other when ``side`` is 0. Two lower bounds prune most pairs. The
    rest are aligned, most likely match first, skipping pairs whose components are already merged.
    """
    nodes, components, sides = (
        tile[name].to_numpy() for name in ("node", "component", "side")
    )
    texts = tile["text"].combine_chunks()
    sizes, _, full_bitmaps, front_bitmaps = minhash.sketch(texts).flatten()
    bitmaps = OrderedParityBitmaps(
        full_bitmaps.to_pylist(), front_bitmaps.to_pylist(), sizes.to_numpy()
    )
    tokenized = list(minhash.split(texts))
    max_difference = minhash.max_difference()
    endpoints = []
    coverage = _CoverageCounter(tokenized, minhash.shingle_words)
    for left in np.flatnonzero(sides <= 0):
        is_candidate = sides > 0 if sides[left] else nodes > nodes[left]
        is_candidate &= components != components[left]
        is_candidate &= bitmaps.least_difference(left) <= max_difference
        if not is_candidate.any():
            continue
        lower_bounds = coverage.least_difference(left)
        candidates = np.flatnonzero(is_candidate & (lower_bounds <= max_difference))
        for right in candidates[np.argsort(lower_bounds[candidates])]:
            left_component = components[left]
            right_component = components[right]
            if left_component != right_component and minhash.are_similar(
                tokenized[left], tokenized[right]
            ):
                endpoints += [left, right]
                components = np.where(
                    components == right_component, left_component, components
                )
    return pa.table({"origin": nodes[endpoints[::2]], "target": nodes[endpoints[1::2]]})


class _CoverageCounter:
    """Counts the words covered by one text's shingles, vectorized over all texts in a tile."""

    def __init__(self, texts: Sequence[Text], width: int) -> None:
        self._width = width
        self._sizes = np.array([len(text.words) for text in texts])
        self._offsets = lengths_to_offsets(self._sizes - width + 1)
        self._codes, _ = pd.factorize(np.concatenate([text.shingles for text in texts]))

    def least_difference(self, index: int) -> np.ndarray:
        """Return a lower bound on the unmatched word fraction between text ``index`` and each text."""
        in_reference = np.zeros(len(self._codes), bool)
        in_reference[self._codes[self._offsets[index] : self._offsets[index + 1]]] = (
            True
        )
        pad_positions = self._offsets[1:].repeat(self._width - 1)
        is_shared_start = np.insert(
            in_reference.take(self._codes), pad_positions, False
        )
        covered = is_shared_start.copy()
        for offset in range(1, self._width):
            covered[offset:] |= is_shared_start[:-offset]
        matches = np.add.reduceat(
            covered, lengths_to_offsets(self._sizes)[:-1], dtype=np.int32
        )
        return 1 - 2 * matches / (self._sizes + self._sizes[index])


def _aggregate_shared_signatures(
    signatures: DataFrame, **aggregates: Column
) -> DataFrame:
    """Filter materialized signatures to those sharing a shingle, and add per-shingle aggregates."""
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    shingle_stats = signatures.groupBy("shingle").agg(
        count("*").alias("offers"), *agg_columns
    )
    shared_shingles = materialize_as_parquet(shingle_stats.where(col("offers") > 1))
    return salted_join_by_count(
        signatures, shared_shingles, "shingle", "offers", "component"
    ).drop("offers")


def _generate_signatures(
    texts: DataFrame, minhash: OrderMinHash, num_bundles: int
) -> DataFrame:
    """Return each shingle that could be the rarest shared with a near-duplicate in another component."""

    def count_shingles(bundle: pa.Table) -> pa.Table:
        shingles = [
            text.shingles for text in minhash.split(bundle["text"].combine_chunks())
        ]
        occurrences = np.ones(sum(map(len, shingles)), SHINGLE_COUNT_DTYPE)
        occurrences["shingle"] = np.concatenate(shingles).view(np.int64)
        occurrences["owner"] = (
            bundle["component"].to_numpy().repeat(list(map(len, shingles)))
        )
        counts, _ = _merge_shingle_counts(occurrences)
        return _serialize_counts(
            bundle["bundle"][0].as_py(), counts["shingle"] % num_bundles, counts
        )

    def find_shared_shingles(shard: pa.Table) -> pa.Table:
        partial_counts, senders = _deserialize_counts(shard)
        totals, inverse = _merge_shingle_counts(partial_counts)
        is_shared = totals["owner"][inverse] == MULTIPLE_OWNERS
        return _serialize_counts(
            shard["receiver"][0].as_py(), senders[is_shared], totals[inverse[is_shared]]
        )

    def emit_signatures(bundle: pa.Table, replies: pa.Table) -> pa.Table:
        shared_counts, _ = _merge_shingle_counts(_deserialize_counts(replies)[0])
        shared_shingles = shared_counts["shingle"].copy()
        frequencies = shared_counts["uses"].copy()
        tokenized = minhash.split(bundle["text"].combine_chunks())
        signatures = [
            _compute_text_signatures(text, shared_shingles, frequencies, minhash)
            for text in tokenized
        ]
        counts = [text_signatures.shape[1] for text_signatures in signatures]
        keys = [
            bundle[name].to_numpy().repeat(counts) for name in ("component", "size")
        ]
        return _merge_signatures_by_class(
            pa.table([*keys, *np.concatenate(signatures, axis=1)], SIGNATURE_COLUMNS)
        )

    salt = pmod(xxhash64("node"), ceil(col("size") / BUNDLE_BYTES))
    bundle_id = pmod(xxhash64("component", salt), num_bundles)
    bundled = texts.withColumn("bundle", bundle_id).groupBy("bundle")
    requests = bundled.applyInArrow(count_shingles, MESSAGE_SCHEMA).groupBy("receiver")
    responses = requests.applyInArrow(find_shared_shingles, MESSAGE_SCHEMA).groupBy(
        "receiver"
    )
    schema = ", ".join(f"{name} long" for name in SIGNATURE_COLUMNS)
    return bundled.cogroup(responses).applyInArrow(emit_signatures, schema)


def _merge_signatures_by_class(signatures: pa.Table) -> pa.Table:
    """Return one signature per component and shingle, with the loosest length bounds of its texts."""
    grouped = signatures.group_by(["component", "size", "shingle"], use_threads=False)
    merged = grouped.aggregate([("words", "min"), ("longest_partner", "max")])
    return merged.rename_columns(
        {"words_min": "words", "longest_partner_max": "longest_partner"}
    )


def _merge_shingle_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one total per shingle, sorted by shingle, and each input record's index into the totals."""
    _, first_indices, inverse = np.unique(
        counts["shingle"], return_index=True, return_inverse=True
    )
    totals = counts[first_indices]
    totals["uses"] = np.bincount(inverse, counts["uses"])
    totals["owner"][
        inverse[counts["owner"] != totals["owner"][inverse]]
    ] = MULTIPLE_OWNERS
    return totals, inverse


def _serialize_counts(
    sender: int, receivers: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Serialize shingle counts into one ``MESSAGE_SCHEMA`` row per distinct receiver."""
    order = np.argsort(receivers, kind="stable")
    starts = run_starts(receivers[order])
    payloads = [chunk.tobytes() for chunk in np.split(counts[order], starts)[1:]]
    return pa.table(
        {
            "sender": np.full(len(starts), sender),
            "receiver": receivers[order[starts]],
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_counts(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle counts from all messages, and the sender of each count."""
    payloads = messages["parcel"].to_pylist()
    lengths = np.array(
        [len(payload) // SHINGLE_COUNT_DTYPE.itemsize for payload in payloads], np.int64
    )
    return np.frombuffer(b"".join(payloads), SHINGLE_COUNT_DTYPE), messages[
        "sender"
    ].to_numpy().repeat(lengths)


def _compute_text_signatures(
    text: Text,
    shared_shingles: np.ndarray,
    frequencies: np.ndarray,
    minhash: OrderMinHash,
) -> np.ndarray:
    """Return a text's signatures as three rows: shingle, word count and maximum length of a match.

    ``shared_shingles`` must be sorted.
    """
    shingles = text.shingles.view(np.int64)
    num_words = len(text.words)
    shared_indices = shared_shingles.searchsorted(shingles)
    positions = np.flatnonzero(
        shared_shingles.searchsorted(shingles, "right") > shared_indices
    )
    rarest_first = np.lexsort(
        [shingles[positions], frequencies[shared_indices[positions]]]
    )
    positions, ranks, max_ranks = (
        positions[rarest_first],
        np.arange(len(positions)),
        np.full(num_words, -1),
    )
    for offset in range(minhash.shingle_words):
        max_ranks[positions + offset] = np.maximum(max_ranks[positions + offset], ranks)
    max_matches = num_words - np.sort(max_ranks).searchsorted(ranks)
    max_lengths = minhash.longest_partner(num_words, max_matches)
    return np.stack(np.broadcast_arrays(shingles[positions], num_words, max_lengths))[
        :, max_lengths >= max_matches
    ]
