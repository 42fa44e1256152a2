"""N-gram counts for a Kneser-Ney model, aggregated by Spark into sorted hash arrays.

There is one shuffle per order. Each task pre-aggregates its n-grams and hash-partitions the partial
sums into shards, so a frequent word or phrase does not become a hot key. The sums are shuffled as
small Parquet-encoded blocks of word ids, at about five bytes per n-gram.

The numbers of tasks and shards both grow with the corpus, so one block per task and shard would be
quadratic. With more than ``MAX_PARCELS`` shards, adjacent shards share a block, and an extra
shuffle stage aggregates those blocks and splits them further.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riverstage.llm.arrays import (
    hash_rows,
    downcast_unsigned,
    lengths_to_offsets,
    run_starts,
    iter_text_slices,
)
from riverstage.llm.frames import num_partitions_for
from riverstage.llm.hash_arrays import HashArrays, MappedArrays, ShardFiles
from riverstage.llm.words import hash_words
from riverstage.session import session_settings

# An n-gram's count, then its statistics as a context: the sum of its continuations' counts and how
# many of those counts are one, two, and three or more. The highest order stores only ``count``.
TALLIES = ("count", "total", "ones", "twos", "more")
PARCEL_SCHEMA = "shard long, parcel binary"
SLICE_BYTES = 6 << 20
MAX_PARCELS = 512
# By default, a finished job's shuffle files are not removed until a later garbage collection.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

END_HASH = 0
# Id 0 is reserved for unknown words.
START_ID, FIRST_WORD_ID = 1, 2


@dataclass(frozen=True)
class Counts:
    """Columnar n-gram counts: one ``words`` column per position, one ``tallies`` column per statistic."""

    words: list[np.ndarray]
    tallies: list[np.ndarray]

    def summed(
        self, keys: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, "Counts"]:
        """Sum the counts by key. ``order`` must be a permutation that makes equal keys adjacent."""
        starts = run_starts(keys[order])
        first_rows = order[starts]
        run_ends = np.append(starts, len(order))[1:] - 1
        cumulative_sums = (
            np.cumsum(column[order], dtype=np.int64)[run_ends]
            for column in self.tallies
        )
        sums = [
            downcast_unsigned(np.diff(cumulative, prepend=0))
            for cumulative in cumulative_sums
        ]
        return keys[first_rows], Counts(
            [column[first_rows] for column in self.words], sums
        )

    def to_table(self) -> pa.Table:
        word_columns = {
            f"word{position}": column for position, column in enumerate(self.words)
        }
        return pa.table(word_columns | dict(zip(TALLIES, self.tallies, strict=False)))


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with an end token after each text, and the token count per text."""
    word_hashes, word_counts = hash_words(texts)
    return np.insert(word_hashes, np.cumsum(word_counts), END_HASH), word_counts + 1


def prepend_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``count`` start tokens to each text; also return the original tokens' new positions."""
    padded = np.insert(
        ids, np.repeat(lengths_to_offsets(lengths)[:-1], count), START_ID
    )
    return padded, np.arange(len(ids)) + np.repeat(
        count * np.arange(1, len(lengths) + 1), lengths
    )


def count_vocabulary(texts: DataFrame, table: ShardFiles) -> tuple[int, int]:
    """Write each token's id and count to ``table``; return the total and distinct token counts.

    Frequent tokens get low ids, which keeps the n-gram shuffle blocks small.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, _ in _iter_token_hashes(batches):
            codes, unique_hashes = pd.factorize(hashes)
            yield _build_shuffle_blocks(
                Counts([unique_hashes], [np.bincount(codes)]), table
            )

    def write_shard(shard: int, keys: np.ndarray, counts: Counts) -> pa.Table:
        frequency = counts.tallies[0].astype(np.int64)
        rank = np.argsort(np.argsort(-frequency, kind="stable"))
        table.write_shard(
            shard, keys, [FIRST_WORD_ID + rank * table.shards + shard, frequency]
        )
        return pa.table({"tokens": [frequency.sum()], "types": [len(keys)]})

    blocks = texts.mapInArrow(count_partition, PARCEL_SCHEMA)
    shard_stats = _reduce_by_shard(
        blocks, table, 1, write_shard, "tokens long, types long"
    )
    with session_settings(texts.sparkSession, RELEASE_SHUFFLES):
        return tuple(shard_stats.agg(F.sum("tokens"), F.sum("types")).first())


def count_ngrams(
    texts: DataFrame, vocabulary: HashArrays, tables: list[ShardFiles]
) -> None:
    """Write the ``TALLIES`` of all n-grams to ``tables``, which has one table per order.

    The highest order uses raw occurrence counts. Lower orders use continuation counts (the number
    of distinct preceding words), derived from the order above without another pass over the texts.
    """
    max_order = len(tables)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_index = MappedArrays(vocabulary)
        for hashes, lengths in _iter_token_hashes(batches):
            codes, unique_hashes = pd.factorize(hashes)
            ids, _ = vocabulary_index.lookup(hash_rows([unique_hashes]))
            padded, end_positions = prepend_start_tokens(
                ids[codes], lengths, max_order - 1
            )
            words = [padded[end_positions - lag] for lag in reversed(range(max_order))]
            yield _build_shuffle_blocks(
                Counts(words, [np.ones(len(end_positions), np.uint8)]), tables[-1]
            )

    def write_shard(shard: int, keys: np.ndarray, counts: Counts) -> pa.Table:
        order = len(counts.words)
        tables[order - 1].write_shard(shard, keys, counts.tallies)
        if order == 1:
            return pa.Table.from_batches([_blocks_to_record_batch([], [])])
        return pa.Table.from_batches(
            _build_shuffle_blocks(partial_counts, tables[order - 2])
            for partial_counts in _derive_lower_order_counts(counts)
        )

    blocks = texts.mapInArrow(count_partition, PARCEL_SCHEMA)
    for order in range(max_order, 0, -1):
        blocks = _reduce_by_shard(
            blocks, tables[order - 1], order, write_shard, PARCEL_SCHEMA
        )
    with session_settings(texts.sparkSession, RELEASE_SHUFFLES):
        blocks.write.format("noop").mode("append").save()


def _iter_token_hashes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
            yield hash_tokens(batch["text"][text_slice])


def _derive_lower_order_counts(counts: Counts) -> Iterator[Counts]:
    """Yield partial counts for the next lower order: first for suffixes, then for contexts."""
    count = counts.tallies[0]
    zeros = np.zeros(len(count), np.uint8)
    yield Counts(counts.words[1:], [count > 0])
    yield Counts(counts.words[:-1], [zeros, count, count == 1, count == 2, count > 2])


def _plan_shuffle_stages(table: ShardFiles) -> list[int]:
    """Return the number of shards per block at each shuffle stage. The last entry is always 1."""
    shards_per_block = [num_partitions_for(table.shards, MAX_PARCELS)]
    while shards_per_block[-1] > 1:
        shards_per_block.append(num_partitions_for(shards_per_block[-1], MAX_PARCELS))
    return shards_per_block


def _build_shuffle_blocks(
    counts: Counts, table: ShardFiles, stage: int = 0
) -> pa.RecordBatch:
    """Aggregate counts by n-gram and serialize them into blocks for the given shuffle ``stage``.

    When several shards share a block, the source partition id selects the one that receives it.
    This balances the load and is deterministic, so a retried task routes its counts the same way.
    """
    keys = hash_rows(counts.words)
    shards_per_block = _plan_shuffle_stages(table)[stage]
    keys, counts = counts.summed(
        keys, _block_sort_order(counts.words, keys, table, shards_per_block)
    )
    rows = counts.to_table()
    block_ids = table.shard_of(keys) // shards_per_block
    starts = run_starts(block_ids)
    sizes = np.diff(starts, append=len(keys))
    blocks = [
        _serialize_block(rows.slice(*span)) for span in zip(starts, sizes, strict=True)
    ]
    first_shards = block_ids[starts] * shards_per_block
    partition_id = TaskContext.get().partitionId()
    target_shards = first_shards + partition_id % np.minimum(
        shards_per_block, table.shards - first_shards
    )
    return _blocks_to_record_batch(target_shards.tolist(), blocks)


def _block_sort_order(
    words: list[np.ndarray], keys: np.ndarray, table: ShardFiles, shards_per_block: int
) -> np.ndarray:
    """Return indices that sort by block, then the first two word ids (capped at 18 bits), then key.

    Bit-packing the fields into one integer needs only one sort, and the resulting runs compress well.
    """
    fields = [
        (np.minimum(column.astype(np.uint64), (1 << 18) - 1), 18)
        for column in words[1::-1]
    ]
    sort_keys = keys << np.uint64(32)
    for field, bits in [
        *fields,
        (table.shard_of(keys) // shards_per_block, table.shards.bit_length()),
    ]:
        sort_keys = (sort_keys >> np.uint64(bits)) | (field << np.uint64(64 - bits))
    return np.argsort(sort_keys)


def _serialize_block(rows: pa.Table) -> bytes:
    """Serialize rows to Parquet bytes. ``word0`` is delta-encoded as it varies little between rows."""
    sink = pa.BufferOutputStream()
    encodings = dict.fromkeys(rows.column_names, "BYTE_STREAM_SPLIT")
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=encodings | {"word0": "DELTA_BINARY_PACKED"},
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _blocks_to_record_batch(shards: list[int], blocks: list[bytes]) -> pa.RecordBatch:
    columns = {
        "shard": pa.array(shards, pa.int64()),
        "parcel": pa.array(blocks, pa.binary()),
    }
    return pa.record_batch(columns)


def _deserialize_blocks(blocks: pa.ChunkedArray, order: int, width: int) -> Counts:
    """Deserialize and concatenate blocks, zero-filling any trailing count columns a block omits."""
    block_tables = [
        pq.ParquetFile(block.as_buffer()).read(use_threads=False) for block in blocks
    ]

    def concat_column(name: str) -> np.ndarray:
        chunks = [
            (
                table[name].to_numpy()
                if name in table.column_names
                else np.zeros(len(table), np.uint8)
            )
            for table in block_tables
        ]
        return np.concatenate([np.empty(0, np.uint8), *chunks])

    words = [concat_column(f"word{position}") for position in range(order)]
    return Counts(words, [concat_column(name) for name in TALLIES[:width]])


def _reduce_by_shard(
    blocks: DataFrame,
    table: ShardFiles,
    order: int,
    finalize: Callable[[int, np.ndarray, Counts], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``finalize`` with the sorted keys and summed counts of each shard, including empty ones."""

    def aggregate_shard(group: pa.Table) -> pa.Table:
        counts = _deserialize_blocks(group["parcel"].drop_null(), order, table.width)
        keys = hash_rows(counts.words)
        keys, counts = counts.summed(keys, np.argsort(keys))
        return finalize(group["shard"][0].as_py(), keys, counts)

    for stage in range(1, len(_plan_shuffle_stages(table))):
        blocks = _reshuffle_blocks(blocks, table, order, stage)
    all_shards = blocks.sparkSession.range(table.shards, numPartitions=1).toDF("shard")
    blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    return _group_by_shard(blocks, table).applyInArrow(aggregate_shard, schema)


def _reshuffle_blocks(
    blocks: DataFrame, table: ShardFiles, order: int, stage: int
) -> DataFrame:
    def rebuild_blocks(group: pa.Table) -> pa.Table:
        counts = _deserialize_blocks(group["parcel"], order, table.width)
        return pa.Table.from_batches([_build_shuffle_blocks(counts, table, stage)])

    return _group_by_shard(blocks, table).applyInArrow(rebuild_blocks, PARCEL_SCHEMA)


def _group_by_shard(blocks: DataFrame, table: ShardFiles) -> GroupedData:
    """Group blocks by shard, with one partition per shard."""
    keyed_blocks = blocks.withColumn("task", col("shard").cast("int"))
    return keyed_blocks.repartitionById(table.shards, "task").groupBy("task")
