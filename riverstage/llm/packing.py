"""Pack tokenised documents into as few training sequences as possible.

``tokenize_and_chunk`` splits documents into token chunks, ``pack_pieces`` assigns each chunk a
sequence and offset, and ``assemble_sequences`` concatenates the token ids. Ids are stored as
little-endian unsigned 32-bit integers in a binary column, which a trainer can read with
``numpy.frombuffer(ids, "<u4")``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from riverstage.llm.arrays import (
    lengths_to_offsets,
    positions_in_runs,
    iter_text_slices,
)
from riverstage.llm.bin_packing import pack_bins
from riverstage.llm.frames import (
    num_partitions_for,
    unnest_row,
    text_or_empty,
    nest_row,
)
from riverstage.llm.tokenizing import load_encoder
from riverstage.llm.workers import frugal

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_POOL = 8192
CHUNKS_PER_BATCH = 16_384
CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Tokenising takes about forty bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and split it only if it exceeds ``capacity``.

    The result follows ``CHUNK_SCHEMA``. ``piece`` is the zero-based chunk index and ``start`` is the
    chunk's token offset in the document. Only a document's first chunk can be shorter than
    ``capacity``. A null or empty text produces one chunk containing only the EOS token.

    Duplicate rows and null ids are chunked like any other row, and other columns are ignored. Very
    long texts are tokenised in parts, which yields the same ids. Empty input produces no chunks.
    ``tokenizer_path`` only needs to exist on the driver.
    """
    # Deserialize the encoder inside the task so its large tables are freed when the task ends.
    pickled_encoder = cloudpickle.dumps(load_encoder(tokenizer_path))

    @frugal
    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = cloudpickle.loads(pickled_encoder)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], SLICE_BYTES):
                tokens = encoder.encode(batch["text"][text_slice])
                yield _build_piece_batch(
                    batch["doc_id"][text_slice], tokens, capacity, eos_token_id
                )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(chunk_partition, CHUNK_SCHEMA)


def estimate_pool_count(documents: DataFrame) -> int:
    """Estimate the number of packing partitions. Each document has at most one partial chunk."""
    return num_partitions_for(documents.count(), DOCUMENTS_PER_POOL)


def pack_pieces(
    chunks: DataFrame,
    pools: int,
    capacity: int = SEQUENCE_TOKENS,
    at_once: int = CHUNKS_PER_BATCH,
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    One round-robin shuffle spreads the chunks, including duplicates, evenly over ``pools``
    partitions. Each partition thus has the corpus's length distribution, and rounding up costs less
    than one sequence in thousands. Partitions are bin-packed by best fit followed by swaps, in
    batches of at most ``at_once`` chunks. Ties are broken by row hash.
    """

    @frugal
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for table in _rebatch(batches, at_once):
            lengths = table["length"].fill_null(0).to_numpy()
            if lengths.min() < 1 or lengths.max() > capacity:
                raise ValueError(f"every piece needs a length from 1 to {capacity}")
            bins = num_sequences + pack_bins(lengths, capacity)
            num_sequences = bins.max() + 1
            binned = table.append_column("bin", pa.array(bins))
            yield from binned.append_column(
                "offset", _compute_bin_offsets(bins, lengths)
            ).to_batches()

    rows = nest_row(chunks, length=col("length").cast("long"))
    schema = StructType([*rows.schema]).add("bin", "long").add("offset", "long")
    partitioned = rows.repartition(pools).sortWithinPartitions(xxhash64("row"))
    sequence_id = col("bin") * pools + spark_partition_id()
    return unnest_row(
        partitioned.mapInArrow(pack_partition, schema),
        sequence_id=sequence_id,
        offset=col("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``length``, token ``ids`` and chunk metadata (``pieces``)."""
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    chunk_struct = struct("offset", "doc_id", "piece", "start", "length", "ids")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(chunk_struct)).alias("pieces"),
        )
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Yield a partition's rows as tables of ``batch_size`` rows. The last one may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        while (table := pa.Table.from_batches(buffered)).num_rows > batch_size:
            yield table.slice(0, batch_size)
            buffered = table.slice(batch_size).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _compute_bin_offsets(bins: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return each chunk's offset in its bin: the total length of the chunks before it."""
    order = np.argsort(bins, kind="stable")
    prefix_sums = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(lengths)
    offsets[order] = prefix_sums - prefix_sums[bins[order].searchsorted(bins[order])]
    return pa.array(offsets)


def _build_piece_batch(
    doc_ids: pa.Array, tokens: pa.Array, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    end_offsets = tokens.offsets.to_numpy()[1:]
    ids = np.insert(tokens.values.to_numpy(), end_offsets, eos_token_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(end_offsets, prepend=0) + 1
    chunk_counts = -(-doc_lengths // capacity)
    chunk_indices = positions_in_runs(chunk_counts)
    first_chunk_lengths = np.repeat((doc_lengths - 1) % capacity + 1, chunk_counts)
    chunk_lengths = np.where(chunk_indices == 0, first_chunk_lengths, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(chunk_lengths * ids.itemsize)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(np.repeat(np.arange(len(doc_ids)), chunk_counts)),
            "piece": chunk_indices.astype(np.int32),
            "start": first_chunk_lengths + chunk_indices * capacity - chunk_lengths,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(chunk_indices), buffers
            ).cast(pa.binary()),
        }
    )
