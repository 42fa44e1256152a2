"""Read-only lookup tables from 64-bit hashes to rows of counts, as memory-mapped sorted arrays.

A table is built in hash-partitioned shards, each small enough for one task. A shard's sorted hashes
are split in two: the prefix bits index a directory of offsets (``starts``), and only the suffixes
(``tails``) are stored. Most n-grams share a few distinct rows of ``values``, so the rows are
dictionary-encoded as ``codes`` (Pauls and Klein, 2011). An entry then takes six to seven bytes.

The shards are then merged into a few large volumes, each with one directory, so neither the lookup
cost nor the number of open memory maps depends on the shard count.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from riverstage.llm.arrays import (
    hash_rows,
    downcast_unsigned,
    lengths_to_offsets,
    run_starts,
)
from riverstage.llm.frames import num_partitions_for
from riverstage.llm.task_files import resolve_local_path, open_input_file, written_whole
from riverstage.sources.files import HadoopFiles

ARRAY_NAMES = ("starts", "tails", "codes", "values")
KEYS_PER_DIRECTORY_SLOT = 8
VOLUME_BYTES = 4 << 30
# Ensures that even a small table is merged in parallel.
MIN_VOLUMES = 6
# Small enough that a batch's slots stay in the CPU cache between binary search steps.
KEYS_PER_SEARCH = 8192


@dataclass(frozen=True)
class ShardFiles:
    """The unmerged shard files of a table: their location, shard count and row ``width``.

    Four-byte suffixes give a false match for one key in 500 million, regardless of table size. With
    ``tail_bytes=8`` the full hash is stored.
    """

    folder: str
    shards: int
    width: int
    tail_bytes: int = 4

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return keys % np.uint64(self.shards)

    def write_shard(
        self, shard: int, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write sorted keys and their value columns to a shard file."""
        codes, unique_hashes = pd.factorize(hash_rows(values))
        row_by_code = np.empty(len(unique_hashes), np.int64)
        row_by_code[codes] = np.arange(len(codes))
        prefix_bits = max(1, (len(keys) // KEYS_PER_DIRECTORY_SLOT).bit_length())
        slots, suffixes = _split_keys(keys, np.uint64(prefix_bits), self.tail_bytes)
        arrays = {
            "starts": downcast_unsigned(
                lengths_to_offsets(np.bincount(slots, minlength=1 << prefix_bits))
            ),
            "tails": suffixes,
            "codes": downcast_unsigned(codes),
            "values": np.column_stack(
                [downcast_unsigned(column[row_by_code]) for column in values]
            ).ravel(),
        }
        table = pa.table(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            },
            metadata={name: str(len(array)) for name, array in arrays.items()},
        )
        with written_whole(self._file(shard)) as sink, pa.ipc.new_file(
            sink, table.schema
        ) as writer:
            writer.write_table(table)

    def read_shard(self, shard: int) -> dict[str, np.ndarray]:
        """Read a shard's arrays, keyed by ``ARRAY_NAMES``. ``values`` is flattened row by row."""
        with open_input_file(self._file(shard)) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        return {name: batch[name].values.to_numpy() for name in ARRAY_NAMES}

    def schema_of(self, shard: int) -> pa.Schema:
        """Return a shard's Arrow schema, whose metadata holds the array lengths."""
        with open_input_file(self._file(shard)) as file:
            return pa.ipc.open_file(file).schema

    def _file(self, shard: int) -> str:
        return f"{self.folder}/{shard}.arrow"


@dataclass(frozen=True)
class HashArrays:
    """A handle to a merged table, whose ``shards`` are assigned to ``volumes`` round-robin."""

    folder: str
    shards: int
    volumes: int
    width: int

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's shard index within its volume, and the index of that volume."""
        return np.divmod(
            (keys % np.uint64(self.shards)).astype(np.uint32), self.volumes
        )

    def write_volume(self, volume: int, shard_files: ShardFiles) -> None:
        """Stream the volume's shards, one at a time, into one NumPy file per array."""
        shards = range(volume, self.shards, self.volumes)
        schemas = [shard_files.schema_of(shard) for shard in shards]
        offsets, dtypes = {}, {}
        for name in ARRAY_NAMES:
            offsets[name] = lengths_to_offsets(
                [int(schema.metadata[name.encode()]) for schema in schemas]
            )
            max_byte_width = max(
                schema.field(name).type.value_type.byte_width for schema in schemas
            )
            dtypes[name] = np.dtype(f"u{max_byte_width}")
        dtypes["starts"] = downcast_unsigned(offsets["tails"]).dtype

        with ExitStack() as stack:
            outputs = {
                name: stack.enter_context(written_whole(self._file(volume, name)))
                for name in ("layout", *ARRAY_NAMES)
            }
            prefix_bits = (
                np.log2(np.diff(offsets["starts"]) - 1).round().astype(np.int64)
            )
            layout = [
                prefix_bits,
                offsets["starts"][:-1],
                offsets["values"][:-1] // self.width,
            ]
            np.save(outputs.pop("layout"), np.stack(layout))
            for name, output in outputs.items():
                shape = (int(offsets[name][-1]),)
                header = {
                    "descr": dtypes[name].str,
                    "fortran_order": False,
                    "shape": shape,
                }
                np.lib.format.write_array_header_1_0(output, header)
            for shard, entry_offset in zip(shards, offsets["tails"], strict=False):
                arrays = shard_files.read_shard(shard)
                arrays["starts"] = arrays["starts"].astype(np.int64) + entry_offset
                for name, output in outputs.items():
                    output.write(
                        arrays[name].astype(dtypes[name], copy=False).tobytes()
                    )

    def map_volume(self, volume: int) -> tuple[np.ndarray, ...]:
        """Memory-map a volume and return its layout, followed by the arrays in ``ARRAY_NAMES``.

        The layout holds each shard's prefix bit count, slot offset and value row offset.
        """
        paths = (
            resolve_local_path(self._file(volume, name))
            for name in ("layout", *ARRAY_NAMES)
        )
        *index_arrays, values = (
            np.asarray(np.load(path, mmap_mode="r")) for path in paths
        )
        return *index_arrays, values.reshape(len(values) // self.width, self.width)

    def _file(self, volume: int, name: str) -> str:
        return f"{self.folder}/{volume}-{name}.npy"


def merge_shards(
    spark: SparkSession, shard_files: ShardFiles, folder: str
) -> HashArrays:
    """Merge all shards into volumes of about ``VOLUME_BYTES`` in ``folder``, one task per volume."""
    volumes_needed = num_partitions_for(
        HadoopFiles(spark).size(shard_files.folder), VOLUME_BYTES
    )
    num_volumes = min(max(volumes_needed, MIN_VOLUMES), shard_files.shards)
    table = HashArrays(folder, shard_files.shards, num_volumes, shard_files.width)

    def write_volumes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for volume in batch["id"].to_pylist():
                table.write_volume(volume, shard_files)
            yield batch

    merged_df = spark.range(num_volumes, numPartitions=num_volumes).mapInArrow(
        write_volumes, "id long"
    )
    merged_df.write.format("noop").mode("append").save()
    return table


class MappedArrays:
    """Looks up keys in a memory-mapped table. Workers on one host share its pages, off-heap."""

    def __init__(self, table: HashArrays) -> None:
        self._table = table
        self._mapped: dict[int, tuple[np.ndarray, ...]] = {}

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the value columns for ``keys``, with zeros for missing keys."""
        shards, volumes = self._table.locate(keys)
        order = np.argsort(downcast_unsigned(volumes), kind="stable")
        batch_starts = np.union1d(
            run_starts(volumes[order]), np.arange(0, len(keys), KEYS_PER_SEARCH)
        )
        results = [
            self._search(int(volumes[indices[0]]), shards[indices], keys[indices])
            for indices in np.split(order, batch_starts[1:])
        ]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return np.ascontiguousarray(
            np.concatenate(results).take(inverse_order, axis=0).T
        )

    def _search(self, volume: int, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Run a vectorized binary search for each key within its directory slot."""
        if volume not in self._mapped:
            self._mapped[volume] = self._table.map_volume(volume)
        layout, starts, suffixes, codes, values = self._mapped[volume]
        if not len(suffixes):
            return np.zeros((len(keys), self._table.width), np.uint8)
        prefix_bits, slot_offsets, row_offsets = layout.take(shards, axis=1)
        slots, targets = _split_keys(
            keys, prefix_bits.view(np.uint64), suffixes.itemsize
        )
        slots += slot_offsets
        low = starts.take(slots).astype(np.int64)
        high = starts.take(slots + 1).astype(np.int64) - 1
        for bit in reversed(range(max(int((high - low).max()), 0).bit_length())):
            probe = np.minimum(low + (1 << bit), high)
            low = np.where(
                suffixes.take(probe, mode="clip") <= targets,
                np.maximum(probe, low),
                low,
            )
        is_hit = (low <= high) & (suffixes.take(low, mode="clip") == targets)
        row_indices = row_offsets + codes.take(low, mode="clip")
        return values.take(row_indices, axis=0, mode="clip") * is_hit[:, None]


def _split_keys(
    keys: np.ndarray, prefix_bits: np.ndarray, tail_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split keys into directory slots (the leading ``prefix_bits``) and the suffixes that follow."""
    suffixes = keys << prefix_bits >> np.uint64(64 - 8 * tail_bytes)
    return (keys >> (np.uint64(64) - prefix_bits)).view(np.int64), suffixes.astype(
        f"u{tail_bytes}"
    )
