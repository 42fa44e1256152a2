"""Compute CRC-32 checksums of concatenated byte strings by combining those of their parts."""

import zlib

import numpy as np
import pyarrow as pa


class Checksums:
    """Precomputed CRC-32 ``values`` of byte strings, which can be combined with any prefix's CRC.

    ``crc(A + B)`` equals ``crc(B)`` XOR a linear map of ``crc(A)`` that depends only on the length
    of B. For each distinct length, the map is stored as one lookup table per checksum byte.
    """

    def __init__(self, strings: pa.Array) -> None:
        strings = strings.to_numpy(zero_copy_only=False)
        self.values = np.fromiter(map(zlib.crc32, strings), np.uint32)
        lengths, length_indices = np.unique(
            np.fromiter(map(len, strings), np.int64), return_inverse=True
        )
        self._table_starts = 256 * length_indices

        shift_bases = np.array(
            [_crc_shift_basis(length) for length in lengths.tolist()], np.uint32
        )
        tables = np.zeros((4, len(lengths), 1), np.uint32)
        for bit in range(8):
            tables = np.concatenate(
                [tables, tables ^ shift_bases.T[bit::8, :, None]], axis=2
            )
        self._tables = tables.reshape(4, -1)

    def appended(
        self, checksums: np.ndarray, string_indices: np.ndarray | int
    ) -> np.ndarray:
        """Return the updated ``checksums`` after appending the strings at ``string_indices``."""
        starts = self._table_starts.take(string_indices)
        combined = self.values.take(string_indices)
        for byte_idx, table in enumerate(self._tables):
            combined = combined ^ table.take(starts + (checksums >> 8 * byte_idx & 255))
        return combined


def _crc_shift_basis(length: int) -> list[int]:
    zeros = bytes(length)
    zeros_crc = zlib.crc32(zeros)
    return [zlib.crc32(zeros, 1 << bit) ^ zeros_crc for bit in range(32)]
