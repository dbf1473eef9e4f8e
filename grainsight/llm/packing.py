"""Compact binary encodings of integer lists, for shuffles that carry one or two integers per word of a corpus.

Packing splits an array at ``offsets`` into one binary value per range. Unpacking decodes a whole column into
one flat array.
"""

import numpy as np
import pyarrow as pa

from grainsight.llm.word_hashes import counts_to_offsets, positions_within_groups

_VARINT_LIMITS = 1 << 7 * np.arange(1, 9)


def pack_low_bytes(values: np.ndarray, width: int, offsets: np.ndarray) -> pa.Array:
    """Pack the lowest ``width`` bytes of each 64-bit value."""
    return _to_binary_array(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].ravel(),
        offsets * width,
    )


def unpack_low_bytes(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode the output of :func:`pack_low_bytes`, zero-extending each value to 64 bits."""
    return (
        np.pad(_to_byte_array(column).reshape(-1, width), ((0, 0), (0, 8 - width)))
        .view("<u8")
        .ravel()
    )


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode counts as varints with seven bits per byte. The high bit marks the first byte of each count."""
    byte_lengths = 1 + np.searchsorted(_VARINT_LIMITS, counts, side="right")
    byte_offsets = counts_to_offsets(byte_lengths)
    data = (
        np.repeat(counts, byte_lengths) >> 7 * positions_within_groups(byte_lengths)
    ).astype(np.uint8) & 127
    data[byte_offsets[:-1]] |= 128
    return _to_binary_array(data, byte_offsets[offsets])


def unpack_counts(column: pa.ChunkedArray) -> np.ndarray:
    """Decode the varints written by :func:`pack_counts`."""
    data = _to_byte_array(column)
    starts = np.flatnonzero(data >= 128)
    return np.add.reduceat(
        (data & 127) << 7 * positions_within_groups(np.diff(starts, append=len(data))),
        starts,
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_byte_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), np.uint8)
