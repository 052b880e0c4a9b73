"""Moving between Arrow and NumPy inside tasks. Ragged data is a flat array and the offsets of its parts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of several spans, one span after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that agree in all keys."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values end to end, and their offsets. A null has none."""
    filled = to_contiguous_array(values.cast(pa.large_binary()).fill_null(b""))
    offsets = lengths_to_offsets(pc.binary_length(filled).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, stored_offsets, data = filled.buffers()
    first = np.frombuffer(stored_offsets, np.int64)[filled.offset]
    return np.frombuffer(data, np.uint8)[first : first + offsets[-1]], offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Ragged data as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of each list; 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def iter_chunks(values: pa.Array, size: int) -> Iterator[pa.Array]:
    """Cut strings or lists into slices of about `size` bytes or elements. A single value is never cut."""
    lengths = (
        list_lengths(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values).fill_null(0)
    )
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(np.asarray(lengths))[:-1] // size)
    ):
        yield values[start:stop]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place, by the SplitMix64 finalizer."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
