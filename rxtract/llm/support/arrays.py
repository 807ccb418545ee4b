"""Helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all keys are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def rank_and_count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's zero-based rank among equal keys, and the total count of its key."""
    order = np.argsort(keys, kind="stable")
    starts, lengths = runs(keys[order])
    ranks, counts = np.empty((2, len(keys)), np.int64)
    ranks[order], counts[order] = concat_ranges(0 * starts, lengths), np.repeat(
        lengths, lengths
    )
    return ranks, counts


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.r_[True, has_gap]], max_ends[np.r_[has_gap, True]]


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Binary-search a sorted table for each key's index; missing keys get ``len(table)``."""
    if not len(table):
        return np.zeros(len(keys), np.intp)
    indices = np.searchsorted(table, keys)
    return np.where(table.take(indices, mode="clip") == keys, indices, len(table))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logit / 2)


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the item count of each list; 0 for null."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def iter_bounded_slices(
    values: pa.Array, max_size: int, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_size`` bytes or items.

    A row larger than ``max_size`` gets its own slice.
    """
    offsets = lengths_to_offsets(get_lengths(values))
    start = 0
    while start < len(values):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def flatten_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their offsets.

    Each text is followed by ``terminator``. Nulls are treated as empty.
    """
    joined = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), terminator, b""
    )
    offsets = lengths_to_offsets(get_lengths(joined))
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each sequence."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and sequence lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
