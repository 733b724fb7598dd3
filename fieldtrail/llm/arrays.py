"""NumPy and Arrow helpers for hashing and for ragged arrays (flat values plus offsets)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    word_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(word_counts)
    span_indices = offsets_to_parent_indices(offsets)
    byte_offsets = (np.arange(offsets[-1]) - offsets[span_indices]) << 3
    remaining_bytes = (lengths[span_indices] - byte_offsets).view(np.uint64)
    unused_bits = (
        np.uint64(8) - np.minimum(remaining_bytes, np.uint64(8))
    ) << np.uint64(3)
    values = words[starts[span_indices] + byte_offsets] << unused_bits
    return np.add.reduceat(
        mix64(values + remaining_bytes * GOLDEN_RATIO_64), offsets[:-1]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def iter_group_slices(sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over ``(key, slice)`` pairs, one for each run of equal keys."""
    starts = np.flatnonzero(group_start_mask(sorted_keys)).tolist()
    slices = map(slice, starts, [*starts[1:], len(sorted_keys)])
    return zip(sorted_keys[starts].tolist(), slices)


def build_list_array(
    parent_indices: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an array of ``num_rows`` struct lists. ``parent_indices`` must be sorted ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(parent_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def flatten_list_array(
    list_array: pa.Array,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Invert `build_list_array` for numeric fields. Null lists are treated as empty."""
    structs = list_array.flatten()
    parent_indices = offsets_to_parent_indices(
        lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())
    )
    return parent_indices, {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
