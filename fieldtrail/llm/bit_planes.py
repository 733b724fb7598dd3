"""Bit-sliced Hamming neighbour search: each machine word compares a fingerprint with 64 others.

Fingerprints are transposed into bit planes in blocks of 64, so word ``b`` of a block holds bit
``b`` of each fingerprint. The 64 distance counters use the same layout, one word per counter bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fieldtrail.llm.arrays import iter_group_slices, lengths_to_offsets, concat_ranges

LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_COMPARISON_BATCH_SIZE = 2**14
_PLANES_PER_CHECK = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to a (bit, block) array, where lane ``i`` is the block's ``i``-th fingerprint."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = np.ascontiguousarray(unpack_bits(padded).T)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs ``i < j < ends[i]`` within Hamming distance ``radius``, in bounded batches."""
    planes = to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_blocks = (query_indices + 1) // LANES
    block_counts = (ends[query_indices] - 1) // LANES - first_blocks + 1
    for _, batch in iter_group_slices(
        lengths_to_offsets(block_counts)[:-1] // _COMPARISON_BATCH_SIZE
    ):
        queries = np.repeat(query_indices[batch], block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        lane_masks = _lane_mask_from(queries + 1 - blocks * LANES) & ~_lane_mask_from(
            ends[queries] - blocks * LANES
        )
        matches, lane_masks = _filter_within_radius(
            planes, blocks, fingerprints[queries], lane_masks, radius
        )
        rows, lanes = np.nonzero(unpack_bits(lane_masks))
        yield queries[matches[rows]], blocks[matches[rows]] * LANES + lanes


def _filter_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    probes: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (probe, block) pairs with a match within ``radius``.

    The counters are initialized so that they overflow exactly when a distance exceeds the radius.
    A pair is pruned early once all of its lanes have overflowed.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(lane_masks), _ALL_LANES_MASK * (initial_count >> i & 1))
        for i in range(counter_bits)
    ]
    candidates = np.arange(len(lane_masks))
    for bit in range(0, 64, 2):
        first_diff, second_diff = (
            planes[b][blocks] ^ -(probes >> b & 1) for b in (bit, bit + 1)
        )
        # Use a carry-save adder to accumulate two bit planes per iteration.
        half_sum = counters[0] ^ first_diff
        counters[0], carry = (
            half_sum ^ second_diff,
            counters[0] & first_diff | half_sum & second_diff,
        )
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            candidates, blocks, probes, lane_masks, *counters = (
                values[active]
                for values in (candidates, blocks, probes, lane_masks, *counters)
            )
    return candidates, lane_masks


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES_MASK << np.clip(first_lane, 0, LANES - 1).astype(np.uint64)
    return np.where(first_lane < LANES, shifted, np.uint64(0))
