"""Select the sparse set of suffixes that must be sorted to find every repeated window of bytes.

A window's *anchor* is its fixed-length substring with the smallest hash (a minimizer: Roberts,
Hayes, Hunt, Mount and Yorke, 2004). Equal windows have the same anchor at the same offset, so only
suffixes that start at anchors are needed, about one in 35 for 100-byte windows. A *segment* is a
run of consecutive windows that share an anchor. If an anchor's hash occurs only once in the corpus,
its segment cannot contain a repeat and is skipped too. Hash collisions only add work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldtrail.llm.arrays import iter_group_slices, hash_spans, mix64, group_start_mask
from fieldtrail.llm.frames import sort_partitions_by_hash, per_bucket
from fieldtrail.llm.texts import TextBatch

_WINDOW_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint32(2**16 - 1)

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("tag", "<u4"),
        ("uses", "<u4"),
        ("row_hash", "<i8"),
        ("position", "<i4"),
        ("lead", "<i2"),
        ("size", "<i2"),
    ]
)
"""A segment record shuffled for counting. Its bucket and ``tag`` together form the anchor hash."""


@dataclass(frozen=True)
class AnchorConfig:
    """The window length in bytes and the number of buckets used to count anchors."""

    window: int
    buckets: int

    @property
    def anchor(self) -> int:
        """The anchor length: a power of two, at most a third of the window length."""
        return 1 << max(self.window // 3, 1).bit_length() - 1

    @property
    def max_lead(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.window - self.anchor

    def identify(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return an id for each anchor: its bucket in the high bits, then 32 more hash bits."""
        hashes = hash_spans(data, positions, np.full(len(positions), self.anchor))
        return (hashes % np.uint64(self.buckets << 32)).view(np.int64)

    def segments(self, texts: TextBatch) -> np.ndarray:
        """Return each segment's text index, anchor position, and bytes before and from the anchor."""
        parts = [np.empty((4, 0), np.int64)]
        text_ends = texts.offsets[1:]
        boundaries = np.concatenate((text_ends, text_ends - self.window + 1))
        for offset in range(0, len(texts.data) - self.window + 1, _WINDOW_BATCH_SIZE):
            chunk = texts.data[offset : offset + _WINDOW_BATCH_SIZE + self.window - 1]
            anchors = self._anchor_of_each_window(chunk)
            is_start = group_start_mask(anchors)
            is_start[
                boundaries[
                    (boundaries >= offset) & (boundaries < offset + len(anchors))
                ]
                - offset
            ] = True
            starts = np.flatnonzero(is_start)
            positions = offset + anchors[starts].astype(np.int64)
            segment_ends = (
                offset + np.append(starts[1:], len(anchors)) + self.window - 1
            )
            text_indices = np.searchsorted(text_ends, offset + starts, "right")
            rows = np.stack(
                (
                    text_indices,
                    positions,
                    positions - offset - starts,
                    segment_ends - positions,
                )
            )
            parts.append(rows[:, segment_ends <= text_ends[text_indices]])
        return np.concatenate(parts, axis=1)

    def _anchor_of_each_window(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's anchor position in ``chunk``.

        Both the rolling hash and the sliding minimum double their span at each step.
        """
        hashes, span = chunk.astype(np.uint32), 1
        while span < self.anchor:
            multiplier = mix64(np.array([span], np.uint64)).astype(np.uint32) | 1
            hashes = hashes[:-span] * multiplier[0] + hashes[span:]
            span *= 2
        minimizers = hashes * np.uint32(0x9E3779B1) & ~_POSITION_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint32)
        span = 1
        while step := min(span, self.max_lead + 1 - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span += step
        return minimizers & _POSITION_MASK


def find_shared_segments(texts: DataFrame, anchor_config: AnchorConfig) -> DataFrame:
    """Return the segments whose anchor may occur more than once, given ``row_hash`` and ``text``.

    Each row has ``row_hash``, the anchor's ``position``, the ``lead`` bytes before it and the
    ``size`` in bytes from the anchor to the segment's end. One row per anchor also has the anchor
    id in ``anchor`` and its occurrence count in ``uses``.
    """

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, occurrences = _find_anchor_occurrences(batch, anchor_config)
            groups = list(iter_group_slices(buckets))
            yield pa.record_batch(
                {
                    "bucket": pa.array([bucket for bucket, _ in groups], pa.int64()),
                    "count": pa.array(
                        [rows.stop - rows.start for _, rows in groups], pa.int64()
                    ),
                    "packed": pa.array(
                        [_pack(occurrences[rows]) for _, rows in groups], pa.binary()
                    ),
                }
            )

    packed = sort_partitions_by_hash(texts.select("row_hash", "text")).mapInArrow(
        emit_occurrences, "bucket long, count long, packed binary"
    )
    schema = (
        "row_hash long, position int, lead short, size short, anchor long, uses long"
    )
    return per_bucket(packed, _filter_shared_anchors, schema)


def _find_anchor_occurrences(
    batch: pa.RecordBatch, anchor_config: AnchorConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the destination buckets and segment records of a batch, sorted by bucket.

    Only an anchor's first occurrence goes to its hash bucket, carrying the count for the batch. The
    rest are already known to be shared and are spread pseudo-randomly, so hot anchors cause no skew.
    """
    row_hashes = batch["row_hash"].to_numpy()
    anchor_ids = []
    parts = []
    for rows, texts in TextBatch.blocks(batch["text"]):
        text_indices, positions, leads, sizes = anchor_config.segments(texts)
        part = np.zeros(len(text_indices), _OCCURRENCE_DTYPE)
        part["row_hash"] = row_hashes[rows][text_indices]
        part["position"] = positions - texts.offsets[text_indices]
        part["lead"], part["size"] = leads, sizes
        anchor_ids.append(anchor_config.identify(texts.data, positions))
        parts.append(part)
    occurrences = np.concatenate(parts)
    anchor_ids, first_indices, counts = np.unique(
        np.concatenate(anchor_ids), return_index=True, return_counts=True
    )
    occurrences["tag"][first_indices], occurrences["uses"][first_indices] = (
        anchor_ids.astype(np.uint32),
        counts,
    )
    buckets = (
        occurrences["row_hash"] ^ occurrences["position"] >> 12
    ) % anchor_config.buckets
    buckets[first_indices] = anchor_ids >> 32
    order = np.argsort(buckets, kind="stable")
    return buckets[order], occurrences[order]


def _filter_shared_anchors(packs: pa.Table) -> pa.Table:
    unpacked = map(_unpack, packs["packed"].to_pylist(), packs["count"].to_pylist())
    occurrences = (
        np.concatenate(list(unpacked), axis=1).T.copy().view(_OCCURRENCE_DTYPE).ravel()
    )
    counted_indices = np.flatnonzero(occurrences["uses"])
    counted_indices = counted_indices[np.argsort(occurrences["tag"][counted_indices])]
    is_first = group_start_mask(occurrences["tag"][counted_indices])
    totals = np.add.reduceat(
        occurrences["uses"][counted_indices], np.flatnonzero(is_first), dtype=np.int64
    )
    counts = np.zeros(len(occurrences), np.int64)
    counts[counted_indices[is_first]] = totals
    shared = occurrences[counts != 1]
    counts = counts[counts != 1]
    anchor_ids = packs["bucket"][0].as_py() << 32 | shared["tag"].astype(np.int64)
    columns = {
        name: shared[name].copy() for name in ("row_hash", "position", "lead", "size")
    }
    return pa.table(
        {**columns, "anchor": pa.array(anchor_ids, mask=counts == 0), "uses": counts}
    )


def _pack(occurrences: np.ndarray) -> bytes:
    """Compress records with LZ4, transposing them into byte planes first for a better ratio."""
    byte_planes = occurrences.view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize).T
    return pa.compress(byte_planes.tobytes(), "lz4_raw", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    byte_planes = pa.decompress(
        packed, count * _OCCURRENCE_DTYPE.itemsize, "lz4_raw", asbytes=True
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(-1, count)
