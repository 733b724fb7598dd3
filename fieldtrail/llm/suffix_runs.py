"""The two phases of the suffix sort: write sorted runs, then merge them to find repeats.

A *record* is the suffix at an anchor, truncated at the end of its segment, with the bytes before
the anchor as its context. Two windows that start ``d`` bytes before their anchors are equal if and
only if the suffixes share ``window - d`` bytes and the contexts share ``d`` bytes. A *repeat* is a
byte range covered by windows that also occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from fieldtrail.llm.arrays import (
    iter_group_slices,
    hash_spans,
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    group_start_mask,
)
from fieldtrail.llm.suffix_anchors import AnchorConfig
from fieldtrail.llm.suffix_merge import compute_lcp_array, concat_row_slices, merge_runs
from fieldtrail.llm.texts import TextBatch

RUNS_SCHEMA = (
    "bucket long, headers binary, tails binary, contexts binary, repeats binary"
)
REPEATS_SCHEMA = "id long, row_hash long, start long, end long"

_RUN_BYTES = 24 * 2**20
_LOCATION_COLUMNS = ["id", "row_hash", "position"]
_HEADER_DTYPE = np.dtype(
    [
        ("shared", "<i2"),
        ("size", "<i2"),
        ("lead", "<i2"),
        ("position", "<i4"),
        ("id", "<i8"),
        ("row_hash", "<i8"),
    ]
)
_SIGN_BIT = np.int64(-(2**63))
"""Flipping this bit makes the big-endian bytes of a signed integer sort in numeric order."""


@dataclass(frozen=True)
class SuffixSorter:
    """Partitions suffixes into ``buckets`` and merges each bucket as a unit.

    Suffixes with the same anchor go to the same bucket. The hot anchors in ``crowded`` would skew
    their buckets, so each of their windows becomes a separate suffix, partitioned by a hash of the
    whole window.
    """

    anchoring: AnchorConfig
    buckets: int
    crowded: np.ndarray

    @property
    def _record(self) -> np.dtype:
        """The record dtype, laid out so that byte order sorts by suffix, context, then location."""
        return np.dtype(
            [
                ("suffix", np.uint8, (self.anchoring.window,)),
                ("size", ">i2"),
                ("context", np.uint8, (self.anchoring.max_lead,)),
                ("lead", ">i2"),
                ("id", ">i8"),
                ("row_hash", ">i8"),
                ("position", ">i4"),
            ]
        )

    @property
    def _run_size(self) -> int:
        return _RUN_BYTES // self._record.itemsize

    def write_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield `RUNS_SCHEMA` rows from ``id``, ``row_hash``, ``text`` and a ``segments`` list."""
        buffer = np.empty(self._run_size, self._record)
        num_buffered = 0
        for batch in batches:
            for records in self._read_records(batch):
                if num_buffered + len(records) > len(buffer):
                    yield from self._flush(buffer[:num_buffered])
                    num_buffered = 0
                buffer[num_buffered : num_buffered + len(records)] = records
                num_buffered += len(records)
        yield from self._flush(buffer[:num_buffered])

    def find_repeats(self, runs: pa.Table) -> pa.Table:
        """Merge all runs of one bucket and return its repeats as `REPEATS_SCHEMA` rows."""
        blobs = {name: runs[name].to_pylist() for name in runs.column_names[1:]}
        run_sizes = [
            len(headers) // _HEADER_DTYPE.itemsize
            for headers in blobs["headers"]
            if headers
        ]
        headers = np.frombuffer(b"".join(blobs["headers"]), _HEADER_DTYPE)
        tails = b"".join(blobs["tails"])
        order, lcp = merge_runs(run_sizes, headers["shared"], headers["size"], tails)

        shares_anchor = lcp >= self.anchoring.anchor
        has_match = shares_anchor | np.roll(shares_anchor, -1)
        order, lcp = order[has_match], lcp[has_match]
        context_bytes = np.frombuffer(b"".join(blobs["contexts"]), np.uint8)
        starts = lengths_to_offsets(headers["lead"])[order]
        leads = headers["lead"][order]
        contexts = _rows(context_bytes, starts, leads, self.anchoring.max_lead)
        known_repeats = np.frombuffer(b"".join(blobs["repeats"]), np.int64).reshape(
            -1, 4
        )
        new_repeats = self._repeated_windows(headers[order], lcp, contexts)
        columns = merge_repeat_ranges(
            np.concatenate((known_repeats, new_repeats))
        ).T.copy()
        return pa.table(list(columns), ["id", "row_hash", "start", "end"])

    def _read_records(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        window = self.anchoring.window
        max_lead = self.anchoring.max_lead
        for rows, texts in TextBatch.blocks(batch["text"]):
            text_indices, segments = flatten_list_array(batch["segments"][rows])
            starts = texts.offsets[text_indices] + segments["position"]
            # On a hash collision, documents get each other's segments, which may be out of bounds.
            in_bounds = np.flatnonzero(
                starts + segments["size"] <= texts.offsets[text_indices + 1]
            )
            for chunk_start in range(0, len(in_bounds), self._run_size):
                indices = in_bounds[chunk_start : chunk_start + self._run_size]
                records = np.empty(len(indices), self._record)
                for name, values in segments.items():
                    records[name] = values[indices]
                for name in ("id", "row_hash"):
                    records[name] = (
                        batch[name][rows].to_numpy()[text_indices[indices]] ^ _SIGN_BIT
                    )
                records["suffix"] = _rows(
                    texts.data, starts[indices], records["size"], window
                )
                reversed_starts = len(texts.data) - starts[indices]
                records["context"] = _rows(
                    texts.data[::-1], reversed_starts, records["lead"], max_lead
                )
                yield records

    def _flush(self, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        records, repeats = self._sort_and_collapse(records)
        anchor = self.anchoring.anchor
        window = self.anchoring.window
        starts = np.arange(len(records)) * anchor
        anchor_ids = self.anchoring.identify(
            records["suffix"][:, :anchor].ravel(), starts
        )
        is_hot = np.isin(anchor_ids, self.crowded)
        yield self._deal(records, np.flatnonzero(~is_hot), anchor_ids[~is_hot], repeats)

        hot_records = records[is_hot]
        window_counts = hot_records["lead"] + hot_records["size"] - window + 1
        for _, chunk in iter_group_slices(
            lengths_to_offsets(window_counts)[:-1] // self._run_size
        ):
            windows = self._per_window(hot_records[chunk], window_counts[chunk])
            windows, repeats = self._sort_and_collapse(windows)
            indices = np.arange(len(windows))
            lengths = np.full(len(windows), window)
            hashes = hash_spans(windows["suffix"].ravel(), indices * window, lengths)
            yield self._deal(windows, indices, hashes.view(np.int64), repeats)

    def _sort_and_collapse(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort and deduplicate segments. Return the first occurrences, and the rest as repeats."""
        records.view(f"S{records.itemsize}").sort()
        content_bytes = records.dtype.fields["id"][1]
        contents = np.ndarray(
            len(records), f"S{content_bytes}", records, 0, records.strides
        )
        is_first = group_start_mask(contents)
        # A duplicate input row yields the same segment at the same location, which is not a repeat.
        duplicates = records[
            ~is_first & group_start_mask(*(records[name] for name in _LOCATION_COLUMNS))
        ]
        starts = duplicates["position"] - duplicates["lead"]
        ends = duplicates["position"] + duplicates["size"]
        repeats = np.column_stack(
            (
                duplicates["id"] ^ _SIGN_BIT,
                duplicates["row_hash"] ^ _SIGN_BIT,
                starts,
                ends,
            )
        )
        return records[is_first], merge_repeat_ranges(repeats)

    def _per_window(self, records: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
        """Expand the given segments into one record per window, with no context."""
        window = self.anchoring.window
        max_lead = self.anchoring.max_lead
        segment_indices = offsets_to_parent_indices(lengths_to_offsets(window_counts))
        shifts = concat_ranges(-records["lead"], window_counts)
        texts = np.concatenate((records["context"][:, ::-1], records["suffix"]), axis=1)
        windows = np.zeros(len(segment_indices), self._record)
        windows["suffix"] = sliding_window_view(texts, window, axis=1)[
            segment_indices, max_lead + shifts
        ]
        windows["size"] = window
        for name in _LOCATION_COLUMNS:
            windows[name] = records[name][segment_indices]
        windows["position"] += shifts
        return windows

    def _deal(
        self,
        records: np.ndarray,
        indices: np.ndarray,
        hashes: np.ndarray,
        repeats: np.ndarray,
    ) -> pa.RecordBatch:
        """Partition the sorted records at ``indices`` into one front-coded run per bucket.

        Known repeats are partitioned by row hash and emitted in the same batch.
        """
        order = np.argsort(hashes % self.buckets, kind="stable")
        records = records[indices[order]]
        buckets = hashes[order] % self.buckets
        repeats = repeats[np.argsort(repeats[:, 1] % self.buckets)]
        headers = np.empty(len(records), _HEADER_DTYPE)
        for name in ("size", "lead", "position"):
            headers[name] = records[name]
        headers["id"], headers["row_hash"] = (
            records["id"] ^ _SIGN_BIT,
            records["row_hash"] ^ _SIGN_BIT,
        )
        sizes, leads = headers["size"], headers["lead"]
        lcp = compute_lcp_array(records["suffix"], sizes) * ~group_start_mask(buckets)
        headers["shared"] = lcp

        used_buckets = np.union1d(buckets, repeats[:, 1] % self.buckets)
        bucket_bounds = np.append(used_buckets, self.buckets)
        record_offsets = np.searchsorted(buckets, bucket_bounds)
        repeat_offsets = np.searchsorted(repeats[:, 1] % self.buckets, bucket_bounds)
        tails = concat_row_slices(records["suffix"], lcp, sizes)
        contexts = concat_row_slices(records["context"], np.zeros_like(leads), leads)
        return pa.record_batch(
            {
                "bucket": used_buckets,
                "headers": _to_binary_array(
                    headers.tobytes(), record_offsets * _HEADER_DTYPE.itemsize
                ),
                "tails": _to_binary_array(
                    tails, lengths_to_offsets(sizes - lcp)[record_offsets]
                ),
                "contexts": _to_binary_array(
                    contexts, lengths_to_offsets(leads)[record_offsets]
                ),
                "repeats": _to_binary_array(
                    repeats.tobytes(), repeat_offsets * 4 * repeats.itemsize
                ),
            }
        )

    def _repeated_windows(
        self, headers: np.ndarray, lcp: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Find repeats among suffix-sorted records, given their longest common prefix array."""
        window = self.anchoring.window
        num_records = len(headers)
        leads = headers["lead"].copy()
        sizes = headers["size"].copy()
        by_context = np.lexsort((leads, contexts.view(f"S{contexts.shape[1]}").ravel()))
        context_lcp = compute_lcp_array(contexts[by_context], leads[by_context])
        context_rank = np.argsort(by_context)
        by_location = np.lexsort(
            [headers[name] for name in reversed(_LOCATION_COLUMNS)]
        )
        location_rank = np.empty(num_records, np.int64)
        location_rank[by_location] = np.cumsum(
            group_start_mask(
                *(headers[name][by_location] for name in _LOCATION_COLUMNS)
            )
        )

        min_leads = np.full(num_records, window)
        max_leads = np.full(num_records, -1)
        for lead in range(self.anchoring.max_lead + 1):
            candidates = np.flatnonzero((leads >= lead) & (sizes >= window - lead))
            suffix_group = np.cumsum(lcp < window - lead)[candidates]
            context_group = np.cumsum(context_lcp < lead)[context_rank[candidates]]
            group_keys = suffix_group * (num_records + 1) + context_group
            order = np.argsort(group_keys)
            candidates = candidates[order]
            group_starts = np.flatnonzero(group_start_mask(group_keys[order]))
            min_ranks = np.minimum.reduceat(location_rank[candidates], group_starts)
            duplicates = candidates[
                location_rank[candidates]
                > np.repeat(min_ranks, np.diff(group_starts, append=len(candidates)))
            ]
            min_leads[duplicates], max_leads[duplicates] = (
                np.minimum(min_leads[duplicates], lead),
                lead,
            )
        # All windows of a segment overlap, so its repeated windows cover a single range.
        starts = headers["position"] - max_leads
        ends = headers["position"] - min_leads + window
        return np.column_stack((headers["id"], headers["row_hash"], starts, ends))[
            max_leads >= 0
        ]


def merge_repeat_ranges(repeats: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping ranges. Each row holds a document key, then start and end."""
    repeats = repeats[np.lexsort(repeats.T[-2::-1])]
    *keys, starts, ends = repeats.T
    doc_offsets = np.cumsum(group_start_mask(*keys)) << 32
    running_max_end = np.maximum.accumulate(ends + doc_offsets)
    is_first = starts + doc_offsets > np.roll(running_max_end, 1)
    is_first[:1] = True
    merged = repeats[is_first]
    merged[:, -1] = np.maximum.reduceat(ends, np.flatnonzero(is_first))
    return merged


def _rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Gather byte spans into the rows of a zero-padded matrix."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    rows = sliding_window_view(padded, width)[starts]
    rows *= np.arange(width, dtype=np.int16) < lengths.astype(np.int16)[:, None]
    return rows


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
