"""Text batches and token spans backed by a single byte array, for vectorized processing."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from fieldtrail.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_group_slices,
    hash_spans,
    offsets_to_parent_indices,
    mix64,
)

BLOCK_BYTES = 2**18
"""Target size of a processing block. Texts are never split, so a long text enlarges its block."""


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to its first matching pattern (1-based), or 0 if none."""
    matches = (
        [bool(re.match(p, bytes([byte]))) for p in patterns] for byte in range(256)
    )
    return bytes(flags.index(True) + 1 if any(flags) else 0 for flags in matches)


NOT_WHITESPACE = byte_classes(rb"[^\x20\x09-\x0D]")
LOWER_ALPHANUMERIC = byte_classes(rb"[0-9a-z\x80-\xFF]")
"""Digits, a to z, and all non-ASCII characters."""


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    strings: pa.Array
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> TextBatch:
        """Create a view of an Arrow string array, which must not contain nulls."""
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(strings, data, offsets - offsets[0])

    @classmethod
    def blocks(cls, strings: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
        """Split the array into blocks that fit the CPU cache, yielding each with its row slice."""
        batch = cls.of(strings)
        for _, rows in iter_group_slices(batch.offsets[:-1] // BLOCK_BYTES):
            yield rows, cls.of(batch.strings[rows])

    def __len__(self) -> int:
        return len(self.strings)

    def classify(self, classes: bytes) -> np.ndarray:
        """Return the class of every byte."""
        return np.frombuffer(self.data.tobytes().translate(classes), np.uint8)

    def count(self, classes: bytes) -> np.ndarray:
        """Count the bytes with a nonzero class in each text."""
        positions = np.flatnonzero(self.classify(classes) != 0)
        return np.diff(np.searchsorted(positions, self.offsets))

    def tokens(self, classes: bytes) -> TokenSpans:
        """Tokenize into maximal runs of bytes of the same class. Class 0 bytes are delimiters."""
        class_ids = self.classify(classes)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        np.not_equal(class_ids[1:], class_ids[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(class_ids[boundaries[:-1]] != 0)
        return TokenSpans(self, boundaries[token_runs], boundaries[token_runs + 1])

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their texts."""
        continuation_bytes = np.flatnonzero((self.data & 0xC0) == 0x80)
        bounds = np.stack((self.offsets[text_indices], positions))
        starts, ends = bounds - np.searchsorted(continuation_bytes, bounds)
        return ends - starts


@dataclass(frozen=True)
class TokenSpans:
    """Sorted, disjoint, non-empty byte spans of a `TextBatch`."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, chosen: np.ndarray) -> TokenSpans:
        return TokenSpans(self.texts, self.starts[chosen], self.ends[chosen])

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first token, followed by the total token count."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.texts.data, self.starts, self.lengths)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer or boolean values for each text."""
        return np.bincount(self.owners, values, len(self.texts)).astype(np.int64)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and hash of every ``width``-token shingle within a text."""
        num_windows = max(len(self) - width + 1, 0)
        hashes = self.hashes[:num_windows]
        for shift in range(1, width):
            hashes = mix64(
                hashes * GOLDEN_RATIO_64 + self.hashes[shift : shift + num_windows]
            )
        shingle_starts = np.flatnonzero(
            self.owners[:num_windows] == self.owners[width - 1 :]
        )
        return shingle_starts, hashes[shingle_starts]

    def strings(self, chosen: np.ndarray) -> pa.Array:
        """Return the tokens at the given indices as an Arrow string array."""
        boundaries = np.concatenate(
            ([0], np.column_stack((self.starts, self.ends)).ravel())
        )
        buffers = pa.py_buffer(boundaries), pa.py_buffer(self.texts.data)
        gaps_and_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        )
        return gaps_and_tokens.take(2 * chosen + 1)
