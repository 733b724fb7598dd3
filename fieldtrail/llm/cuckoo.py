"""A cuckoo filter over 64-bit hashes: a compact set that, unlike a Bloom filter, supports deletion.

Based on Fan, Andersen, Kaminsky and Mitzenmacher (2014). A filter is an array of buckets, each with
four 16-bit tags (fingerprints); 0 marks an empty slot. The false positive rate is about 1 in 8,000.
"""

from __future__ import annotations

import random

import numpy as np

from fieldtrail.llm.arrays import mix64

SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_INITIAL_LOAD_FACTOR = 0.7


def build(hashes: np.ndarray) -> np.ndarray:
    """Build a filter containing ``hashes``, with spare capacity for later inserts."""
    num_buckets = (
        1 << int(len(hashes) / (SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)).bit_length()
    )
    while not insert(table := np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"), hashes):
        num_buckets *= 2
    return table


def load(data: bytes) -> np.ndarray:
    """Deserialize a read-only filter from its ``tobytes`` output."""
    return np.frombuffer(data, "<u2").reshape(-1, SLOTS_PER_BUCKET)


def contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership, with rare false positives and no false negatives."""
    tags, candidate_buckets = _tags_and_buckets(table, hashes)
    return (table[candidate_buckets] == tags[:, None, None]).any(axis=(1, 2))


def insert(table: np.ndarray, hashes: np.ndarray) -> bool:
    """Insert hashes in place. Return False if the filter overflowed, lost a tag and needs a rebuild."""
    rng = random.Random(0)
    for tag, candidate_buckets in zip(
        *(values.tolist() for values in _tags_and_buckets(table, hashes))
    ):
        bucket = (
            candidate_buckets[0]
            if 0 in table[candidate_buckets[0]].tolist()
            else candidate_buckets[1]
        )
        for _ in range(_MAX_EVICTIONS):
            bucket_tags = table[bucket].tolist()
            slot = (
                bucket_tags.index(0)
                if 0 in bucket_tags
                else rng.randrange(SLOTS_PER_BUCKET)
            )
            table[bucket, slot], tag = tag, bucket_tags[slot]
            if tag == 0:
                break
            bucket = _alternate_bucket(bucket, tag, len(table))
        else:
            return False
    return True


def delete(table: np.ndarray, hashes: np.ndarray) -> None:
    """Delete previously inserted hashes. Deleting any other hash may remove another key's tag."""
    for tag, candidate_buckets in zip(*_tags_and_buckets(table, hashes)):
        candidate_index, slot = np.argwhere(table[candidate_buckets] == tag)[0]
        table[candidate_buckets[candidate_index], slot] = 0


def _tags_and_buckets(
    table: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tag and the two candidate buckets of each hash."""
    bits = (mix64(hashes.view(np.uint64)) >> np.uint64(1)).view(np.int64)
    tags = (bits >> 40) % 0xFFFF + 1
    primary_buckets = bits % len(table)
    return tags, np.column_stack(
        (primary_buckets, _alternate_bucket(primary_buckets, tags, len(table)))
    )


def _alternate_bucket[T: (int, np.ndarray)](bucket: T, tag: T, num_buckets: int) -> T:
    """Derive the other candidate bucket from the tag, so tags can be relocated without the key."""
    return bucket ^ (tag * 0x9E3779B97F4B >> 16) % num_buckets
