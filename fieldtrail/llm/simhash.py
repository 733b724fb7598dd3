"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact Hamming distance search.

Fingerprints are deduplicated first, so exact copies add no search cost. With the bits split into
``radius + 1`` bands, two fingerprints within the radius match on at least one band, so only those
that share a band are compared. Oversized buckets are split recursively on their remaining bits
(Manku, Jain and Das Sarma, 2007). No match is missed, and each task holds a bounded number of
fingerprints in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from fieldtrail.llm.arrays import group_start_mask
from fieldtrail.llm.bit_planes import unpack_bits, find_pairs_within_radius
from fieldtrail.llm.frames import ROW_KEY, Results, add_text_columns, join_one_per_key
from fieldtrail.llm.texts import TextBatch
from fieldtrail.operators.relational import add_columns, aggregate_by, union_all
from fieldtrail.operators.skew import skew_lookup_join
from fieldtrail.operators.traversal import connected_components
from fieldtrail.runtime.scratch import materialize, materialize_with_count
from fieldtrail.runtime.settings import IntSetting

BUCKET_SIZE = IntSetting("spark.fieldtrail.simhash.bucketSize", 2048)
"""Maximum number of distinct fingerprints in a bucket before it is split further."""

_SEED = 42


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``: the bits that are set in more than half of the XXH64 shingle hashes.

    Words are separated by ASCII whitespace, and only A to Z is lowercased. Every occurrence of a
    shingle counts. A text shorter than a shingle is treated as one shingle, and a text with no
    words has fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
        return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()

    def fingerprint_batch(texts: TextBatch) -> Results:
        encoded = texts.strings.cast(pa.large_binary()).to_pylist()
        return {
            "fingerprint": np.frombuffer(
                b"".join(map(compute_fingerprint, encoded)), "<i8"
            )
        }

    return add_text_columns(docs, fingerprint_batch, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Two documents share an edge if their fingerprints differ in at most ``radius`` bits, and each
    group is a connected component. ``component_id`` is the smallest id in the group, null only if
    all its ids are null. ``is_first`` flags that document, including its duplicate rows. Null and
    empty texts have fingerprint 0 and are grouped like any other. Other input columns are dropped.
    """
    keyed = docs.selectExpr(f"{ROW_KEY} AS row_key", "doc_id", "text")
    fingerprinted = materialize(add_fingerprints(keyed, shingle_words).drop("text"))
    distinct = materialize(
        aggregate_by(
            fingerprinted, ["fingerprint"], first="min(struct(row_key, doc_id))"
        )
    )
    edges = materialize(build_hamming_edges(distinct.select("fingerprint"), radius))
    components = connected_components(edges).withColumnRenamed("vertex", "fingerprint")
    members = materialize(distinct.join(components, "fingerprint"))
    representatives = aggregate_by(members, ["label"], first="min(first)")
    relabelled = skew_lookup_join(members.drop("first"), representatives, "label").drop(
        "label"
    )
    groups = aggregate_by(
        union_all([distinct, relabelled]), ["fingerprint"], first="min(first)"
    )
    return skew_lookup_join(
        fingerprinted, materialize(groups), "fingerprint"
    ).selectExpr(
        "row_key",
        "doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "row_key = first.row_key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the first row, with all columns, of each group from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    return join_one_per_key(
        docs, groups.filter("is_first").select("row_key").distinct()
    )


def build_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``src`` and ``dst`` edges that connect the distinct fingerprints within ``radius``.

    Each task reduces its matching pairs to a spanning forest, so the result is linear in size and
    has the same connected components as the full set of pairs.
    """
    if not 0 <= radius < 16:
        raise ValueError("The radius must be between 0 and 15 bits.")

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values, bucket_ends in _iter_complete_buckets(batches):
            vertices, vertex_indices = np.unique(values, return_inverse=True)
            roots = np.arange(len(vertices))
            for left, right in find_pairs_within_radius(
                values.view(np.uint64), bucket_ends, radius
            ):
                roots = _union_find(roots, vertex_indices[left], vertex_indices[right])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"src": vertices[non_roots], "dst": vertices[roots[non_roots]]}
            )

    bucketed = _assign_buckets(fingerprints, radius).select(
        "mask", "bits", "fingerprint"
    )
    sorted_buckets = bucketed.repartition("mask", "bits").sortWithinPartitions(
        "bits", "mask"
    )
    return sorted_buckets.mapInArrow(build_partition_edges, "src long, dst long")


def _assign_buckets(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Assign fingerprints to bounded buckets so that any pair within ``radius`` shares a bucket.

    A bucket is keyed by ``mask`` and ``bits`` and holds the rows with ``fingerprint & mask = bits``.
    """
    capacity = max(BUCKET_SIZE.get(fingerprints.sparkSession), 2 ** (radius + 1))
    unmasked_bits = "filter(sequence(0, 63), place -> getbit(mask, place) = 0)"
    band_bits = f"filter({unmasked_bits}, (place, rank) -> rank % {radius + 1} = part)"
    refined_masks = f"""transform(sequence(0, {radius}),
        part -> aggregate({band_bits}, mask, (finer, place) -> finer | shiftleft(1L, place)))"""
    initial_masks = [
        sum(1 << bit for bit in range(band, 64, radius + 1))
        for band in range(radius + 1)
    ]
    signed_masks = np.array(initial_masks, np.uint64).view(np.int64)
    to_split = add_columns(
        fingerprints, finer=f"array({', '.join(f'{mask}L' for mask in signed_masks)})"
    )
    finished = []
    while True:
        bucketed = to_split.selectExpr("fingerprint", "explode(finer) AS mask")
        bucketed = add_columns(bucketed, bits="fingerprint & mask")
        sizes = bucketed.groupBy("mask", "bits").count().filter(f"count > {capacity}")
        oversized, num_oversized = materialize_with_count(
            add_columns(sizes.drop("count"), finer=refined_masks)
        )
        if num_oversized == 0:
            return union_all([*finished, bucketed])
        flagged = materialize(bucketed.join(oversized, ["mask", "bits"], "left"))
        finished.append(flagged.filter("finer IS NULL").drop("finer"))
        to_split = flagged.filter("finer IS NOT NULL")


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints rebatched on bucket boundaries, with the end offset of each one's bucket."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            (pending, [column.to_numpy() for column in batch.columns]), axis=1
        )
        bucket_starts = np.flatnonzero(group_start_mask(rows[0], rows[1]))
        yield rows[2, : bucket_starts[-1]], np.repeat(
            bucket_starts[1:], np.diff(bucket_starts)
        )
        pending = rows[:, bucket_starts[-1] :]
    yield pending[2], np.full(pending.shape[1], pending.shape[1])


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return each element's root, the smallest member of its set."""
    while (unmerged := np.flatnonzero(roots[left] != roots[right])).size:
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
