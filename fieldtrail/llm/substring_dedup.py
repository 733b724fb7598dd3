"""Substring deduplication with a sparse suffix array, built by a distributed merge sort.

A byte is removed if it lies in a window that also occurs earlier in the corpus (based on Lee et
al., "Deduplicating training data makes language models better", 2022). The result is exact: hashes
only select and partition the suffixes to sort, and equality is checked on the bytes.

1. `suffix_anchors` selects the candidate suffixes that could be part of a repeat.
2. Each task sorts its suffixes and sends every bucket a front-coded run (`suffix_runs`).
3. Each bucket merges its runs with a loser tree (`suffix_merge`), producing its part of the
   suffix array and the longest common prefix (LCP) array, and derives the repeats from them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.llm.arrays import (
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
)
from fieldtrail.llm.frames import (
    ROW_HASH,
    SORT_ID,
    CLEAN_TEXT_EXPR,
    Results,
    add_text_columns,
    join_results,
    sort_partitions_by_hash,
    per_bucket,
    to_numpy,
)
from fieldtrail.llm.suffix_anchors import AnchorConfig, find_shared_segments
from fieldtrail.llm.suffix_runs import (
    REPEATS_SCHEMA,
    RUNS_SCHEMA,
    SuffixSorter,
    merge_repeat_ranges,
)
from fieldtrail.llm.texts import TextBatch
from fieldtrail.operators.relational import aggregate_by
from fieldtrail.runtime.scratch import materialize_with_count
from fieldtrail.runtime.settings import SHUFFLE_PARTITIONS, IntSetting

SUFFIXES_PER_BUCKET = IntSetting("spark.fieldtrail.suffixes.perBucket", 100_000)
"""Target average number of suffixes per merge bucket. The bucket count scales with the input."""

_COUNT_BUCKETS_PER_MERGE_BUCKET = 10
"""Counting an anchor takes a tenth of the memory needed to merge its suffix."""

_RESULT_SCHEMA = """
    n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"""


def remove_repeated_substrings(docs: DataFrame, window: int = 100) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the maximal ``removed`` ranges and the ``kept`` bytes.

    Texts are encoded as UTF-8, and ranges are half-open byte offsets. A range may split a
    character, so ``kept`` is binary. A window never spans documents. Occurrences are ordered by
    document id, then by start offset, and may overlap. All windows are evaluated against the
    original input.

    A null text is treated as empty, and a text shorter than ``window`` is unchanged. Duplicate rows
    do not count as repeats of each other. Different texts with the same id are ordered by hash.
    """
    if not 2 <= window <= 4096:
        raise ValueError("A window must have between 2 and 4096 bytes.")
    spark = docs.sparkSession
    bucket_size = SUFFIXES_PER_BUCKET.get(spark)
    num_partitions = SHUFFLE_PARTITIONS.get(spark)

    def compute_num_buckets(num_suffixes: float) -> int:
        return num_partitions * max(
            math.ceil(num_suffixes / (num_partitions * bucket_size)), 1
        )

    texts = docs.selectExpr(f"{ROW_HASH} AS row_hash", f"{CLEAN_TEXT_EXPR} AS text")
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    anchor_config = AnchorConfig(
        window,
        compute_num_buckets(3 * total_bytes / window / _COUNT_BUCKETS_PER_MERGE_BUCKET),
    )
    segments, num_segments = materialize_with_count(
        find_shared_segments(texts, anchor_config)
    )

    # There are fewer hot anchors than buckets, so the collected list is far smaller than the corpus.
    num_buckets = compute_num_buckets(num_segments)
    skew_threshold = max(2 * num_segments // num_buckets, bucket_size // 100, 1)
    [hot_anchors] = to_numpy(
        segments.filter(f"uses > {skew_threshold}").select("anchor")
    )
    sorter = SuffixSorter(anchor_config, num_buckets, hot_anchors)

    # Both joins partition the documents the same way, so Spark can reuse the shuffle.
    segments_expr = "sort_array(collect_set(struct(position, lead, size)))"
    segments_by_row = aggregate_by(segments, ["row_hash"], segments=segments_expr)
    with_segments = _join_on_row_hash(
        docs.select("doc_id", "text"), segments_by_row
    ).selectExpr(
        f"{SORT_ID} AS id",
        f"{ROW_HASH} AS row_hash",
        f"{CLEAN_TEXT_EXPR} AS text",
        "segments",
    )
    with_segments = sort_partitions_by_hash(
        with_segments.filter("segments IS NOT NULL")
    )
    runs = with_segments.mapInArrow(sorter.write_runs, RUNS_SCHEMA)
    repeats = per_bucket(runs, sorter.find_repeats, REPEATS_SCHEMA)
    ranges = aggregate_by(
        repeats, ["row_hash"], removed="collect_list(struct(id, start, end))"
    )
    doc_ranges = F.expr(f"filter(removed, range -> range.id = {SORT_ID})")
    return add_text_columns(
        _join_on_row_hash(docs, ranges), _cut, _RESULT_SCHEMA, doc_ranges
    )


def _join_on_row_hash(docs: DataFrame, results: DataFrame) -> DataFrame:
    return join_results(
        docs, results.withColumnRenamed("row_hash", "row_key"), ROW_HASH
    )


def _cut(texts: TextBatch, repeats: pa.Array) -> Results:
    text_indices, fields = flatten_list_array(repeats)
    ranges = merge_repeat_ranges(
        np.column_stack((text_indices, fields["start"], fields["end"]))
    )
    text_indices, starts, ends = ranges.T.copy()
    boundaries = (ranges[:, 1:] + texts.offsets[text_indices, None]).ravel()
    span_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
    kept_bytes = texts.data[
        np.repeat(np.arange(len(span_lengths)) % 2 == 0, span_lengths)
    ]
    text_lengths = np.diff(texts.offsets)
    removed_counts = np.bincount(text_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(text_lengths - removed_counts)),
        pa.py_buffer(kept_bytes),
    ]
    return {
        "n_bytes": text_lengths,
        "n_removed": removed_counts,
        "removed": build_list_array(text_indices, len(texts), start=starts, end=ends),
        "kept": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
    }
