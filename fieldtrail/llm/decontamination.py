"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

A *window* is a sequence of consecutive words from a benchmark item, represented as a set of word
shingles with their positions. A match with ``m`` mismatched words misses at most ``m * width``
shingles, so it must contain at least one of any ``m * width + 1``. This *prefix* is chosen from the
rarest shingles in the corpus, and only the prefix is joined (Chaudhuri, Ganti and Kaushik, 2006).
The position of the shared shingle determines the window's alignment. Candidates that fall outside
the document bounds are pruned, and the rest are verified word by word.

Neither table is broadcast. Document shingles are pre-filtered with a Bloom filter of bounded size,
so only potential matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fieldtrail.llm.arrays import build_list_array, lengths_to_offsets, concat_ranges
from fieldtrail.llm.frames import (
    ROW_KEY,
    Results,
    add_text_columns,
    assign,
    join_results,
    to_numpy,
)
from fieldtrail.llm.texts import LOWER_ALPHANUMERIC, TextBatch, TokenSpans
from fieldtrail.operators.relational import add_columns, aggregate_by
from fieldtrail.operators.skew import balanced_join
from fieldtrail.runtime.scratch import materialize

_MAX_BLOOM_WORDS = 2**22
_BLOOM_WORDS_PER_SHINGLE = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    max_mismatches: int = 0,
    shingle_words: int = 3,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A
    word is a hit if it is part of a window match; ``hit_words`` holds the zero-based positions of
    those words. ``item_ids`` lists the distinct benchmark items with a matching window.

    Args:
        docs: Documents to check. A null or empty text has no words and is never contaminated.
        benchmark: Items with ``item_id`` and ``text``. An item without words matches nothing, and
            duplicate rows count once. An item with a null id still flags documents as contaminated
            but is omitted from ``item_ids``.
        window_words: Window length in words. A shorter item forms a single window.
        max_mismatches: Maximum number of mismatched words in a match. The limit is lowered for
            windows too short to guarantee one intact shingle.
        shingle_words: Shingle width in words. Does not affect results if no mismatches are allowed.
    """
    windows, window_items = _build_benchmark_windows(
        benchmark, window_words, shingle_words, max_mismatches
    )
    prefixes = materialize(_select_prefix_shingles(docs, windows))
    probes = materialize(
        _find_candidate_shingles(docs, _build_bloom_filter(prefixes), window_words)
    )
    candidates = balanced_join(probes, prefixes, "shingle").filter(
        """probe_width = width AND size(words) <= n_words
           AND position - offset BETWEEN 0 AND n_words - size(words)"""
    )
    aligned_expr = "slice(context, greatest(position - offset - context_start, 0) + 1, size(words))"
    mismatch_count_expr = f"size(array_remove(zip_with({aligned_expr}, words, (found, word) -> found = word), true))"
    matches = materialize(
        candidates.filter(f"{mismatch_count_expr} <= mismatches").selectExpr(
            "row_key", "window", "position - offset AS start", "size(words) AS length"
        )
    )
    hit_words_df = aggregate_by(
        matches.selectExpr(
            "row_key", "explode(sequence(start, start + length - 1)) AS word"
        ),
        ["row_key"],
        hit_words="sort_array(collect_set(word))",
    )
    item_ids_df = aggregate_by(
        balanced_join(matches.select("row_key", "window"), window_items, "window"),
        ["row_key"],
        item_ids="sort_array(collect_set(item_id))",
    )
    word_counts_df = add_text_columns(
        docs, lambda texts: {"n_words": _tokenize(texts).counts}, "n_words long"
    )
    return assign(
        join_results(
            word_counts_df, materialize(hit_words_df.join(item_ids_df, "row_key"))
        ),
        n_hit="bigint(coalesce(array_size(hit_words), 0))",
        contaminated="hit_words IS NOT NULL",
        hit_words="coalesce(hit_words, array())",
        item_ids="coalesce(item_ids, array())",
    )


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """A blocked Bloom filter (two bits per shingle in one 64-bit word) and its shingle widths."""

    words: Broadcast
    widths: list[int]

    def passing(self, tokens: TokenSpans) -> np.ndarray:
        """Return the start index, width and hash of shingles that pass the filter, sorted by start."""
        candidates = np.concatenate(
            [np.empty((3, 0), np.int64), *self._by_width(tokens)], axis=1
        )
        return candidates[:, np.argsort(candidates[0])]

    def _by_width(self, tokens: TokenSpans) -> Iterator[tuple[np.ndarray, ...]]:
        bitmap = self.words.value
        for width in self.widths:
            starts, hashes = tokens.shingles(width)
            hashes = hashes.view(np.int64)
            bits = bitmap[hashes >> 12 & len(bitmap) - 1]
            hit_indices = np.flatnonzero(
                bits >> (hashes & 63) & bits >> (hashes >> 6 & 63) & 1
            )
            yield starts[hit_indices], np.full(len(hit_indices), width), hashes[
                hit_indices
            ]


def _build_bloom_filter(shingles: DataFrame) -> _ShingleBloomFilter:
    num_shingles, widths = shingles.selectExpr("count(*)", "collect_set(width)").first()
    bitmap_size = min(
        1 << (num_shingles * _BLOOM_WORDS_PER_SHINGLE).bit_length(), _MAX_BLOOM_WORDS
    )
    bitmask_expr = (
        "shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shingle >> 6 & 63))"
    )
    indexed_df = add_columns(shingles, word=f"shingle >> 12 & {bitmap_size - 1}")
    indices, bitmasks = to_numpy(
        aggregate_by(indexed_df, ["word"], bits=f"bit_or({bitmask_expr})")
    )
    bitmap = np.zeros(bitmap_size, np.int64)
    bitmap[indices] = bitmasks
    return _ShingleBloomFilter(
        shingles.sparkSession.sparkContext.broadcast(bitmap), widths
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, max_mismatches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows with their words and shingles, and a window-to-item mapping."""

    def tokenize_items(texts: TextBatch) -> Results:
        tokens = _tokenize(texts)
        widths = np.minimum(tokens.counts, shingle_words)
        hashes = np.zeros(len(tokens), np.uint64)
        for width in range(1, shingle_words + 1):
            starts, shingles = tokens.shingles(width)
            matches_width = widths[tokens.owners[starts]] == width
            hashes[starts[matches_width]] = shingles[matches_width]
        strings = tokens.strings(np.arange(len(tokens)))
        return {
            "all_words": pa.LargeListArray.from_arrays(tokens.offsets, strings),
            "all_shingles": pa.LargeListArray.from_arrays(
                tokens.offsets, hashes.view(np.int64)
            ),
            "width": widths,
        }

    schema = "all_words array<string>, all_shingles array<long>, width int"
    tokenized_df = add_text_columns(
        benchmark.select("item_id", "text"), tokenize_items, schema
    ).filter("width > 0")
    length_expr = f"least(size(all_words), {window_words})"
    windows_expr = f"""transform(sequence(1, size(all_words) - {length_expr} + 1), first -> struct(
        slice(all_words, first, {length_expr}) AS words,
        slice(all_shingles, first, {length_expr} - width + 1) AS shingles))"""
    item_windows = tokenized_df.selectExpr(
        "item_id", "width", f"inline({windows_expr})"
    )
    item_windows = materialize(
        add_columns(
            item_windows, window="unhex(sha2(array_join(words, ' '), 224))"
        ).distinct()
    )
    mismatch_limit_expr = (
        f"int(least({max_mismatches}, (size(shingles) - 1) DIV width))"
    )
    windows = add_columns(
        item_windows.drop("item_id").distinct(), mismatches=mismatch_limit_expr
    )
    return materialize(windows), item_windows.select("window", "item_id")


def _select_prefix_shingles(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each window's rarest shingles and their offsets, enough that any match contains one."""
    window_shingles = windows.selectExpr(
        "*", "posexplode(shingles) AS (offset, shingle)"
    ).drop("shingles")
    bloom_filter = _build_bloom_filter(window_shingles)

    def filter_shingles(texts: TextBatch) -> Results:
        tokens = _tokenize(texts)
        starts, _, hashes = bloom_filter.passing(tokens)
        return {
            "found": build_list_array(tokens.owners[starts], len(texts), shingle=hashes)
        }

    doc_shingles = add_text_columns(
        docs.select("text"), filter_shingles, "found array<struct<shingle: long>>"
    )
    frequencies = aggregate_by(
        doc_shingles.selectExpr("inline(found)"), ["shingle"], uses="count(*)"
    )
    ranked_df = add_columns(
        window_shingles.join(frequencies, "shingle", "left"),
        rarity="row_number() OVER (PARTITION BY window ORDER BY uses NULLS FIRST, shingle, offset)",
    )
    return ranked_df.filter("rarity <= mismatches * width + 1").drop("uses", "rarity")


def _find_candidate_shingles(
    docs: DataFrame, bloom_filter: _ShingleBloomFilter, window_words: int
) -> DataFrame:
    """Return shingles that pass the Bloom filter, with the context any enclosing window could span."""

    def extract_candidates(texts: TextBatch) -> Results:
        tokens = _tokenize(texts)
        starts, widths, hashes = bloom_filter.passing(tokens)
        doc_indices = tokens.owners[starts]
        doc_offsets = tokens.offsets[doc_indices]
        context_starts = np.maximum(starts + widths - window_words, doc_offsets)
        context_lengths = (
            np.minimum(starts + window_words, tokens.offsets[doc_indices + 1])
            - context_starts
        )
        context = tokens.strings(concat_ranges(context_starts, context_lengths))
        candidates = build_list_array(
            doc_indices,
            len(texts),
            shingle=hashes,
            probe_width=widths,
            position=starts - doc_offsets,
            context_start=context_starts - doc_offsets,
            context=pa.LargeListArray.from_arrays(
                lengths_to_offsets(context_lengths), context
            ),
        )
        return {"n_words": tokens.counts, "found": candidates}

    schema = """n_words int, found array<struct<shingle: long, probe_width: int, position: int,
                                                context_start: int, context: array<string>>>"""
    candidates_df = add_text_columns(
        docs.selectExpr(f"{ROW_KEY} AS row_key", "text"), extract_candidates, schema
    )
    return candidates_df.selectExpr("row_key", "n_words", "inline(found)")


def _tokenize(texts: TextBatch) -> TokenSpans:
    return TextBatch.of(pc.ascii_lower(texts.strings)).tokens(LOWER_ALPHANUMERIC)
