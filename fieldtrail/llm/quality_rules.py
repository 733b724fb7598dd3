"""Rule-based quality filtering: fixed heuristics, then similarity to a trusted corpus.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one
fitted to the trusted target and one to the raw corpus (Xie et al., "Data selection for language
models via importance resampling", 2023). It is normalised by the n-gram count and compared with a
threshold, so the result is deterministic and independent of text length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldtrail.llm.crowds import (
    NO_DUPLICATE_WEIGHTS,
    DuplicateWeights,
    fit_duplicate_weights,
)
from fieldtrail.llm.frames import (
    CLEAN_TEXT_EXPR,
    Results,
    add_text_columns,
    assign,
    to_numpy,
)
from fieldtrail.llm.text_counts import COUNTS_SCHEMA, compute_text_counts
from fieldtrail.llm.texts import NOT_WHITESPACE, TextBatch, TokenSpans, byte_classes

_WORD_OR_PUNCTUATION = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    num_buckets: int = 2**16,
    smoothing: float = 5.0,
    max_copy_share: float = 1e-4,
) -> np.ndarray:
    """Return the log ratio of target to raw probability per hash bucket, using all rows of both.

    ``smoothing`` is a pseudo-count per target bucket. The raw counts get one of the same relative
    weight, so a bucket with little evidence scores near 0, however small the target is. If either
    table has no tokens, every ratio is 0.

    The combined weight of a raw text's exact and near duplicates is capped at about
    ``max_copy_share`` of the raw rows, and the same weights apply to the target. This prevents a
    text from being rejected just for having many duplicates. A share of 1 weights all rows equally.
    """
    duplicate_weights = fit_duplicate_weights(raw, _WORD_OR_PUNCTUATION, max_copy_share)
    observed, raw_counts = (
        count_ngrams(docs, num_buckets, duplicate_weights) for docs in (target, raw)
    )
    if not raw_counts.any():
        return np.zeros(num_buckets)
    expected = raw_counts * (observed.sum() / raw_counts.sum())
    return np.log((observed + smoothing) / (expected + smoothing))


def count_ngrams(
    docs: DataFrame,
    num_buckets: int,
    duplicate_weights: DuplicateWeights = NO_DUPLICATE_WEIGHTS,
) -> np.ndarray:
    """Return weighted n-gram counts per hash bucket. A task shuffles at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets)
        for batch in batches:
            for _, texts in TextBatch.blocks(batch["text"]):
                tokens = texts.tokens(_WORD_OR_PUNCTUATION)
                text_indices, ngram_buckets = _hash_ngrams(tokens, num_buckets)
                counts += np.bincount(
                    ngram_buckets,
                    duplicate_weights.weigh(tokens)[text_indices],
                    num_buckets,
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "ngrams": counts[nonzero_buckets]}
        )

    partial_counts = docs.selectExpr(f"{CLEAN_TEXT_EXPR} AS text").mapInArrow(
        count_partition, "bucket long, ngrams double"
    )
    bucket_ids, totals = to_numpy(partial_counts.groupBy("bucket").sum("ngrams"))
    return np.bincount(bucket_ids, totals, num_buckets)


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_log_ratio: float = -0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add each document's counts, ``log_ratio``, ``base_failed`` and ``kept``.

    Words are separated by ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines that contain a
    word and duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more
    than once in the text). A document fails the base rules if it is too short or too repetitive. It
    is kept if it passes them and its mean log ratio per n-gram is at least ``min_log_ratio``.

    A null or empty text has all counts 0 and fails the length rule. Each row is evaluated
    independently on its full text, so ids and duplicate rows have no effect and no shuffle occurs.
    """

    def compute_metrics(texts: TextBatch) -> Results:
        text_indices, ngram_buckets = _hash_ngrams(
            texts.tokens(_WORD_OR_PUNCTUATION), len(log_ratios)
        )
        log_ratio_sums = np.bincount(
            text_indices, log_ratios[ngram_buckets], len(texts)
        )
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        counts = compute_text_counts(texts.tokens(NOT_WHITESPACE))
        return {**counts, "log_ratio": log_ratio_sums / np.maximum(ngram_counts, 1)}

    with_metrics = add_text_columns(
        docs, compute_metrics, f"{COUNTS_SCHEMA}, log_ratio double"
    )
    failed_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return assign(
        with_metrics,
        base_failed=failed_expr,
        kept=f"NOT ({failed_expr}) AND log_ratio >= {min_log_ratio}D",
    )


def _hash_ngrams(tokens: TokenSpans, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each unigram and bigram of words and punctuation."""
    bigram_starts, bigram_hashes = tokens.shingles(2)
    high_bits = np.concatenate((tokens.hashes, bigram_hashes)) >> np.uint64(32)
    text_indices = np.concatenate((tokens.owners, tokens.owners[bigram_starts]))
    return text_indices, (high_bits.view(np.int64) * num_buckets) >> 32
