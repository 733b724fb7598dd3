"""Per-text word, symbol and repetition counts, used by both quality filters."""

from __future__ import annotations

import numpy as np

from fieldtrail.llm.arrays import GOLDEN_RATIO_64, group_start_mask
from fieldtrail.llm.texts import TokenSpans, byte_classes

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_REPEAT_NGRAM_SIZE = 3
_FIRST_BYTE_OF_WORD_CHARACTER = byte_classes(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = byte_classes(rb"[#*$%&|<>]")
_NOT_NEWLINE = byte_classes(rb"[^\n]")


def compute_text_counts(words: TokenSpans) -> dict[str, np.ndarray]:
    """Compute the `COUNTS_SCHEMA` columns. A text's lines and n-grams compare by 64-bit hash."""
    lines = words.texts.tokens(_NOT_NEWLINE)
    first_word, next_word = np.searchsorted(words.starts, (lines.starts, lines.ends))
    non_blank_lines = lines[first_word < next_word]
    return {
        "n_words": words.counts,
        "word_chars": words.texts.count(_FIRST_BYTE_OF_WORD_CHARACTER),
        "n_symbols": words.texts.count(_SYMBOL),
        "n_dup_lines": count_duplicate_tokens(non_blank_lines),
        "n_repeat_words": _count_in_repeated_windows(words),
    }


def count_duplicate_tokens(tokens: TokenSpans) -> np.ndarray:
    """Count the tokens in each text that duplicate an earlier token of the same text."""
    order, is_group_start = _sort_within_texts(tokens.hashes, tokens.owners)
    return np.bincount(
        tokens.owners[order[~is_group_start]], minlength=len(tokens.texts)
    )


def _count_in_repeated_windows(words: TokenSpans) -> np.ndarray:
    ngram_starts, hashes = words.shingles(_REPEAT_NGRAM_SIZE)
    order, is_group_start = _sort_within_texts(hashes, words.owners[ngram_starts])
    duplicates = np.flatnonzero(~is_group_start)
    repeated_starts = ngram_starts[order[np.concatenate((duplicates - 1, duplicates))]]
    is_covered = np.zeros(len(words), bool)
    is_covered[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return words.total(is_covered)


def _sort_within_texts(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal hashes of the same text, and a mask of group starts."""
    keys = hashes + text_indices.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    return order, group_start_mask(keys[order])
