"""Downweight heavily duplicated texts so that they do not dominate corpus statistics.

Each text gets a MinHash signature over its shingles, so exact and near duplicates share most of
their MinHash values. Texts that share an overly frequent MinHash form a *duplicate cluster*. Every
text is still counted, but the total weight of each cluster is capped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fieldtrail.llm.arrays import GOLDEN_RATIO_64, build_list_array, group_start_mask
from fieldtrail.llm.frames import Results, add_text_columns, to_numpy
from fieldtrail.llm.texts import TextBatch, TokenSpans

_SHINGLE_TOKENS = 5
_NUM_MINHASHES = 8
_MIN_MATCHING_MINHASHES = 3
"""Frequent MinHashes required to downweight a text. One shared line rarely produces this many."""


@dataclass(frozen=True)
class DuplicateWeights:
    """Sorted frequent MinHash values (``marks``) and the ``weights`` of texts that have them."""

    marks: np.ndarray
    weights: np.ndarray

    def weigh(self, tokens: TokenSpans) -> np.ndarray:
        """Return each text's weight; 1 if it is in no cluster or is shorter than a shingle."""
        weights = np.ones(len(tokens.texts))
        if len(self.marks):
            text_indices, signatures = _minhash_signatures(tokens)
            positions = np.searchsorted(self.marks, signatures) % len(self.marks)
            minhash_weights = np.where(
                self.marks[positions] == signatures, self.weights[positions], 1.0
            )
            weights[text_indices] = np.sort(minhash_weights)[
                :, _MIN_MATCHING_MINHASHES - 1
            ]
        return weights


NO_DUPLICATE_WEIGHTS = DuplicateWeights(np.empty(0, np.int64), np.empty(0))


def fit_duplicate_weights(
    docs: DataFrame, token_classes: bytes, max_share: float
) -> DuplicateWeights:
    """Fit weights that cap each cluster at ``max_share`` of the rows, or one row if that is larger.

    Each row has eight MinHashes, so fewer than ``8 / max_share`` can be frequent, regardless of the
    row count. Weights are powers of two, so their sums do not depend on summation order.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1.")

    def compute_minhashes(texts: TextBatch) -> Results:
        text_indices, signatures = _minhash_signatures(texts.tokens(token_classes))
        return {
            "marks": build_list_array(
                np.repeat(text_indices, _NUM_MINHASHES),
                len(texts),
                mark=signatures.ravel(),
            )
        }

    max_count = max(max_share * docs.count(), 1.0)
    minhashes_df = add_text_columns(
        docs.select("text"), compute_minhashes, "marks array<struct<mark: long>>"
    )
    counts_df = minhashes_df.selectExpr("inline(marks)").groupBy("mark").count()
    minhashes, counts = to_numpy(counts_df.filter(f"count > {max_count}D"))
    order = np.argsort(minhashes)
    return DuplicateWeights(
        minhashes[order], 0.5 ** np.ceil(np.log2(counts[order] / max_count))
    )


def _minhash_signatures(tokens: TokenSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the texts with at least one shingle, and their MinHash signatures."""
    shingle_starts, hashes = tokens.shingles(_SHINGLE_TOKENS)
    text_indices = tokens.owners[shingle_starts]
    group_starts = np.flatnonzero(group_start_mask(text_indices))
    signatures = np.empty((len(group_starts), _NUM_MINHASHES), np.uint64)
    for permutation in range(_NUM_MINHASHES):
        hashes *= GOLDEN_RATIO_64
        signatures[:, permutation] = np.minimum.reduceat(hashes, group_starts)
    return text_indices[group_starts], signatures.view(np.int64)
