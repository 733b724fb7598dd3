"""Toxicity detection by finding passages with a statistically significant total word score.

Each word is scored by its log-odds of coming from a toxic document, under Dirichlet priors (Monroe,
Colaresi and Quinn, "Fightin' words", 2008). One linear scan finds all maximal passages (Ruzzo and
Tompa, 1999). In clean text the top passage score follows an extreme-value distribution (Karlin and
Altschul, 1990), which gives the significance of a passage for a text of that length. A short toxic
passage is therefore not diluted by a long text, and a long clean text is not flagged for its length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtrail.llm.arrays import build_list_array, sigmoid, group_start_mask
from fieldtrail.llm.frames import Results, add_text_columns, assign, to_numpy
from fieldtrail.llm.sampling import LabelledSample
from fieldtrail.llm.texts import LOWER_ALPHANUMERIC, TextBatch, TokenSpans
from fieldtrail.operators.relational import add_columns, aggregate_by
from fieldtrail.runtime.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

_SCORE_RESOLUTION = 2.0**-16
"""Scores are summed as integer multiples of this value, so results do not depend on batching."""

_FULL_SAMPLE_ROW = 2


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes and their scores, followed by the out-of-vocabulary score.

    Rows 0 and 1 of ``scores`` are leave-one-out scores for that label, so that a training example
    can be scored as if it were held out. Row 2 uses all examples.
    """

    words: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GumbelNullModel:
    """Null distribution of passage scores in clean text.

    The expected number of passages scoring at least ``s`` in a clean text of ``n`` words (the
    E-value) is ``rate * n * exp(-decay * s)``.
    """

    rate: float
    decay: float
    max_expected: float
    """A passage is significant if its E-value is below this threshold."""

    def surprise(self, score: str) -> str:
        """Return SQL for the negative log E-value of ``score``. Requires an ``n_tokens`` column."""
        return f"({self.decay}D * {score} - ln({self.rate}D * (n_tokens + 1)))"

    def significant(self) -> str:
        """Return SQL that filters ``passages`` to the significant entries."""
        threshold = -math.log(self.max_expected)
        return f"filter(passages, passage -> {self.surprise('passage.log_odds')} > {threshold}D)"

    def evidence(self) -> str:
        """Return SQL for the sum of the significant passages' negative log E-values, log-scaled.

        If no passage is significant, the top passage's negative log p-value replaces the sum.
        """
        total_surprise = f"""aggregate({self.significant()}, 0D,
                                 (total, passage) -> total + {self.surprise("passage.log_odds")})"""
        max_surprise = self.surprise("array_max(passages.log_odds)")
        return f"log1p(greatest({total_surprise}, -ln(-expm1(-exp(-{max_surprise})))))"


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the null model, and the logistic calibration from evidence to log-odds."""

    lexicon: Lexicon
    chance: GumbelNullModel
    intercept: float
    slope: float


def fit_toxicity(
    sample: LabelledSample,
    prior: float = 2.0,
    confidence: float = 1.0,
    word_penalty: float = 0.7,
    max_expected: float = 0.05,
    max_words: int = 500_000,
) -> ToxicityModel:
    """Fit the model to a sample whose labels are 0 (clean) and 1 (toxic).

    Args:
        sample: Labelled texts; duplicates count once. With fewer than two classes, every score is
            close to the smoothed fraction of toxic labels.
        prior: Pseudo-documents per word, split between the classes in proportion to their size.
        confidence: Number of standard errors by which a word's log-odds is shrunk towards 0.
        word_penalty: Subtracted from every word score, so that passages do not extend into
            neutral text.
        max_expected: E-value threshold for significance; see `GumbelNullModel`.
        max_words: Maximum vocabulary size. The most discriminative words are kept.
    """
    with scratch_scope():
        labelled = sample.examples.selectExpr("text", "int(label) AS label")
        examples = materialize(labelled.filter("label IN (0, 1)").distinct())
        lexicon = _fit_lexicon(examples, prior, confidence, word_penalty, max_words)
        with_passages = materialize(
            _find_passages(examples, lexicon, F.col("label")).drop("text")
        )
        max_score = "coalesce(array_max(passages.log_odds), 0D)"
        maxima = to_numpy(
            with_passages.filter("label = 0").selectExpr(max_score, "n_tokens + 1")
        )
        null_model = GumbelNullModel(*fit_gumbel(*maxima), max_expected)
        evidence, labels = to_numpy(
            with_passages.selectExpr(null_model.evidence(), "label")
        )
    class_counts = np.array([sample.label_counts.get(label, 0) for label in (0, 1)])
    class_weights = class_counts / np.maximum(np.bincount(labels, minlength=2), 1)
    return ToxicityModel(
        lexicon, null_model, *_fit_logistic(evidence, labels, class_weights[labels])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``n_tokens``, the significant ``passages``, ``score`` and ``predicted``.

    A passage has ``start`` and ``end`` (exclusive) in code points, and its summed ``log_odds``.
    ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at least
    ``threshold``. A null or empty text has no passages and gets the zero-evidence score. Each row
    is scored independently on its full text, so no shuffle is needed.
    """
    with_passages = _find_passages(docs, model.lexicon, F.lit(_FULL_SAMPLE_ROW))
    log_odds = f"{model.intercept}D + {model.slope}D * {model.chance.evidence()}"
    scored = assign(
        with_passages,
        score=f"1 / (1 + exp(-({log_odds})))",
        passages=model.chance.significant(),
    )
    return assign(scored, predicted=f"int(score >= {threshold}D)")


def find_maximal_segments(scores: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the first index, last index and sum of every maximal-scoring segment within a text.

    Only positive scores are visited, since a segment starts and ends with one. Each open segment
    points to the nearest earlier one that starts at a lower cumulative sum, which keeps the scan
    linear.
    """
    positive_indices = np.flatnonzero(scores > 0)
    gains = scores[positive_indices]
    # Lower the cumulative sum between texts by more than any segment can gain, so none spans two.
    highs = np.cumsum(scores)[positive_indices] - text_indices[positive_indices] * (
        gains.sum() + 1
    )
    segments: list[tuple[int, int, int, int, int]] = []
    for last, low, high in zip(
        positive_indices.tolist(), (highs - gains).tolist(), highs.tolist()
    ):
        first, link = last, len(segments) - 1
        while link >= 0:
            prev_first, _, prev_low, prev_high, prev_link = segments[link]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del segments[link:]
            link = prev_link
        segments.append((first, last, low, high, link))
    first_indices, last_indices, lows, highs, _ = (
        np.array(segments, np.int64).reshape(-1, 5).T
    )
    return np.stack((first_indices, last_indices, highs - lows))


def fit_gumbel(maxima: np.ndarray, lengths: np.ndarray) -> tuple[float, float]:
    """Estimate the rate and decay of `GumbelNullModel` by maximum likelihood.

    A maximum of 0 means that the text had no passage. One pseudo-observation is added, so that the
    fit exists even if no clean text had a passage.
    """
    maxima, lengths = np.append(maxima, 1.0), np.append(lengths, 100)
    num_observed = np.count_nonzero(maxima)
    decays = np.geomspace(0.05, 50, 400)
    rates = num_observed / np.array(
        [lengths @ np.exp(-decay * maxima) for decay in decays]
    )
    best = np.argmax(num_observed * np.log(decays * rates) - decays * maxima.sum())
    return float(rates[best]), float(decays[best])


def _fit_lexicon(
    examples: DataFrame,
    prior: float,
    confidence: float,
    word_penalty: float,
    max_words: int,
) -> Lexicon:
    def extract_distinct_words(texts: TextBatch) -> Results:
        words = _tokenize(texts)
        order = np.argsort(words.hashes, kind="stable")
        first_indices = np.sort(
            order[group_start_mask(words.hashes[order], words.owners[order])]
        )
        hashes = words.hashes[first_indices].view(np.int64)
        return {
            "words": build_list_array(
                words.owners[first_indices], len(texts), word=hashes
            )
        }

    tokenized = add_text_columns(
        examples, extract_distinct_words, "words array<struct<word: long>>"
    )
    occurrences = tokenized.selectExpr("label", "inline(words)")
    counts, toxic_rate = materialize_with_metric(
        aggregate_by(
            occurrences,
            ["word"],
            toxic="count_if(label = 1)",
            clean="count_if(label = 0)",
        ),
        "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5D)",
    )

    def log_odds_sql(toxic: str, clean: str) -> str:
        toxic = f"(greatest({toxic}, 0) + {prior * toxic_rate}D)"
        clean = f"(greatest({clean}, 0) + {prior * (1 - toxic_rate)}D)"
        estimate = f"ln({toxic} / {clean} * {(1 - toxic_rate) / toxic_rate}D)"
        std_error = f"sqrt(1 / {toxic} + 1 / {clean})"
        return f"sign({estimate}) * greatest(abs({estimate}) - {confidence}D * {std_error}, 0)"

    scored = add_columns(
        counts,
        without_clean=log_odds_sql("toxic", "clean - 1"),
        without_toxic=log_odds_sql("toxic - 1", "clean"),
        with_all=log_odds_sql("toxic", "clean"),
        weight="greatest(abs(without_clean), abs(without_toxic), abs(with_all))",
    )
    top_words = (
        scored.filter("weight > 0").orderBy(F.desc("weight"), "word").limit(max_words)
    )
    words, *scores = to_numpy(
        top_words.select("word", "without_clean", "without_toxic", "with_all")
    )
    order = np.argsort(words)
    scores = np.pad(np.array(scores)[:, order], ((0, 0), (0, 1))) - word_penalty
    return Lexicon(words[order], np.rint(scores / _SCORE_RESOLUTION).astype(np.int64))


def _find_passages(docs: DataFrame, lexicon: Lexicon, score_row: Column) -> DataFrame:
    """Add ``n_tokens`` and all maximal ``passages``, using row ``score_row`` of the lexicon."""
    padded_vocab = np.append(lexicon.words, 0)

    def scan_batch(texts: TextBatch, score_rows: pa.Array) -> Results:
        words = _tokenize(texts)
        hashes = words.hashes.view(np.int64)
        vocab_indices = np.searchsorted(lexicon.words, hashes)
        vocab_indices[padded_vocab[vocab_indices] != hashes] = len(lexicon.words)
        scores = lexicon.scores[score_rows.to_numpy()[words.owners], vocab_indices]
        first_indices, last_indices, sums = find_maximal_segments(scores, words.owners)
        text_indices = words.owners[first_indices]
        passages = build_list_array(
            text_indices,
            len(texts),
            start=words.texts.code_points(text_indices, words.starts[first_indices]),
            end=words.texts.code_points(text_indices, words.ends[last_indices]),
            log_odds=sums * _SCORE_RESOLUTION,
        )
        return {"n_tokens": words.counts, "passages": passages}

    schema = "n_tokens long, passages array<struct<start: long, end: long, log_odds: double>>"
    return add_text_columns(docs, scan_batch, schema, score_row)


def _tokenize(texts: TextBatch) -> TokenSpans:
    """Lowercase and tokenize. Arrow maps code points one-to-one, so their offsets are preserved."""
    return TextBatch.of(pc.utf8_lower(texts.strings)).tokens(LOWER_ALPHANUMERIC)


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method, under a weak prior that most texts are clean."""
    design = np.column_stack((np.ones(len(evidence)), evidence))
    prior_mean = np.array([-2.0, 0.0])
    prior_precision = 0.25
    coefs = prior_mean.copy()
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (labels - probs)) - prior_precision * (
            coefs - prior_mean
        )
        hessian = (design.T * (weights * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + prior_precision * np.eye(2), gradient)
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), float(coefs[1])
