"""Text quality classification using regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed text features. Its covariance is shrunk towards the pooled
covariance and then towards its own diagonal (Friedman, "Regularized discriminant analysis", 1989).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldtrail.llm.arrays import sigmoid
from fieldtrail.llm.frames import Results, add_text_columns, assign
from fieldtrail.llm.sampling import LabelledSample
from fieldtrail.llm.text_counts import count_duplicate_tokens, compute_text_counts
from fieldtrail.llm.texts import NOT_WHITESPACE, TextBatch, byte_classes

_MIN_VARIANCE = 1e-3
"""Added to every variance so that a feature that was constant in training cannot dominate."""

_SMOOTHING_WORDS = 10
"""Pseudocount of plain words added to each text to stabilise ratio features for short texts."""
_PRIOR_WORD_LENGTH = 5

_UPPERCASE = byte_classes(rb"[A-Z]")
_DIGIT = byte_classes(rb"[0-9]")
_PUNCTUATION = byte_classes(rb"[!-/:-@\[-`{-~]")
_NEWLINE = byte_classes(rb"\n")


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitening`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class DiscriminantModel:
    """The prior log-odds of label 1, and the Gaussians for labels 0 and 1 if both were observed."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None = None

    def probability(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes is not None:
            negative, positive = self.classes
            log_odds += positive.log_density(features) - negative.log_density(features)
        return sigmoid(log_odds)


def fit_discriminant(
    sample: LabelledSample, pooling: float = 0.2, shrinkage: float = 0.1
) -> DiscriminantModel:
    """Fit the classifier to a sample labelled 0 (low quality) or 1 (high quality).

    Args:
        sample: Training data. Features are collected to the driver, but texts are not.
        pooling: Weight of the pooled covariance in each class's covariance.
        shrinkage: Weight of the diagonal in the final covariance.

    If either label has no examples, the model predicts the smoothed prior of label 1 for every text.
    """
    negative_count, positive_count = (
        sample.label_counts.get(label, 0) + 1 for label in (0, 1)
    )
    prior_log_odds = float(np.log(positive_count / negative_count))

    def featurize(texts: TextBatch) -> Results:
        features = extract_text_features(texts)
        return {
            "point": pa.FixedSizeListArray.from_arrays(
                features.ravel(), features.shape[1]
            )
        }

    features_df = add_text_columns(sample.examples, featurize, "point array<double>")
    table = features_df.select("doc_id", "label", "point").toArrow().sort_by("doc_id")
    labels = table["label"].to_numpy()
    if not np.isin((0, 1), labels).all():
        return DiscriminantModel(prior_log_odds)
    features = np.stack(table["point"].to_numpy())
    features_by_class = [features[labels == label] for label in (0, 1)]
    covariances = [np.cov(rows, rowvar=False, bias=True) for rows in features_by_class]
    pooled_cov = np.average(
        covariances, axis=0, weights=[len(rows) for rows in features_by_class]
    )

    def fit_gaussian(rows: np.ndarray, covariance: np.ndarray) -> Gaussian:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        diagonal = np.diag(shrinkage * np.diag(blended_cov) + _MIN_VARIANCE)
        return Gaussian.of(rows.mean(axis=0), (1 - shrinkage) * blended_cov + diagonal)

    return DiscriminantModel(
        prior_log_odds, tuple(map(fit_gaussian, features_by_class, covariances))
    )


def score_quality(
    docs: DataFrame, model: DiscriminantModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

    Scores use the full text and no other column, and require no shuffle. Null and empty texts have
    finite features and are scored normally.
    """

    def score_batch(texts: TextBatch) -> Results:
        return {"score": model.probability(extract_text_features(texts))}

    return assign(
        add_text_columns(docs, score_batch, "score double"),
        predicted=f"int(score >= {threshold}D)",
    )


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one feature row per text: log sizes, then arcsine square roots of ratios.

    Both transforms bring the features closer to a normal distribution.
    """
    tokens = texts.tokens(NOT_WHITESPACE)
    counts = compute_text_counts(tokens)
    smoothed_words = counts["n_words"] + _SMOOTHING_WORDS
    smoothed_chars = counts["word_chars"] + _SMOOTHING_WORDS * _PRIOR_WORD_LENGTH
    num_lines = texts.count(_NEWLINE) + 1
    size_features = [
        smoothed_words,
        smoothed_chars / smoothed_words,
        smoothed_words / num_lines,
    ]
    ratio_features = [
        counts["n_symbols"] / smoothed_chars,
        texts.count(_UPPERCASE) / smoothed_chars,
        texts.count(_DIGIT) / smoothed_chars,
        texts.count(_PUNCTUATION) / smoothed_chars,
        tokens.total(tokens.lengths <= 3) / smoothed_words,
        count_duplicate_tokens(tokens) / smoothed_words,
        counts["n_repeat_words"] / smoothed_words,
        counts["n_dup_lines"] / (num_lines + _SMOOTHING_WORDS),
    ]
    return np.concatenate((np.log(size_features), np.arcsin(np.sqrt(ratio_features)))).T
