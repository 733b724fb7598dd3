"""Tests for the byte-level GRU and the language identifier built on it."""

from __future__ import annotations

import numpy as np
import pytest

from fieldtrail.llm.byte_gru import PAD_TOKEN, ByteGru
from fieldtrail.llm.language_id import fit_language_model, identify_language
from fieldtrail.llm.sampling import stratified_sample
from tests.llm.corpora import (
    SYLLABLES,
    edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = sorted(SYLLABLES)
LABEL_EXPR = f"array{tuple(LANGUAGES)}[int(doc_id % 3)] AS label"


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(i, generate_text(i, 5 + i % 60, LANGUAGES[i % 3])) for i in range(450)]
    )


def fit(corpus):
    labels = corpus.filter("doc_id < 300").selectExpr("doc_id", LABEL_EXPR)
    return fit_language_model(stratified_sample(corpus, labels, 80), steps=80)


@pytest.fixture(scope="module")
def model(corpus):
    return fit(corpus)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(array.astype(np.float64) for array in ByteGru.random(3, 4, rng))
    )
    windows = rng.integers(97, 101, (7, 5))
    labels = rng.integers(3, size=5)
    windows[4:, 0] = PAD_TOKEN

    def compute_loss() -> float:
        true_class_probs = network.probabilities(windows)[:, labels, np.arange(5)]
        return -np.log(true_class_probs[windows != PAD_TOKEN]).mean()

    for weights, gradient in zip(network, network.gradient(windows, labels)):
        delta = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_predicts_language_of_held_out_documents(corpus, model):
    predictions = identify_language(corpus.filter("doc_id >= 300"), model).collect()
    assert all(
        row.lang_pred == LANGUAGES[row.doc_id % 3] and row.score > 0.5
        for row in predictions
    )


def test_training_is_deterministic(corpus, model):
    assert all(map(np.array_equal, fit(corpus.repartition(5)).network, model.network))


def test_pools_predictions_over_entire_text(spark, model):
    text = generate_text(1, 20_000, "bb") + " " + generate_text(2, 60_000, "cc")
    [row] = identify_language(documents(spark, [(1, text)]), model).collect()
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.75, abs=0.05))


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 3 = 15 😀"), (2, "語")]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    predictions = identify_language(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("learned, expected", [("false", "und"), ("doc_id = 1", "bb")])
def test_prediction_is_constant_with_fewer_than_two_languages(
    corpus, learned, expected
):
    labels = corpus.filter(learned).selectExpr("doc_id", LABEL_EXPR)
    model = fit_language_model(stratified_sample(corpus, labels, 10))
    assert {row.lang_pred for row in identify_language(corpus, model).collect()} == {
        expected
    }
