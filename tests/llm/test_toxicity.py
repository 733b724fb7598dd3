"""Tests for toxic passage detection. The toxic words are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtrail.llm.sampling import stratified_sample
from fieldtrail.llm.toxicity import (
    fit_gumbel,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)

TOXIC_WORDS = ["grox", "éblart", "snerk", "fozzle"]


def generate_doc_text(doc_id: int) -> str:
    """Generate a document's text, inserting three toxic words into every fourth document."""
    words = generate_text(doc_id, 40 + doc_id % 150).split()
    rng = random.Random(doc_id)
    for word in rng.choices(TOXIC_WORDS, k=0 if doc_id % 4 else 3):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(doc_id, generate_doc_text(doc_id)) for doc_id in range(800)]
    )


@pytest.fixture(scope="module")
def model(corpus):
    labels = corpus.filter("doc_id < 500").selectExpr(
        "doc_id", "int(doc_id % 4 = 0) AS label"
    )
    return fit_toxicity(stratified_sample(corpus, labels, 300))


def brute_force_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[list[int]]:
    """Pick the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(i, j) for i in range(start, end) for j in range(i + 1, end + 1)]
    total, _, i, j = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    return [
        *brute_force_maximal_segments(scores, start, i),
        [i, j - 1, total],
        *brute_force_maximal_segments(scores, j, end),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-6, 6), max_size=20), st.lists(st.integers(-6, 6), max_size=20)
)
def test_maximal_segments_match_brute_force(first, second):
    scores = first + second
    doc_indices = np.repeat([0, 3], [len(first), len(second)])
    expected = brute_force_maximal_segments(
        scores, 0, len(first)
    ) + brute_force_maximal_segments(scores, len(first), len(scores))
    assert (
        find_maximal_segments(np.array(scores, np.int64), doc_indices).T.tolist()
        == expected
    )


def test_fit_gumbel_recovers_distribution_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(10, 5000, 20_000)
    maxima = np.maximum(rng.gumbel(np.log(0.002 * lengths) / 1.5, 1 / 1.5), 0)
    assert fit_gumbel(maxima, lengths) == pytest.approx((0.002, 1.5), rel=0.06)


def test_classifies_held_out_documents(corpus, model):
    scored = score_toxicity(corpus.filter("doc_id >= 500"), model).collect()
    assert sum(row.predicted == (row.doc_id % 4 == 0) for row in scored) >= 297


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grox snerk, fozzle", "ÉBLART grox snerk"]
    text = f"{generate_text(1, 30_000, 'cc')} {passages[0]} {generate_text(2, 30_000)} {passages[1]}"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.predicted == 1


def test_edge_case_rows_are_not_flagged(spark, model):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "score", "passages", "n_tokens"
    )
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(edge_case_rows())
    assert all(0 <= row.score < 0.3 and row.predicted == 0 for row in scored)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("given", [[], [(1, 0), (2, 0), (3, None), (None, 1)]])
def test_flags_nothing_without_toxic_labels(spark, corpus, given):
    labels = table(spark, given, doc_id=pa.int64(), label=pa.int32())
    scored = score_toxicity(corpus, fit_toxicity(stratified_sample(corpus, labels, 10)))
    assert {row.predicted for row in scored.collect()} == {0}
