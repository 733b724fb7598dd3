"""Tests for the quality rules and quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from fieldtrail.llm.quality_classifier import Gaussian, fit_discriminant, score_quality
from fieldtrail.llm.quality_rules import (
    apply_quality_rules,
    count_ngrams,
    fit_log_ratios,
)
from fieldtrail.llm.sampling import stratified_sample
from tests.comparison import physical_plan
from tests.llm.brute_force import compute_quality_rule_counts
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_doc_text(doc_id: int) -> str:
    """Generate document text, using one of three low-quality variants for every fifth ID."""
    text = generate_text(doc_id, 60 + doc_id % 200)
    noisy_variants = [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
    ]
    return text if doc_id % 5 else noisy_variants[doc_id % 3]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, [(doc_id, generate_doc_text(doc_id)) for doc_id in range(600)]
    )


def test_rule_counts_match_reference(spark):
    rng, fragments = random.Random(3), [
        "a",
        "b",
        "é",
        "#<",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        " ",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(400)
    ] + edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "kept", "N_WORDS")
    actual = (
        apply_quality_rules(docs, np.zeros(8))
        .select("doc_id", *COUNT_COLUMNS, "kept")
        .collect()
    )
    expected_counts = [
        (doc_id, *compute_quality_rule_counts(text)) for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (*row, not row[-1]) for row in expected_counts
    )


def test_counts_all_unigrams_and_bigrams(spark):
    docs = documents(
        spark, [(1, "One two, three"), (2, "four"), (3, None), (2, "four")]
    )
    assert count_ngrams(docs, 64).sum() == (4 + 3) + 1 + 1


def test_rejects_documents_outside_target_distribution(corpus):
    ratios = fit_log_ratios(corpus.filter("doc_id % 5 = 1"), corpus)
    accepted_df = apply_quality_rules(corpus, ratios).filter("kept")
    assert {row.doc_id for row in accepted_df.collect()} == {
        i for i in range(600) if i % 5
    }
    assert physical_plan(accepted_df.select("doc_id")).count("ArrowEvalPython") == 1


def test_accepts_clean_duplicates_absent_from_target(spark, corpus):
    duplicates_df = documents(
        spark, [(1000 + n, generate_text("copied", 200)) for n in range(20)]
    )
    ratios = fit_log_ratios(
        corpus.filter("doc_id % 5 = 1"), corpus.union(duplicates_df)
    )
    assert all(row.kept for row in apply_quality_rules(duplicates_df, ratios).collect())


@pytest.mark.parametrize("changed_words", [0, 4])
def test_filtering_is_unchanged_when_a_third_of_corpus_is_duplicated(
    spark, corpus, changed_words
):
    def make_duplicate(seed: int) -> str:
        words = generate_text("copied", 200).split()
        for position in random.Random(seed).sample(range(200), changed_words):
            words[position] = generate_text((seed, position), 1)
        return " ".join(words)

    clean_rows = [(doc_id, make_duplicate(doc_id)) for doc_id in range(1000, 1350)]
    noisy_rows = [(doc_id, generate_doc_text(5)) for doc_id in range(2000, 2100)]
    target_df = corpus.filter("doc_id % 5 = 1")
    raw_df = corpus.union(documents(spark, clean_rows + noisy_rows))

    def get_accepted_ids(**options: float) -> set[int]:
        result_df = apply_quality_rules(
            raw_df, fit_log_ratios(target_df, raw_df, **options)
        )
        return {
            row.doc_id for row in result_df.filter("kept").select("doc_id").collect()
        }

    assert (
        get_accepted_ids() == {i for i in range(600) if i % 5} | dict(clean_rows).keys()
    )
    assert get_accepted_ids(max_copy_share=1).isdisjoint(dict(clean_rows))


def test_edge_case_log_ratios_are_independent_of_row_order_and_partitioning(
    spark, corpus
):
    rows = edge_case_rows() * 3
    ratios, reordered_ratios = (
        fit_log_ratios(
            corpus,
            with_conflicting_columns(documents(spark, input_rows, partitions), "marks"),
        )
        for input_rows, partitions in ((rows, 1), (rows[::-1], 7))
    )
    assert ratios.any() and np.array_equal(ratios, reordered_ratios)


def test_only_base_rules_apply_when_target_or_corpus_is_empty(spark, corpus):
    empty_df = documents(spark, [])
    assert not fit_log_ratios(empty_df, corpus).any()
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(corpus, empty_df)).collect() == []
    )


def test_log_density_matches_gaussian_formula_up_to_constant():
    rng = np.random.default_rng(0)
    factor, mean, points = (rng.normal(size=size) for size in ((4, 4), 4, (9, 4)))
    covariance = factor @ factor.T + np.eye(4)
    distances = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = -(distances + np.linalg.slogdet(covariance)[1]) / 2
    assert Gaussian.of(mean, covariance).log_density(points) == pytest.approx(expected)


def test_discriminant_classifies_held_out_documents_correctly(spark, corpus):
    labels = corpus.filter("doc_id < 400").selectExpr(
        "doc_id", "int(doc_id % 5 > 0) AS label"
    )
    model = fit_discriminant(stratified_sample(corpus, labels, 200))
    scored = score_quality(corpus.filter("doc_id >= 400"), model).collect()
    assert all(row.predicted == (row.doc_id % 5 > 0) for row in scored)

    edge_cases = score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows()), "score"), model
    ).collect()
    assert len(edge_cases) == len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in edge_cases
    )
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "given, expected", [([], 0.5), ([(1, 1), (2, 1), (3, None)], 0.75)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, corpus, given, expected
):
    labels = table(spark, given, doc_id=pa.int64(), label=pa.int32())
    scored_df = score_quality(
        corpus, fit_discriminant(stratified_sample(corpus, labels, 10))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 600)


def test_stratified_sample_is_bounded_deterministic_and_preserves_rare_labels(corpus):
    labels = corpus.selectExpr("doc_id", "int(doc_id < 10) AS label")
    sample = stratified_sample(corpus, labels, 50)
    sampled_rows = sort_rows(sample.examples.select("doc_id", "label").collect())
    assert sample.label_counts == {0: 590, 1: 10}
    assert (
        35 <= len(sampled_rows) <= 100 and sum(label for _, label in sampled_rows) == 10
    )
    second_sample = stratified_sample(corpus.union(corpus), labels.repartition(5), 50)
    assert (
        sort_rows(second_sample.examples.select("doc_id", "label").collect())
        == sampled_rows
    )
