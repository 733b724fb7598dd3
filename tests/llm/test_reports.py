"""Integration tests for the reports and the pipeline on the sample corpus."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fieldtrail.llm import queries
from fieldtrail.llm.recipes import DOCUMENT_COLUMNS, read_documents
from fieldtrail.runtime.scratch import materialize
from tests.llm import brute_force
from tests.llm.brute_force import digest
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    with_conflicting_columns,
)


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def rows(data_dir):
    return read(data_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def items(data_dir):
    return read(data_dir, "benchmark", "item_id", "text")


def test_quality_rule_report(spark, data_dir, rows):
    report = queries.quality_rule_report(spark, data_dir).collect()
    expected = [
        (doc_id, *brute_force.compute_quality_rule_counts(text))
        for doc_id, text in rows
    ]
    assert sort_rows(row[:7] for row in report) == sort_rows(expected)
    labels = dict(read(data_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in report if not row.base_failed
    )
    assert confusion_matrix[1, True] > 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_line_dedup_report(spark, data_dir, rows):
    deduped_rows = brute_force.remove_frequent_lines(rows, rows)
    expected = [(*row[:3], digest(row[3] or "")) for row in deduped_rows]
    assert sort_rows(queries.line_dedup_report(spark, data_dir).collect()) == sort_rows(
        expected
    )


def test_contamination_report(spark, data_dir, rows, items):
    expected = [
        (*counts, len(ids), digest(",".join(sorted(map(str, ids)))), contaminated)
        for *counts, ids, contaminated in brute_force.compute_contamination(rows, items)
    ]
    assert sort_rows(
        queries.contamination_report(spark, data_dir).collect()
    ) == sort_rows(expected)


def test_near_duplicate_report(spark, data_dir, rows):
    report = queries.near_duplicate_report(spark, data_dir)
    assert sort_rows(report.collect()) == sort_rows(
        brute_force.find_near_duplicates(rows)
    )


def test_repeated_substring_report(spark, data_dir, rows):
    expected = [
        (*row[:4], digest(row[4]))
        for row in brute_force.remove_repeated_spans(rows, 100)
    ]
    report = queries.repeated_substring_report(spark, data_dir)
    assert sort_rows(report.collect()) == sort_rows(expected)


def test_mixing_report(spark, data_dir, rows):
    report = queries.mixing_report(spark, data_dir).collect()
    sampled_words = Counter()
    for row in report:
        sampled_words[row.source] += row.taken
    total_words = sum(
        len(brute_force.WORD_PATTERN.findall(text or "")) for _, text in rows
    )
    assert len(report) == len(rows)
    assert sampled_words.total() == pytest.approx(
        1.5 * total_words, abs=len(sampled_words)
    )
    assert all(abs(sampled_words[row.source] - row.target) <= 0.5 for row in report)


@pytest.mark.parametrize(
    "report, truth, prediction, fold, least_accuracy",
    [
        (
            queries.toxicity_report,
            ("labels", "doc_id", "toxic"),
            "predicted",
            (4, 2),
            0.93,
        ),
        (
            queries.quality_score_report,
            ("labels", "doc_id", "quality"),
            "predicted",
            (5, 0),
            0.93,
        ),
        (
            queries.language_report,
            ("documents", "doc_id", "lang"),
            "lang_pred",
            (4, 2),
            0.97,
        ),
    ],
)
def test_held_out_accuracy(
    spark, data_dir, rows, report, truth, prediction, fold, least_accuracy
):
    scored = report(spark, data_dir).collect()
    labels = dict(read(data_dir, *truth))
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % fold[0] == fold[1])
        for row in scored
    )
    eval_rows = [
        row for row in scored if row.held_out and labels.get(row.doc_id) is not None
    ]
    n_correct = sum(row[prediction] == labels[row.doc_id] for row in eval_rows)
    assert n_correct >= least_accuracy * len(eval_rows)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    labels = read(data_dir, "labels", "doc_id", "toxic")
    modified_labels = [
        1 if crc32(b"%d" % doc_id) % 4 == 2 else toxic for doc_id, toxic in labels
    ]
    ids = [doc_id for doc_id, _ in labels]
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": modified_labels}), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores_before, scores_after = (
        dict(
            queries.toxicity_report(spark, input_dir)
            .select("doc_id", "score")
            .collect()
        )
        for input_dir in (data_dir, str(tmp_path))
    )
    assert scores_after == pytest.approx(scores_before)


def test_each_stage_processes_previous_stage_output(spark, data_dir, items):
    docs = read_documents(spark, data_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(sort_rows(docs.select("doc_id", "text").collect()))
    filtered, line_deduped, doc_deduped, decontaminated, mixed = stage_outputs

    accepted_rows = (
        queries.quality_rule_report(spark, data_dir).filter("kept").collect()
    )
    assert sorted(row[0] for row in filtered) == sorted(
        row.doc_id for row in accepted_rows
    )
    expected_line_deduped = brute_force.remove_frequent_lines(filtered, filtered)
    assert line_deduped == sort_rows((row[0], row[3]) for row in expected_line_deduped)
    canonical_ids = {row[2] for row in brute_force.find_near_duplicates(line_deduped)}
    assert doc_deduped == [row for row in line_deduped if row[0] in canonical_ids]
    contaminated_ids = {
        row[0]
        for row in brute_force.compute_contamination(doc_deduped, items)
        if row[-1]
    }
    assert contaminated_ids and decontaminated == [
        row for row in doc_deduped if row[0] not in contaminated_ids
    ]
    assert {row[0] for row in mixed} <= {row[0] for row in decontaminated} and len(
        mixed
    ) > len(decontaminated)


@pytest.mark.parametrize(
    "given, survivors", [([], set()), (edge_case_rows(), {905, 906, None, 2**40})]
)
def test_pipeline_handles_empty_and_edge_case_inputs(spark, tmp_path, given, survivors):
    null_columns = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    docs = with_conflicting_columns(
        documents(spark, given).selectExpr("*", *null_columns), "kept", "shard"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    benchmark = documents(spark, [(None, None)]).toDF("item_id", "text")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == survivors
