"""Predefined reports that run each operator with standard parameters over a corpus directory.

The directory contains ``documents``, ``labels`` and ``benchmark`` as ``<table>.parquet``. Training
excludes a held-out fold of documents, so the reports also show how well the models generalise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.llm import recipes
from fieldtrail.llm.decontamination import find_contamination
from fieldtrail.llm.language_id import fit_language_model, identify_language
from fieldtrail.llm.line_dedup import dedup_lines
from fieldtrail.llm.quality_classifier import fit_discriminant, score_quality
from fieldtrail.llm.recipes import read_documents, read_table
from fieldtrail.llm.sampling import stratified_sample
from fieldtrail.llm.secret_samples import generate_labelled_strings
from fieldtrail.llm.simhash import find_near_duplicate_groups
from fieldtrail.llm.substring_dedup import remove_repeated_substrings
from fieldtrail.llm.toxicity import fit_toxicity, score_toxicity

# Maximum number of training documents per label for each model.
SECRET_SAMPLE_SIZE = 2_000
TOXICITY_SAMPLE_SIZE = 20_000
QUALITY_SAMPLE_SIZE = 10_000
LANGUAGE_SAMPLE_SIZE = 1_000


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules."""
    evaluated = recipes.evaluate_quality(read_documents(spark, data_dir), data_dir)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of dropped boilerplate lines and a hash of the remaining text."""
    return dedup_lines(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and number of significant passages."""
    docs = read_documents(spark, data_dir)
    held_out_expr = _in_fold(2, of=4)
    labels = _training_labels(
        read_table(spark, data_dir, "labels"), "toxic", held_out_expr
    )
    model = fit_toxicity(stratified_sample(docs, labels, TOXICITY_SAMPLE_SIZE))
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        "score",
        "predicted",
        "size(passages) AS n_passages",
    )


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and its word count in the mix."""
    return recipes.mix(read_documents(spark, data_dir)).ledger()


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ',')"
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
    )


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality classifier score and predicted label."""
    docs = read_documents(spark, data_dir)
    held_out_expr = _in_fold(0, of=5)
    labels = _training_labels(
        read_table(spark, data_dir, "labels"), "quality", held_out_expr
    )
    model = fit_discriminant(stratified_sample(docs, labels, QUALITY_SAMPLE_SIZE))
    scored = score_quality(docs, model)
    return scored.selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "score", "predicted"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def repeated_substring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate earlier text, and a hash of the rest."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and confidence score."""
    docs = read_documents(spark, data_dir)
    held_out_expr = _in_fold(2, of=4)
    labels = _training_labels(docs, "lang", held_out_expr)
    model = fit_language_model(stratified_sample(docs, labels, LANGUAGE_SAMPLE_SIZE))
    predictions = identify_language(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(string(doc_id)) % {of} <=> {fold})"


def _training_labels(df: DataFrame, label_column: str, held_out_expr: str) -> DataFrame:
    return df.filter(f"NOT {held_out_expr}").selectExpr(
        "doc_id", f"{label_column} AS label"
    )
