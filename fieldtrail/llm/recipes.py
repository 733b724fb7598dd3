"""Corpus table readers and settings shared by the reports and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from fieldtrail.llm.quality_rules import apply_quality_rules, fit_log_ratios
from fieldtrail.llm.sampling import stratified_sample
from fieldtrail.operators.relational import spread

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SOURCE_WEIGHTS = (5, 2, 1)
TRUSTED_SAMPLE_SIZE = 20_000
"""Maximum number of documents labelled high quality to sample for the trusted target corpus."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is one small file."""
    return spread(read_table(spark, data_dir, "documents"))


def evaluate_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Apply the quality rules, using documents labelled high quality as the trusted corpus."""
    positive_labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        "quality = 1"
    )
    trusted = stratified_sample(
        docs,
        positive_labels.selectExpr("doc_id", "quality AS label"),
        TRUSTED_SAMPLE_SIZE,
    )
    return apply_quality_rules(docs, fit_log_ratios(trusted.examples, docs))


def mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the total word count, assigning `SOURCE_WEIGHTS` round-robin."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )
