"""Build a shuffled training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the labels
and the benchmark. Stages ignore extra columns and return an empty DataFrame for empty input. Null
texts are treated as empty, and nulls in other columns pass through. Each stage's output is written
as Parquet to the shared checkpoint directory and read back, so losing an executor never recomputes
an earlier stage.

Usage: ``spark-submit corpus_pipeline.py <corpus folder> <output folder>``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.llm import recipes
from fieldtrail.llm.decontamination import find_contamination
from fieldtrail.llm.frames import assign
from fieldtrail.llm.line_dedup import dedup_lines
from fieldtrail.llm.recipes import DOCUMENT_COLUMNS, read_documents, read_table
from fieldtrail.llm.simhash import drop_near_duplicates
from fieldtrail.runtime.scratch import release_scratch_tables, materialize_step
from fieldtrail.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Keeps duplicates."""
    evaluated_df = recipes.evaluate_quality(docs.select(DOCUMENT_COLUMNS), sf_dir)
    return evaluated_df.filter("kept").select(DOCUMENT_COLUMNS)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``. Rows whose text becomes empty are kept."""
    deduped_df = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    updated_df = assign(deduped_df, n_chars="IF(n_dropped > 0, length(text), n_chars)")
    return updated_df.select(DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group. Empty texts form one group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Texts with no words are never flagged."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(docs.select(DOCUMENT_COLUMNS), benchmark_df)
    return flagged_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def mix_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, shuffled within its ``shard``.

    Texts with no words are dropped.
    """
    mixed_df = recipes.mix(docs.select(DOCUMENT_COLUMNS)).documents()
    return assign(mixed_df, n_chars="IF(is_cut, length(text), n_chars)")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Once a stage is materialized, its scratch tables and the previous stage's output are released.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        release_scratch_tables(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    mix = run(build_session("corpus-pipeline"), arguments.corpus_folder)
    in_order = mix.repartition("shard").sortWithinPartitions("shard", "place")
    in_order.write.partitionBy("shard").parquet(arguments.output_folder)
