"""Dependency, inventory and data quality queries across all mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.operators import dependencies, inventory, quality, similarity
from fieldtrail.plans import reports
from fieldtrail.queries.data_folder import DataFolder, create_workspace
from fieldtrail.runtime.scratch import materialize


def map_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of mappings in which one reads columns that the other writes."""
    return dependencies.map_dependencies(
        DataFolder(spark, data_dir).current_documents()
    )


def map_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mappings into load waves so that each runs after its upstream dependencies."""
    return dependencies.map_load_order(_materialize_current_documents(spark, data_dir))


def similar_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate mappings, which reference almost the same physical columns."""
    return similarity.find_similar_mappings(
        DataFolder(spark, data_dir).current_documents()
    )


def duplicate_mapping_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each mapping to a group of duplicates that reference the same physical columns."""
    return similarity.group_duplicate_mappings(
        DataFolder(spark, data_dir).current_documents()
    )


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all physical columns referenced by mappings, flagging data type conflicts."""
    messages_path = DataFolder(spark, data_dir).messages_path
    return reports.write_column_catalog(spark, messages_path, create_workspace(spark))


def connection_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each connection's usage, to help plan a server migration or decommissioning."""
    return inventory.summarize_connection_usage(
        DataFolder(spark, data_dir).current_documents()
    )


def approx_distinct_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct columns referenced, per project and day and in total."""
    messages_path = DataFolder(spark, data_dir).messages_path
    sketches = reports.write_column_sketches(
        spark, messages_path, create_workspace(spark)
    )
    return inventory.rollup_distinct_columns(sketches)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between saving a mapping and its arrival on the topic."""
    return inventory.estimate_lag_quantiles(DataFolder(spark, data_dir).documents())


def document_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors in each document that cause lineage to be silently dropped."""
    messages_path = DataFolder(spark, data_dir).messages_path
    return reports.write_findings(spark, messages_path, create_workspace(spark))


def lineage_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that produce no column lineage, with the reason for each."""
    return quality.find_lineage_breaks(_materialize_current_documents(spark, data_dir))


def unfed_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target columns with no real upstream source, plus names that differ only in case."""
    return quality.find_unfed_target_columns(
        _materialize_current_documents(spark, data_dir)
    )


def lineage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per project, how much of its mappings' output is covered by lineage."""
    return quality.compute_lineage_coverage(
        _materialize_current_documents(spark, data_dir)
    )


def _materialize_current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the current documents, so that repeated reads do not parse them again."""
    return materialize(DataFolder(spark, data_dir).current_documents())
