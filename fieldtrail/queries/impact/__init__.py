"""Graph traversal queries: column origins, impact analysis, cycles and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.operators import flows, impact, structure
from fieldtrail.queries.data_folder import DataFolder
from fieldtrail.runtime.scratch import materialize


def physical_column_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct flows between physical columns, collapsing intermediate ports."""
    return flows.physical_column_flows(DataFolder(spark, data_dir).graph())


def truncation_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows that keep their data type but reduce precision or scale."""
    return flows.truncation_risks(DataFolder(spark, data_dir).graph())


def type_conversion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize type conversions between providers to distinguish common from rare ones."""
    return flows.type_conversion_matrix(DataFolder(spark, data_dir).graph())


def column_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each physical column back to its root source columns and formulas."""
    return impact.column_origins(DataFolder(spark, data_dir).graph())


def column_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns, tables and maps affected by a change to each physical column."""
    return impact.column_impact(DataFolder(spark, data_dir).graph())


def type_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns downstream of type changes in the documents and check if types still match."""
    data_folder = DataFolder(spark, data_dir)
    return impact.type_change_impact(data_folder.graph(), data_folder.documents())


def sensitive_column_spread(
    spark: SparkSession, data_dir: str, tag: str = "pii"
) -> DataFrame:
    """Return the columns read by tagged mappings and all columns downstream of them."""
    data_folder = DataFolder(spark, data_dir)
    return impact.trace_sensitive_columns(
        data_folder.graph(), materialize(data_folder.documents()), tag
    )


def approx_downstream_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices downstream of each vertex, at any depth."""
    return impact.approx_downstream_reach(DataFolder(spark, data_dir).graph())


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the graph's connected components, which can be migrated or audited separately."""
    return structure.lineage_components(DataFolder(spark, data_dir).graph())


def lineage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles, in which a column transitively depends on itself."""
    return structure.lineage_cycles(DataFolder(spark, data_dir).graph())


def column_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vertex by its downstream dependents, to prioritize protection and testing."""
    return structure.column_rank(DataFolder(spark, data_dir).graph())
