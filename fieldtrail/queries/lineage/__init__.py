"""Queries that derive lineage from mapping documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.operators import (
    custom_sql,
    dependencies,
    derivations,
    formulas,
    lineage,
)
from fieldtrail.queries.data_folder import DataFolder, create_workspace
from fieldtrail.runtime.scratch import materialize


def transformation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every resolved link with the layer, table and connection of both endpoints."""
    return lineage.build_transformation_lineage(DataFolder(spark, data_dir).documents())


def source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical columns on the source side of each document's links."""
    return lineage.get_source_columns(DataFolder(spark, data_dir).documents())


def target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical columns on the target side of each document's links."""
    return lineage.get_target_columns(DataFolder(spark, data_dir).documents())


def lineage_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows across a link between physical fields with the same name."""
    return _get_flows_for_rule(spark, data_dir, "name_match")


def lineage_into_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows from a transformation's physical fields into its linked expression."""
    return _get_flows_for_rule(spark, data_dir, "into_expression")


def lineage_out_of_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows from an expression to each physical field of its downstream transformation."""
    return _get_flows_for_rule(spark, data_dir, "out_of_expression")


def lineage_inside_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows from each expression port's formula to that port."""
    return _get_flows_for_rule(spark, data_dir, "inside_expression")


def lineage_manual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manually assigned flows from an expression column to a target field."""
    return _get_flows_for_rule(spark, data_dir, "manual")


def lineage_by_expression_class(
    spark: SparkSession, data_dir: str, class_id: str = "11"
) -> DataFrame:
    """Build current lineage, identifying expressions by class ID so renames do not break it."""
    current_documents = DataFolder(spark, data_dir).current_documents()
    return lineage.build_lineage_by_expression_class(current_documents, class_id)


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's table-level lineage, traced through filters, joiners and similar steps."""
    return dependencies.table_lineage(DataFolder(spark, data_dir).current_documents())


def expression_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns, ports, parameters and functions referenced by each current formula."""
    return formulas.expression_references(
        DataFolder(spark, data_dir).current_documents()
    )


def column_derivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each target column to the source columns it is transitively copied or computed from."""
    current_documents = materialize(DataFolder(spark, data_dir).current_documents())
    return derivations.column_derivations(current_documents)


def custom_sql_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each field of a custom SQL source to its underlying tables and columns."""
    return custom_sql.custom_sql_lineage(
        DataFolder(spark, data_dir).current_documents()
    )


def _get_flows_for_rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    documents = DataFolder(spark, data_dir).documents()
    return lineage.build_column_lineage(documents, [rule]).select(*lineage.FLOW_COLUMNS)
