"""Queries that parse and flatten mapping documents and extract their entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.operators import entities, free_form, nested
from fieldtrail.queries.data_folder import DataFolder, create_workspace


def flatten_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten tags, connections and links into one table, keeping rows with empty arrays."""
    nested_df = (
        DataFolder(spark, data_dir)
        .documents()
        .selectExpr(
            "message_id",
            "tags",
            "connections",
            "struct(struct(links) AS content) AS map",
        )
    )
    return nested.flatten_outer(nested_df)


def flatten_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten transformations, ports and tags into one table, dropping rows with empty arrays."""
    ports_sql = "transform(step.fields, port -> struct(port.name, port.expression))"
    nested_df = (
        DataFolder(spark, data_dir)
        .documents()
        .selectExpr(
            "message_id",
            f"""transform(transformations, step -> struct(step.ID, step.name, {ports_sql} AS fields))
            AS transformations""",
            "tags",
        )
    )
    return nested.flatten_inner(nested_df)


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten documents into dotted attribute names and values, so free-form keys are queryable."""
    return free_form.flatten_attributes(
        DataFolder(spark, data_dir).documents(keep_text=True)
    )


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between the transformations of each document."""
    return entities.links(DataFolder(spark, data_dir).documents())


def connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database and file connections defined in each document."""
    return entities.connections(DataFolder(spark, data_dir).documents())


def transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's transformations with their class and parent mapping."""
    return entities.transformations(DataFolder(spark, data_dir).documents())


def data_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transformation with the table, provider, connection and SQL it uses."""
    return entities.data_objects(DataFolder(spark, data_dir).documents())


def physical_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the native columns and types of each table that a document references."""
    return entities.physical_fields(DataFolder(spark, data_dir).documents())


def ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transformation's logical fields, with expressions and physical field ids."""
    return entities.ports(DataFolder(spark, data_dir).documents())


def port_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table from port id to port name and physical field id."""
    return entities.port_index(DataFolder(spark, data_dir).documents())


def manual_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manual field assignments, resolved to their target port and physical column."""
    return entities.manual_mappings(DataFolder(spark, data_dir).documents())
