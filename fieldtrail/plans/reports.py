"""Jobs that each publish one report table and return it, read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.operators import graph_audit, history, inventory, quality
from fieldtrail.operators.documents import current_documents
from fieldtrail.operators.graph import Graph
from fieldtrail.sources.inputs import read_documents
from fieldtrail.sources.tables import publish


def write_version_history(
    spark: SparkSession, messages_path: str, output_path: str
) -> DataFrame:
    """Write every version of every mapping with its validity period."""
    return publish(
        history.version_history(read_documents(spark, messages_path)), output_path
    )


def write_column_catalog(
    spark: SparkSession, messages_path: str, output_path: str
) -> DataFrame:
    """Write the catalog of physical columns referenced by current documents."""
    current_docs = current_documents(read_documents(spark, messages_path))
    return publish(inventory.column_catalog(current_docs), output_path)


def write_findings(
    spark: SparkSession, messages_path: str, output_path: str
) -> DataFrame:
    """Write the referential integrity errors found within each valid document."""
    return publish(
        quality.validate_documents(read_documents(spark, messages_path)), output_path
    )


def write_column_sketches(
    spark: SparkSession, messages_path: str, output_path: str
) -> DataFrame:
    """Write daily sketches for estimating the distinct column count over any date range."""
    documents = read_documents(spark, messages_path)
    return publish(inventory.build_daily_column_sketches(documents), output_path)


def write_crosswalk(stored_graph: Graph, output_path: str) -> DataFrame:
    """Write each stored vertex's GUID in the legacy concatenated format."""
    return publish(graph_audit.plain_guid_crosswalk(stored_graph.vertices), output_path)
