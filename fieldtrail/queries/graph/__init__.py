"""Queries that build, merge and audit the lineage graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.operators import graph
from fieldtrail.operators.lineage import build_column_lineage
from fieldtrail.plans import reports
from fieldtrail.queries.data_folder import DataFolder, create_workspace
from fieldtrail.runtime.scratch import materialize

_VERTEX_COLUMNS = (
    "guid",
    "is_map",
    "is_visible",
    "object_type",
    "project_name",
    "map_name",
    "layer_name",
    "table_name",
    "column_name",
    *graph.TYPE_COLUMNS,
)


def endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's distinct lineage endpoints, covering every description of a vertex."""
    return graph.distinct_endpoints(
        build_column_lineage(DataFolder(spark, data_dir).documents())
    )


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vertices from the documents: one per port and one per physical column."""
    lineage = build_column_lineage(DataFolder(spark, data_dir).documents())
    return graph.build_vertices(lineage).select(*_VERTEX_COLUMNS)


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges from the documents, connecting maps through shared physical columns."""
    return graph.build_edges(
        build_column_lineage(DataFolder(spark, data_dir).documents())
    )


def new_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that merging the documents would insert into the stored graph."""
    incoming = materialize(vertices(spark, data_dir))
    return graph.find_new_vertices(DataFolder(spark, data_dir).graph(), incoming)


def new_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges that merging the documents would insert into the stored graph."""
    return graph.new_edges(
        DataFolder(spark, data_dir).graph(), materialize(edges(spark, data_dir))
    )


def plain_guid_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vertex to its legacy concatenated GUID, flagging collisions and missing GUIDs."""
    return reports.write_crosswalk(
        DataFolder(spark, data_dir).graph(), create_workspace(spark)
    )
