"""Extract entity tables from mapping documents.

Each entity is exploded from its own array, which avoids a cross product of sibling arrays, and
entries are deduplicated within the row. None of these operators triggers a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.functions.identity import connection_key
from fieldtrail.functions.lists import deduplicate_array, find_by_keys
from fieldtrail.functions.syntax import let
from fieldtrail.operators.relational import add_columns

_TRANSFORMATION_KEY = (
    "message_id",
    "map_id",
    "transformation.ID AS transformation_id",
    "transformation.name AS layer_name",
)


def links(documents: DataFrame) -> DataFrame:
    """Return the distinct links of each document, including unresolved ones."""
    return _explode_distinct(documents, "links", "link").selectExpr(
        "message_id",
        "map_id",
        "map_name",
        "map_path",
        "project_name",
        "link.ID AS link_id",
        "link.class AS link_class",
        "link.name AS link_name",
        "link.fromTransformation.ID AS from_id",
        "link.fromTransformation.class AS from_class",
        "link.fromGroup.ID AS from_group_id",
        "link.fromGroup.class AS from_group_class",
        "link.toTransformation.ID AS to_id",
        "link.toTransformation.class AS to_class",
        "link.toGroup.ID AS to_group_id",
        "link.toGroup.class AS to_group_class",
    )


def connections(documents: DataFrame) -> DataFrame:
    """Return the distinct connections of each document, including unused ones."""
    return _explode_distinct(
        documents, "connections", "connection", key="federatedId"
    ).selectExpr(
        "message_id",
        "map_id",
        "map_name",
        "map_path",
        "connection.federatedId AS connection_id",
        "connection.name AS connection_name",
        "connection.host AS host_name",
        "connection.database AS database_name",
        "connection.schema AS schema_name",
        "connection.type AS connection_type",
    )


def transformations(documents: DataFrame) -> DataFrame:
    """Return the distinct transformations of each document, with the map they belong to."""
    return _explode_transformations(documents).selectExpr(
        *_TRANSFORMATION_KEY,
        "transformation.class AS transformation_class",
        "map_name",
        "map_path",
    )


def data_objects(documents: DataFrame) -> DataFrame:
    """Return each transformation with its table, provider, connection and custom SQL, if any."""
    with_object = add_columns(
        _explode_transformations(documents), object="transformation.dataAdapter.object"
    )
    return with_object.selectExpr(
        "message_id",
        "map_id",
        "transformation.ID AS transformation_id",
        "transformation.class AS transformation_class",
        "transformation.name AS layer_name",
        "transformation.dataAdapter.typeSystem AS provider",
        f"{connection_key('transformation.dataAdapter.connectionId')} AS connection_id",
        "object.ID AS object_id",
        "object.class AS object_class",
        "object.label AS object_label",
        "object.name AS object_name",
        "object.path AS object_path",
        "object.objectType AS object_type",
        "object.customQuery AS custom_query",
    )


def physical_fields(documents: DataFrame) -> DataFrame:
    """Return the native columns of every table a document references, including unnamed columns."""
    tables = _explode_transformations(documents).selectExpr(
        *_TRANSFORMATION_KEY,
        "transformation.dataAdapter.object.name AS table_name",
        "transformation.dataAdapter.object.fields AS fields",
    )
    return _explode_distinct(tables, "fields", "field").selectExpr(
        "* EXCEPT (field)",
        "field.ID AS field_id",
        "field.class AS field_class",
        "field.nativeName AS native_name",
        "field.nativeType AS native_type",
        "field.precision AS data_precision",
        "field.scale AS data_scale",
    )


def ports(documents: DataFrame) -> DataFrame:
    """Return each transformation's logical fields, with formulas and physical field references."""
    transformations_df = _explode_transformations(documents).selectExpr(
        *_TRANSFORMATION_KEY, "transformation.fields AS ports"
    )
    return _explode_distinct(transformations_df, "ports", "port").selectExpr(
        "* EXCEPT (port)",
        "port.ID AS port_id",
        "port.class AS port_class",
        "port.name AS port_name",
        "port.expression AS expression",
        "port.precision AS data_precision",
        "port.scale AS data_scale",
        "port.adapterField.ID AS field_id",
        "port.adapterField.class AS field_class",
        "port.platformType.SID AS platform_type",
    )


def port_index(documents: DataFrame) -> DataFrame:
    """Return each port's name and the id of the physical field it references."""
    return ports(documents).select(
        "message_id", "map_id", "transformation_id", "port_id", "port_name", "field_id"
    )


def manual_mappings(documents: DataFrame) -> DataFrame:
    """Return manual field mappings, each resolved to a port and a physical field where possible."""
    transformations_df = _explode_transformations(documents).selectExpr(
        *_TRANSFORMATION_KEY,
        f"{deduplicate_array('transformation.manualMappings.mappingList')} AS entries",
        "transformation.fields AS ports",
        "transformation.dataAdapter.object.fields AS fields",
    )
    ports_expr = find_by_keys("ports", "entries.toField.ID")
    fields_expr = find_by_keys("fields", "found.adapterField.ID")
    resolved_expr = let(
        "found", ports_expr, f"arrays_zip(entries, found, {fields_expr})"
    )
    entries = transformations_df.selectExpr(
        "* EXCEPT (entries, ports, fields)",
        f"inline(IF(size(entries) > 0, {resolved_expr}, NULL)) AS (entry, port, field)",
    )
    return entries.filter("entry.toField.ID IS NOT NULL").selectExpr(
        "* EXCEPT (entry, port, field)",
        "entry.ID AS entry_id",
        "entry.fromFieldName AS from_field",
        "entry.toField.ID AS port_id",
        "port.name AS port_name",
        "port.adapterField.ID AS field_id",
        "field.nativeName AS native_name",
    )


def _explode_transformations(documents: DataFrame) -> DataFrame:
    return _explode_distinct(documents, "transformations", "transformation")


def _explode_distinct(
    df: DataFrame, array_col: str, alias: str, key: str = "ID"
) -> DataFrame:
    """Deduplicate an array column by ``key`` and explode it into one row per element."""
    return df.selectExpr(
        f"* EXCEPT ({array_col})",
        f"explode({deduplicate_array(array_col, key)}) AS {alias}",
    )
