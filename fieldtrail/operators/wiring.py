"""Resolve the connections and links of each document's transformations.

Ids are scoped to their document, so every lookup runs within the document's own row. This needs no
shuffle, and a mapping that is saved a million times does not cause skew.

A *step* is a distinct transformation with the attributes in `STEP_ATTRIBUTES`. A link is *resolved*
if both of its endpoints match the id and class of a step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from fieldtrail.functions.identity import connection_key, guid, physical_key
from fieldtrail.functions.lists import (
    deduplicate_array,
    find_by_key,
    index_of,
    sorted_distinct,
)
from fieldtrail.functions.syntax import let, quote, named_struct
from fieldtrail.operators.relational import add_columns, add_columns_once

ENDPOINT_PREFIXES = ("src", "dst")

IS_EXPRESSION_BY_NAME = "transformation.name = 'Expression'"
"""Default SQL predicate on ``transformation`` that identifies expression transformations."""

_STEP_EXPRESSIONS = {
    "id": "transformation.ID",
    "class": "transformation.class",
    "layer": "transformation.name",
    "provider": "transformation.dataAdapter.typeSystem",
    "table": "transformation.dataAdapter.object.name",
    "sql": "transformation.dataAdapter.object.customQuery",
    "connection_id": "connection_id",
    "has_connection": "connection IS NOT NULL",
    "connection_name": "connection.name",
    "host": "connection.host",
    # Fall back to the id for an unknown connection, so that unrelated tables are not merged.
    "server": "IF(connection IS NULL, connection_id, connection.host)",
    "database": "connection.database",
    "schema": "connection.schema",
    "fields": deduplicate_array("transformation.dataAdapter.object.fields"),
    "ports": deduplicate_array("transformation.fields"),
    "assignments": deduplicate_array("transformation.manualMappings.mappingList"),
}

STEP_ATTRIBUTES = (*_STEP_EXPRESSIONS, "is_expression")

RESOLVED_WIRES_SQL = (
    "filter(wires, wire -> wire.src IS NOT NULL AND wire.dst IS NOT NULL)"
)


def endpoint_column_names(*attributes: str) -> list[str]:
    """Return the src_* column names for these attributes, followed by the dst_* names."""
    return [
        f"{prefix}_{attribute}"
        for prefix in ENDPOINT_PREFIXES
        for attribute in attributes
    ]


def is_expression_by_class(class_id: str) -> str:
    """Return a SQL predicate that identifies expressions by class instead of by name."""
    return f"transformation.class = {quote(class_id)}"


def named_fields_sql(fields: str) -> str:
    """Return SQL that filters an array of physical fields to those with a name."""
    return f"filter({fields}, field -> field.nativeName IS NOT NULL)"


def resolve_step_links(
    documents: DataFrame, is_expression: str = IS_EXPRESSION_BY_NAME
) -> DataFrame:
    """Replace each document's arrays with ``steps`` and ``wires``; other columns pass through.

    A wire is a distinct link with the step index of each endpoint, or null if no step matches.
    """
    step_sql = named_struct(
        {**_STEP_EXPRESSIONS, "is_expression": f"coalesce({is_expression}, false)"}
    )
    step_sql = let(
        "connection",
        find_by_key("connections", "connection_id", "federatedId"),
        step_sql,
    )
    step_sql = let(
        "connection_id",
        connection_key("transformation.dataAdapter.connectionId"),
        step_sql,
    )
    wire_sql = named_struct(
        {
            "link_id": "link.ID",
            "src": _step_index_sql("link.fromTransformation"),
            "dst": _step_index_sql("link.toTransformation"),
        }
    )
    steps_sql = f"transform({deduplicate_array('transformations')}, transformation -> {step_sql})"
    wires_sql = let(
        "step_ids",
        "steps.id",
        f"transform({deduplicate_array('links')}, link -> {wire_sql})",
    )
    resolved_df = add_columns(add_columns(documents, steps=steps_sql), wires=wires_sql)
    return resolved_df.drop("connections", "links", "transformations")


def steps(documents: DataFrame) -> DataFrame:
    """Return one row per step, with flags for whether a resolved link starts or ends at it."""
    attributes = {name: f"step.`{name}`" for name in STEP_ATTRIBUTES}
    attributes["starts_link"] = "exists(resolved, wire -> wire.src = i)"
    attributes["ends_link"] = "exists(resolved, wire -> wire.dst = i)"
    rows_sql = let(
        "resolved",
        RESOLVED_WIRES_SQL,
        f"transform(steps, (step, i) -> {named_struct(attributes)})",
    )
    return _explode_rows(resolve_step_links(documents), rows_sql)


def get_resolved_links(documents: DataFrame) -> DataFrame:
    """Return one row per distinct resolved link: ``link_id`` and both steps as src_* and dst_*."""
    return _explode_rows(
        resolve_step_links(documents),
        _attach_steps_sql(RESOLVED_WIRES_SQL, {"link_id": "pair.link_id"}),
    )


def get_step_pairs(
    documents: DataFrame, is_expression: str = IS_EXPRESSION_BY_NAME
) -> DataFrame:
    """Return one row per pair of steps between which columns can flow, as src_* and dst_*.

    These are the distinct pairs connected by a resolved link (``is_linked``), plus each expression
    paired with itself.
    """
    linked_pairs_sql = f"""array_distinct(transform({RESOLVED_WIRES_SQL},
        wire -> struct(wire.src AS src, wire.dst AS dst, true AS is_linked)))"""
    self_pairs_sql = """array_compact(transform(steps, (step, i) ->
        IF(step.is_expression, struct(i AS src, i AS dst, false AS is_linked), NULL)))"""
    pairs_sql = _attach_steps_sql(
        f"concat({linked_pairs_sql}, {self_pairs_sql})", {"is_linked": "pair.is_linked"}
    )
    return _explode_rows(resolve_step_links(documents, is_expression), pairs_sql)


def get_column_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per named physical field, linked or not, with its step and ``guid``."""
    fields = steps(documents).selectExpr(
        "*", f"explode({named_fields_sql('fields')}) AS field"
    )
    return add_columns(
        fields.drop("fields", "ports", "assignments"),
        guid=guid(physical_key("field.nativeName")),
        field_id="field.ID",
        column_name="field.nativeName",
        data_type="field.nativeType",
        data_precision="field.precision",
        data_scale="field.scale",
    ).drop("field")


def with_declared_columns(documents: DataFrame) -> DataFrame:
    """Replace each document's arrays with ``declared``: distinct typed columns, sorted by GUID."""
    column_sql = named_struct(
        {
            "guid": guid(physical_key("field.nativeName", "step.")),
            "data_type": "field.nativeType",
            "data_precision": "field.precision",
            "data_scale": "field.scale",
            "table_name": "step.`table`",
            "column_name": "field.nativeName",
        }
    )
    step_columns_sql = (
        f"transform({named_fields_sql('step.fields')}, field -> {column_sql})"
    )
    columns_sql = f"transform(steps, step -> {step_columns_sql})"
    declared = add_columns_once(
        resolve_step_links(documents),
        declared=sorted_distinct(f"flatten({columns_sql})"),
    )
    return declared.drop("steps", "wires")


def _step_index_sql(endpoint: str) -> str:
    class_matches = f"get(steps, i).class = {endpoint}.class"
    return let(
        "i", index_of("step_ids", f"{endpoint}.ID"), f"IF({class_matches}, i, NULL)"
    )


def _attach_steps_sql(pairs_sql: str, extra_fields: Mapping[str, str]) -> str:
    endpoint_fields = {
        f"{prefix}_{name}": f"steps[pair.{prefix}].`{name}`"
        for prefix in ENDPOINT_PREFIXES
        for name in STEP_ATTRIBUTES
    }
    return f"transform({pairs_sql}, pair -> {named_struct({**extra_fields, **endpoint_fields})})"


def _explode_rows(resolved_df: DataFrame, rows_sql: str) -> DataFrame:
    return resolved_df.selectExpr("* EXCEPT (steps, wires)", f"inline({rows_sql})")
