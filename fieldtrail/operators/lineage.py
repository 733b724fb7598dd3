"""Derive column-level lineage from source columns to target columns.

Five rules turn a pair of steps into column flows. Each rule is an array expression over the pair's
row, so the whole derivation is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fieldtrail.functions import identity
from fieldtrail.functions.identity import KeyStyle
from fieldtrail.functions.lists import find_by_keys, group_by_key, sorted_distinct
from fieldtrail.functions.syntax import alias_columns, named_struct
from fieldtrail.operators import wiring
from fieldtrail.operators.relational import add_columns
from fieldtrail.operators.wiring import (
    ENDPOINT_PREFIXES,
    IS_EXPRESSION_BY_NAME,
    endpoint_column_names,
    named_fields_sql,
)

_COLUMN_ATTRIBUTES = ("column", "field_id", "type", "precision", "scale")
_TABLE_ATTRIBUTES = (
    "provider",
    "table",
    "sql",
    "connection_name",
    "host",
    "database",
    "schema",
)
_PHYSICAL_ROLES = {"src": "Source", "dst": "Target"}

FLOW_COLUMNS = (
    "message_id",
    "map_id",
    *endpoint_column_names("id", "layer", *_COLUMN_ATTRIBUTES),
)
"""The columns that identify and describe a flow within its document."""

LINEAGE_COLUMNS = (
    "rule",
    *FLOW_COLUMNS,
    "update_time",
    "project_name",
    "map_name",
    *endpoint_column_names("table", "port_guid", "data_guid"),
)
"""The columns of the published lineage table."""


def _field_attributes(field: str) -> dict[str, str]:
    """Map each flow endpoint attribute to its SQL expression for a physical field."""
    keys = ("nativeName", "ID", "nativeType", "precision", "scale")
    return {name: f"{field}.{key}" for name, key in zip(_COLUMN_ATTRIBUTES, keys)}


def _flow_struct_sql(rule: str, src: Mapping[str, str], dst: Mapping[str, str]) -> str:
    endpoints = {"src": src, "dst": dst}
    values = {
        f"{prefix}_{name}": endpoints[prefix][name]
        for prefix in ENDPOINT_PREFIXES
        for name in _COLUMN_ATTRIBUTES
    }
    return named_struct({"rule": f"'{rule}'", **values})


def _name_match_sql() -> str:
    """Build SQL for flows between physical fields of the same name across a link.

    The fields of both endpoints are sorted and grouped by name, which avoids a pairwise comparison
    on very wide tables.
    """
    tagged_fields = [
        f"""transform({named_fields_sql(f"{prefix}_fields")},
            field -> struct(field.nativeName AS key, '{prefix}' AS side, field AS field))"""
        for prefix in ENDPOINT_PREFIXES
    ]
    flow = _flow_struct_sql(
        "name_match",
        _field_attributes("source.field"),
        _field_attributes("target.field"),
    )
    flows = f"""flatten(transform({group_by_key(f"concat({', '.join(tagged_fields)})")}, namesakes ->
        flatten(transform(filter(namesakes, entry -> entry.side = 'src'), source ->
            transform(filter(namesakes, entry -> entry.side = 'dst'), target -> {flow})))))"""
    return f"IF(is_linked, {flows}, array())"


def _into_expression_sql() -> str:
    """Build SQL for flows from each physical field to a same-named column of the next expression."""
    flow = _flow_struct_sql(
        "into_expression", _field_attributes("field"), _field_attributes("field")
    )
    flows = f"transform({named_fields_sql('src_fields')}, field -> {flow})"
    return f"IF(is_linked AND dst_is_expression, {flows}, array())"


def _out_of_expression_sql() -> str:
    """Build SQL for flows to each physical field from a same-named upstream expression column."""
    flow = _flow_struct_sql(
        "out_of_expression", _field_attributes("field"), _field_attributes("field")
    )
    flows = f"transform({named_fields_sql('dst_fields')}, field -> {flow})"
    return f"IF(is_linked AND src_is_expression, {flows}, array())"


def _inside_expression_sql() -> str:
    """Build SQL for flows within an expression, using each port's full formula as its source."""
    port_attributes = {
        "column": "port.name",
        "field_id": "port.ID",
        "type": identity.normalize_type("port.platformType.SID"),
        "precision": "port.precision",
        "scale": "port.scale",
    }
    flow = _flow_struct_sql(
        "inside_expression",
        {**port_attributes, "column": "port.expression"},
        port_attributes,
    )
    formula_ports = "filter(dst_ports, port -> port.name IS NOT NULL AND port.expression IS NOT NULL)"
    return f"IF(is_linked, array(), transform({formula_ports}, port -> {flow}))"


def _manual_assignment_sql() -> str:
    """Build SQL for manually assigned flows from a named upstream expression column to a field."""
    ports = find_by_keys("dst_ports", "dst_assignments.toField.ID")
    fields = find_by_keys("dst_fields", f"{ports}.adapterField.ID")
    assignments = sorted_distinct(
        f"zip_with(dst_assignments.fromFieldName, {fields}, (name, field) -> struct(name, field))"
    )
    is_valid = "entry.name IS NOT NULL AND entry.field.nativeName IS NOT NULL"
    valid_assignments = f"filter({assignments}, entry -> {is_valid})"
    target = _field_attributes("entry.field")
    flow = _flow_struct_sql("manual", {**target, "column": "entry.name"}, target)
    rule_applies = "is_linked AND src_is_expression AND size(dst_assignments) > 0"
    return (
        f"IF({rule_applies}, transform({valid_assignments}, entry -> {flow}), array())"
    )


_FLOW_SQL_BY_RULE = {
    "name_match": _name_match_sql(),
    "into_expression": _into_expression_sql(),
    "out_of_expression": _out_of_expression_sql(),
    "inside_expression": _inside_expression_sql(),
    "manual": _manual_assignment_sql(),
}

RULES = tuple(_FLOW_SQL_BY_RULE)
"""Rule names in precedence order, which decides the flow that supplies a vertex's properties."""


def build_column_lineage(
    documents: DataFrame,
    rules: Sequence[str] = RULES,
    is_expression: str = IS_EXPRESSION_BY_NAME,
    key_style: KeyStyle = KeyStyle.SEPARATED,
) -> DataFrame:
    """Build column lineage with one row per document, rule and column flow.

    The result contains `LINEAGE_COLUMNS`, the document's other scalar columns and, per endpoint,
    the role, table location, provider, SQL, ``port_key`` and ``data_key``. An expression endpoint
    has no table, so its location is null. Select only the columns you need; Spark prunes the rest.
    """
    if not rules or not set(rules) <= set(RULES):
        raise ValueError(f"rules must be some of {RULES}, not {rules!r}")
    step_pairs = wiring.get_step_pairs(documents, is_expression)
    step_columns = {"is_linked", *endpoint_column_names(*wiring.STEP_ATTRIBUTES)}
    flows = step_pairs.selectExpr(
        *(name for name in step_pairs.columns if name not in step_columns),
        *alias_columns({**_step_attributes("src"), **_step_attributes("dst")}),
        f"inline(concat({', '.join(_FLOW_SQL_BY_RULE[rule] for rule in rules)}))",
    )
    return add_columns(
        flows,
        **_identity_columns("src", key_style),
        **_identity_columns("dst", key_style),
    )


def build_transformation_lineage(documents: DataFrame) -> DataFrame:
    """Return each resolved link with the layer, table and connection of both endpoints."""
    return wiring.get_resolved_links(documents).select(
        "message_id",
        "map_id",
        "link_id",
        *endpoint_column_names("id", "class", "layer", *_TABLE_ATTRIBUTES),
    )


def get_source_columns(documents: DataFrame) -> DataFrame:
    """Return the named physical fields of every step that is the source of a resolved link."""
    return _get_linked_columns(documents, "starts_link")


def get_target_columns(documents: DataFrame) -> DataFrame:
    """Return the named physical fields of every step that is the target of a resolved link."""
    return _get_linked_columns(documents, "ends_link")


def build_lineage_by_expression_class(
    documents: DataFrame, class_id: str = "11"
) -> DataFrame:
    """Build lineage with expressions detected by class, flagging flows the name check would miss."""
    lineage = build_column_lineage(
        documents, is_expression=wiring.is_expression_by_class(class_id)
    )
    is_renamed = [
        f"(NOT {prefix}_is_physical AND NOT {prefix}_layer <=> 'Expression')"
        for prefix in ENDPOINT_PREFIXES
    ]
    return lineage.selectExpr(
        "map_id",
        "rule",
        *endpoint_column_names(
            "id", "layer", "column", "field_id", "type", "port_guid", "data_guid"
        ),
        f"{' OR '.join(is_renamed)} AS is_recovered",
    )


def _step_attributes(prefix: str) -> dict[str, str]:
    """Return SQL expressions for the step attributes of one flow endpoint."""
    table_columns = [f"{prefix}_{name}" for name in (*_TABLE_ATTRIBUTES, "server")]
    return {
        f"{prefix}_id": f"{prefix}_id",
        f"{prefix}_layer": f"{prefix}_layer",
        f"{prefix}_is_physical": f"NOT {prefix}_is_expression",
        f"{prefix}_role": f"IF({prefix}_is_expression, 'Expression', '{_PHYSICAL_ROLES[prefix]}')",
        **{name: f"IF({prefix}_is_expression, NULL, {name})" for name in table_columns},
    }


def _identity_columns(prefix: str, key_style: KeyStyle) -> dict[str, str]:
    port_key = identity.port_key(
        f"{prefix}_layer", f"{prefix}_role", f"{prefix}_column", key_style
    )
    physical_key = identity.physical_key(f"{prefix}_column", f"{prefix}_", key_style)
    data_key = f"IF({prefix}_is_physical, {physical_key}, '{identity.NO_PHYSICAL_KEY}')"
    return {
        f"{prefix}_port_key": port_key,
        f"{prefix}_data_key": data_key,
        f"{prefix}_port_guid": identity.guid(port_key),
        f"{prefix}_data_guid": identity.guid(data_key),
    }


def _get_linked_columns(documents: DataFrame, condition: str) -> DataFrame:
    column_refs = wiring.get_column_mentions(documents).filter(condition)
    return column_refs.selectExpr(
        "message_id",
        "map_id",
        "id AS transformation_id",
        "layer AS layer_name",
        "`table` AS table_name",
        "field_id",
        "column_name",
        "data_type",
        "data_precision",
        "data_scale",
        "guid",
    )
