"""Data quality checks that locate and explain lineage gaps in mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.functions.syntax import let
from fieldtrail.functions.text import ascii_lower
from fieldtrail.operators import wiring
from fieldtrail.operators.lineage import build_column_lineage
from fieldtrail.operators.relational import add_columns, aggregate_by, union_all
from fieldtrail.operators.wiring import (
    ENDPOINT_PREFIXES,
    endpoint_column_names,
    named_fields_sql,
)
from fieldtrail.runtime.scratch import materialize

# Finding name -> SQL for (step items to check, failure condition, ID to report).
_STEP_CHECKS = {
    "unlinked_transformation": (
        "array(step)",
        "NOT array_contains(linked, i)",
        "item.id",
    ),
    "unknown_connection": (
        "array(step)",
        "item.connection_id IS NOT NULL AND NOT item.has_connection",
        "item.connection_id",
    ),
    "unnamed_field": ("step.fields", "item.nativeName IS NULL", "item.ID"),
    "untyped_field": ("step.fields", "item.nativeType IS NULL", "item.ID"),
    "dangling_manual": (
        "step.assignments",
        "NOT coalesce(array_contains(step.ports.ID, item.toField.ID), false)",
        "item.ID",
    ),
}


def validate_documents(documents_df: DataFrame) -> DataFrame:
    """Check each document's internal references and return one row per finding, with no shuffle."""
    step_checks_sql = ", ".join(
        _findings_sql(name, "step.id", *check) for name, check in _STEP_CHECKS.items()
    )
    step_findings_sql = let(
        "linked",
        f"flatten(transform({wiring.RESOLVED_WIRES_SQL}, wire -> array(wire.src, wire.dst)))",
        f"flatten(transform(steps, (step, i) -> concat({step_checks_sql})))",
    )
    is_dangling = "item.src IS NULL OR item.dst IS NULL"
    link_findings_sql = _findings_sql(
        "dangling_link", "NULL", "wires", is_dangling, "item.link_id"
    )
    return wiring.resolve_step_links(documents_df).selectExpr(
        "message_id",
        "map_id",
        f"inline(concat({step_findings_sql}, {link_findings_sql}))",
    )


def find_lineage_breaks(mappings_df: DataFrame) -> DataFrame:
    """Return linked step pairs that have no column lineage between them, with the cause.

    A step is *opaque* if it is not an expression and has no named physical field, such as a filter.
    """
    src_is_opaque, dst_is_opaque = (
        f"NOT {prefix}_is_expression AND array_size({named_fields_sql(f'{prefix}_fields')}) = 0"
        for prefix in ENDPOINT_PREFIXES
    )
    linked_df = wiring.get_step_pairs(mappings_df).filter("is_linked")
    pairs_df = linked_df.selectExpr(
        "map_id",
        *endpoint_column_names("id", "layer", "class"),
        f"""CASE WHEN {src_is_opaque} AND {dst_is_opaque} THEN 'opaque_both'
                 WHEN {src_is_opaque} THEN 'opaque_source'
                 WHEN {dst_is_opaque} THEN 'opaque_target' ELSE 'no_common_name' END AS cause""",
    )
    join_keys = ["map_id", "src_id", "dst_id"]
    lineage_pairs_df = build_column_lineage(mappings_df).select(*join_keys).distinct()
    return pairs_df.join(lineage_pairs_df, join_keys, "left_anti").select(
        *pairs_df.columns
    )


def find_unfed_target_columns(mappings_df: DataFrame) -> DataFrame:
    """Return target fields with no confirmed upstream column, with any name differing only by case."""
    mentions_df = add_columns(
        wiring.get_column_mentions(mappings_df), folded=ascii_lower("column_name")
    )
    unmapped_df = _get_target_fields(
        mentions_df, _materialize_flows(mappings_df)
    ).filter("NOT is_fed")
    case_variants_df = aggregate_by(
        mentions_df.selectExpr("map_id", "folded", "column_name AS spelling", "id"),
        ["map_id", "folded", "spelling"],
        only_in="IF(min(id) = max(id), min(id), NULL)",
    )
    near_matches_df = aggregate_by(
        unmapped_df.join(case_variants_df, ["map_id", "folded"]),
        ["map_id", "id", "field_id", "table", "column_name"],
        near_name="min(IF(spelling <> column_name AND NOT only_in <=> id, spelling, NULL))",
    )
    return near_matches_df.withColumnsRenamed(
        {"id": "transformation_id", "table": "table_name"}
    )


def compute_lineage_coverage(mappings_df: DataFrame) -> DataFrame:
    """Compute lineage counts and the fraction of target fields covered by lineage, per project."""
    lineage_df = _materialize_flows(mappings_df)
    targets_df = _get_target_fields(wiring.get_column_mentions(mappings_df), lineage_df)
    group_keys = ["project_name", "map_id"]
    count_exprs = {
        "lineage_rows": "count(rule)",
        "manual_rows": "count_if(rule = 'manual')",
        "target_fields": "count(is_fed)",
        "unfed_fields": "count_if(NOT is_fed)",
    }
    dfs = [
        mappings_df.select(*group_keys),
        lineage_df.select(*group_keys, "rule"),
        targets_df.select(*group_keys, "is_fed"),
    ]
    projects_df = aggregate_by(
        aggregate_by(union_all(dfs), group_keys, **count_exprs),
        ["project_name"],
        maps="count(*)",
        maps_without_lineage="count_if(lineage_rows = 0)",
        **{name: f"sum({name})" for name in count_exprs},
    )
    return add_columns(
        projects_df, coverage="try_divide(target_fields - unfed_fields, target_fields)"
    )


def _findings_sql(
    name: str, transformation_id: str, items: str, is_invalid: str, item_id: str
) -> str:
    finding = f"struct('{name}' AS finding, {transformation_id} AS transformation_id, {item_id} AS item_id)"
    return f"transform(filter({items}, item -> {is_invalid}), item -> {finding})"


def _get_expression_columns(lineage_df: DataFrame) -> DataFrame:
    """Return the columns (``src_column``) known to exist in each expression (``src_id``)."""
    inbound_df = lineage_df.filter("rule IN ('into_expression', 'inside_expression')")
    return inbound_df.selectExpr(
        "map_id", "dst_id AS src_id", "dst_column AS src_column"
    ).distinct()


def _materialize_flows(mappings_df: DataFrame) -> DataFrame:
    columns = [
        "project_name",
        "map_id",
        "rule",
        *endpoint_column_names("id", "column"),
        "dst_field_id",
    ]
    return materialize(build_column_lineage(mappings_df).select(*columns))


def _get_target_fields(mentions_df: DataFrame, lineage_df: DataFrame) -> DataFrame:
    """Return the fields of sink steps (incoming links only), flagged with ``is_fed``.

    Lineage out of an expression is assumed for every target field, so it only counts if the
    expression has a column of that name.
    """
    field_exprs = [
        "map_id",
        "dst_id AS id",
        "dst_field_id AS field_id",
        "true AS is_fed",
    ]
    direct_df = lineage_df.filter("rule IN ('name_match', 'manual')")
    confirmed_df = lineage_df.filter("rule = 'out_of_expression'").join(
        _get_expression_columns(lineage_df),
        ["map_id", "src_id", "src_column"],
        "left_semi",
    )
    mapped_df = union_all(
        [direct_df.selectExpr(*field_exprs), confirmed_df.selectExpr(*field_exprs)]
    ).distinct()
    targets_df = mentions_df.filter("ends_link AND NOT starts_link")
    return targets_df.join(mapped_df, ["map_id", "id", "field_id"], "left").fillna(
        {"is_fed": False}
    )
