"""Trace each target column to the source columns it is copied or computed from.

Names are resolved upstream through formulas, filters, joiners and manual mappings, whereas the five
lineage rules stop at the first step without physical fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.operators import entities, wiring
from fieldtrail.operators.formulas import tokenize_formula
from fieldtrail.operators.relational import (
    add_columns,
    add_columns_once,
    aggregate_by,
    union_all,
)
from fieldtrail.operators.traversal import propagate
from fieldtrail.operators.walking import EdgeTransition, Walker
from fieldtrail.runtime.scratch import materialize, materialize_with_count

_STEP_NAME_KEY = ["map_id", "step", "name"]


def column_derivations(current_docs: DataFrame) -> DataFrame:
    """Return one row per map, source column and target column.

    ``is_computed`` is true if a formula lies on a path between the two columns.

    A target column belongs to a step with incoming links and no outgoing links. It is looked up in
    the upstream steps by its manually mapped names, falling back to its own name. Within a step, a
    name resolves to a physical field, which is a source, or to a port with a formula, whose
    references are resolved in turn. Any other name is looked up further upstream. Paths can have
    any length and may contain cycles. The documents are scanned several times.
    """
    columns = materialize(
        wiring.get_column_mentions(current_docs).selectExpr(
            "map_id",
            "id AS step",
            "column_name AS name",
            "field_id",
            "ends_link AND NOT starts_link AS is_target",
            "struct(guid, `table`, column_name AS column) AS column",
        )
    )
    links = wiring.get_step_pairs(current_docs).filter("is_linked")
    upstream_steps = materialize(
        links.selectExpr("map_id", "dst_id AS step", "src_id AS feeder")
    )
    manual_mappings = entities.manual_mappings(current_docs).filter(
        "from_field IS NOT NULL"
    )
    manual_mappings = manual_mappings.selectExpr(
        "map_id", "transformation_id AS step", "field_id", "from_field"
    )
    targets = columns.filter("is_target").join(
        manual_mappings, ["map_id", "step", "field_id"], "left"
    )
    initial_lookups = materialize(
        targets.join(upstream_steps, ["map_id", "step"]).selectExpr(
            "map_id",
            "feeder AS step",
            "coalesce(from_field, name) AS name",
            "column AS target",
        )
    )

    edges = _build_resolution_edges(
        initial_lookups.select(_STEP_NAME_KEY).distinct(),
        _extract_definitions(current_docs, columns),
        upstream_steps,
    )
    seeds = add_columns(
        initial_lookups, vertex=_step_name_vertex("step", "name"), value="false"
    )
    transition = EdgeTransition({"value": "value OR edge.is_computed"})
    walker = Walker(edges, ["is_computed"], extra_hops=8)
    reached = propagate(seeds, walker, transition, combine="max(value)", per=["target"])
    sources = reached.select("vertex.*", "target", "value").join(
        columns, _STEP_NAME_KEY
    )
    pairs = aggregate_by(
        sources, ["map_id", "column", "target"], is_computed="max(value)"
    )
    endpoint_columns = {"src": "column", "dst": "target"}
    endpoint_exprs = [
        f"{column}.`{field}` AS {prefix}_{field}"
        for prefix, column in endpoint_columns.items()
        for field in ("guid", "table", "column")
    ]
    return pairs.selectExpr("map_id", *endpoint_exprs, "is_computed")


def _extract_definitions(current_docs: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the names each step defines with their formula ``inputs``, empty for source columns."""
    ports = wiring.steps(current_docs).selectExpr(
        "map_id", "id AS step", "inline(ports)"
    )
    ports = add_columns_once(
        ports.filter("expression <> ''"), tokens=tokenize_formula("expression")
    )
    inputs_expr = """transform(
        filter(tokens, entry -> NOT entry.is_function AND NOT entry.is_parameter),
        entry -> struct(entry.token, entry.token <> expression AS is_computed))"""
    formulas = ports.selectExpr(*_STEP_NAME_KEY, f"{inputs_expr} AS inputs")
    return materialize(
        aggregate_by(
            union_all([formulas, columns.select(_STEP_NAME_KEY)]),
            _STEP_NAME_KEY,
            inputs="IF(any(inputs IS NULL), array(), flatten(collect_list(inputs)))",
        )
    )


def _build_resolution_edges(
    lookups: DataFrame, definitions: DataFrame, upstream_steps: DataFrame
) -> DataFrame:
    """Build edges, breadth-first, from each (step, name) lookup to the lookups it depends on."""
    edge_batches, frontiers = [], [lookups]
    while True:
        passthrough_expr = "array(struct(name AS token, false AS is_computed))"
        references = frontiers[-1].join(definitions, _STEP_NAME_KEY, "left")
        references = references.selectExpr(
            *_STEP_NAME_KEY, f"inline(coalesce(inputs, {passthrough_expr}))"
        )
        upstream_edges = references.filter("token = name").join(
            upstream_steps, ["map_id", "step"]
        )
        edges = union_all(
            [
                upstream_edges,
                add_columns(references.filter("token <> name"), feeder="step"),
            ]
        )
        edge_batches.append(
            materialize(
                edges.selectExpr(
                    f"{_step_name_vertex('step', 'name')} AS src",
                    f"{_step_name_vertex('feeder', 'token')} AS dst",
                    "is_computed",
                )
            )
        )
        unvisited, unvisited_count = materialize_with_count(
            edge_batches[-1].select("dst.*").subtract(union_all(frontiers))
        )
        if unvisited_count == 0:
            return union_all(edge_batches)
        frontiers.append(unvisited)


def _step_name_vertex(step: str, name: str) -> str:
    return f"struct(map_id, {step} AS step, {name} AS name)"
