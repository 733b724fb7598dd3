"""Upstream origin tracing and downstream impact analysis for columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.functions.syntax import quote, named_struct
from fieldtrail.functions.text import ascii_lower
from fieldtrail.operators.codes import CodedGraph, distinct_guids
from fieldtrail.operators.documents import current_documents
from fieldtrail.operators.graph import (
    EDGE_KEY,
    PROVENANCE_COLUMNS,
    TYPE_COLUMNS,
    Graph,
    build_graph,
    merge_graph,
    stage_lineage,
    detect_type_changes,
)
from fieldtrail.operators.lineage import build_column_lineage
from fieldtrail.operators.paths import MAX_HOPS
from fieldtrail.operators.relational import (
    transform_columns,
    add_columns,
    aggregate_by,
    union_all,
)
from fieldtrail.operators.skew import skew_lookup_join, plan_lookup, salted_lookup_join
from fieldtrail.operators.traversal import (
    make_hop_counter,
    propagate,
    compute_shortest_hops,
)
from fieldtrail.operators.walking import EdgeTransition, Walker
from fieldtrail.runtime.scratch import materialize

_COLUMN_IDENTIFIERS = ("guid", "table_name", "column_name")
_VERTEX_PROPERTIES = (
    "table_name",
    "column_name",
    "is_map",
    "updated_at",
    *TYPE_COLUMNS,
)

_TRAVERSAL_KEY = ["junction", "lead"]
# A port's owner is its map and a column's owner is its table, so one aggregation counts both.
_OWNER_EXPR = """struct(is_map, IF(is_map, array(map_path),
    array(server_name, database_name, schema_name, table_name)) AS name)"""
_IMPACT_AGGREGATES = {
    "downstream_columns": "sum(IF(owner.is_map, 0, vertices))",
    "downstream_tables": "sum(IF(owner.is_map, 0, owners))",
    "downstream_maps": "sum(IF(owner.is_map AND owner.name[0] IS NOT NULL, owners, 0))",
}


def column_origins(graph: Graph) -> DataFrame:
    """Return every physical column's upstream origins at any depth, with their hop counts.

    An origin is a vertex with no incoming edge from another vertex: a source column or a formula.
    """
    walker = _build_downstream_walker(graph)
    edge_targets = walker.edges.selectExpr("dst AS guid").distinct()
    origins = graph.vertices.join(edge_targets, "guid", "left_anti").selectExpr(
        "guid AS origin"
    )
    reachable = compute_shortest_hops(origins, walker).selectExpr(
        "vertex AS guid", "origin AS origin_guid", "hops"
    )
    origin_attributes = graph.vertices.selectExpr(
        "guid AS origin_guid",
        "table_name AS origin_table",
        "column_name AS origin_column",
        "NOT is_map AS origin_is_physical",
    )
    lookup_plan = plan_lookup(reachable, "guid", "origin_guid")
    joined = lookup_plan.join(
        reachable, graph.physical_vertices().select(*_COLUMN_IDENTIFIERS)
    )
    return (
        lookup_plan.on("origin_guid")
        .join(joined, origin_attributes)
        .selectExpr("guid", "* EXCEPT (guid)")
    )


def column_impact(graph: Graph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Count the columns, tables and maps downstream of every physical column.

    Each column follows its *chain* of single successors for ``lead`` hops to a ``junction``.
    Columns with the same ``(junction, lead)`` share one traversal from there, and its totals are
    then corrected for each column's own chain. The cost of a high-degree vertex is therefore the
    sum of its in-degree and out-degree rather than their product.
    """
    columns = graph.physical_vertices().select(*_COLUMN_IDENTIFIERS)
    walker = _build_downstream_walker(graph)
    owners = graph.vertices.selectExpr("guid AS vertex", f"{_OWNER_EXPR} AS owner")
    out_degrees = aggregate_by(walker.edges, ["src"], dst="min(dst)", exits="count(*)")
    chain_walker = Walker(out_degrees.filter("exits = 1").drop("exits"))
    chains = compute_shortest_hops(
        columns.selectExpr("guid AS origin"), chain_walker, max_hops
    )
    chains = materialize(
        add_columns(
            skew_lookup_join(chains, owners, "vertex"),
            junction="max_by(vertex, hops) OVER (PARTITION BY origin)",
            lead="max(hops) OVER (PARTITION BY origin)",
        ),
        compact=True,
    )
    seeds = add_columns(
        chains.select(_TRAVERSAL_KEY).distinct(), vertex="junction", value="lead"
    )
    downstream = propagate(
        seeds, walker, make_hop_counter(max_hops), per=_TRAVERSAL_KEY
    )
    owner_counts = materialize(
        aggregate_by(
            skew_lookup_join(downstream, owners, "vertex"),
            [*_TRAVERSAL_KEY, "owner"],
            shared="count(*)",
        ),
        compact=True,
    )
    totals = aggregate_by(
        add_columns(owner_counts, vertices="shared", owners="1"),
        _TRAVERSAL_KEY,
        shared=named_struct(_IMPACT_AGGREGATES),
    )
    levels = aggregate_by(downstream, [*_TRAVERSAL_KEY, "value"], vertices="count(*)")
    levels = aggregate_by(
        levels, _TRAVERSAL_KEY, levels="collect_list(struct(value, vertices))"
    )

    corrections = materialize(
        _compute_chain_corrections(chains, downstream, owner_counts), compact=True
    )
    # Ignore a distance if every vertex at that distance was already visited on the chain.
    revisit_count = "size(filter(revisits, hops -> hops = level.value))"
    distances = f"filter(levels, level -> level.vertices > {revisit_count}).value"
    impact = salted_lookup_join(
        corrections, totals.join(levels, _TRAVERSAL_KEY), _TRAVERSAL_KEY, ["origin"]
    )
    impact = impact.selectExpr(
        "origin AS guid",
        *(f"shared.{name} + own.{name} AS {name}" for name in _IMPACT_AGGREGATES),
        f"greatest(lead, array_max({distances})) AS max_hops",
    )
    return columns.join(impact, "guid")


def type_change_impact(
    stored: Graph, documents: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Return the columns downstream of each type change and whether they match the new type.

    Ports are only intermediate vertices here, so properties are merged for physical columns only.
    """
    incoming = build_graph(
        stage_lineage(build_column_lineage(documents)), with_ports=False
    )
    incoming = incoming.with_properties(
        *_VERTEX_PROPERTIES, *PROVENANCE_COLUMNS, "latest"
    ).materialized()
    encoded = CodedGraph(
        Graph(stored.vertices, union_all([stored.edges, incoming.edges]))
    )
    # The documents' vertices are exactly the endpoints of their edges.
    vertex_ids = distinct_guids(
        encoded.vertices, transform_columns(incoming.edges, encoded.code, *EDGE_KEY)
    )
    walker = _build_downstream_walker(Graph(materialize(vertex_ids), encoded.edges))

    changes = detect_type_changes(stored.vertices, incoming.vertices)
    changed_columns = changes.filter(
        "NOT is_map AND NOT old_type <=> new_type"
    ).selectExpr(
        f"{encoded.code('guid')} AS origin",
        "guid AS changed_guid",
        "old_type",
        "new_type",
    )
    changed_columns = materialize(changed_columns)
    reachable = compute_shortest_hops(changed_columns, walker, max_hops).filter(
        "hops > 0"
    )
    merged = _merge_graphs(
        Graph(stored.vertices.filter("is_map IS NOT TRUE"), stored.edges), incoming
    )
    columns = add_columns(merged.physical_vertices(), vertex=encoded.code("guid"))
    lookup_plan = plan_lookup(reachable, "origin", "vertex")
    impacted = lookup_plan.on("vertex").join(
        lookup_plan.join(reachable, changed_columns), columns
    )
    return impacted.selectExpr(
        "changed_guid",
        "guid",
        "hops",
        "old_type",
        "new_type",
        "table_name",
        "column_name",
        "data_type",
        "data_type <=> new_type AS agrees",
    )


def trace_sensitive_columns(stored: Graph, documents: DataFrame, tag: str) -> DataFrame:
    """Return columns that maps with ``tag`` (ASCII case-insensitive) now read, and all downstream."""
    has_tag = f"exists(tags, tag -> {ascii_lower('tag')} = {ascii_lower(quote(tag))})"
    tagged_reads = build_column_lineage(
        current_documents(documents).filter(has_tag)
    ).filter("src_is_physical")
    merged = _merge_graphs(
        stored, build_graph(stage_lineage(build_column_lineage(documents)))
    ).materialized()
    return find_nearest_marked_columns(
        merged, tagged_reads.selectExpr("src_data_guid AS guid").distinct()
    )


def find_nearest_marked_columns(graph: Graph, marked: DataFrame) -> DataFrame:
    """Find the nearest marked column for each physical column that is marked or downstream of one.

    Each vertex keeps only the nearest one, so the cost is linear however many columns are marked.
    """
    seeds = marked.selectExpr(
        "guid AS vertex", "struct(0 AS hops, guid AS marked_guid) AS value"
    )
    increment_hops = EdgeTransition(
        {"value": "struct(value.hops + 1 AS hops, value.marked_guid)"}
    )
    reachable = propagate(
        seeds, _build_downstream_walker(graph), increment_hops
    ).selectExpr("vertex AS guid", "value.*")
    return reachable.join(
        graph.physical_vertices().select(*_COLUMN_IDENTIFIERS), "guid"
    )


def approx_downstream_reach(graph: Graph, sketch_bits: int = 11) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex, including itself.

    Every vertex takes the union of its successors' Theta sketches until convergence. A sketch is
    exact up to ``2 ** sketch_bits`` vertices and never grows beyond that; the default gives a
    standard error of 2.2%.
    """
    encoded = CodedGraph(graph)
    vertices = add_columns(
        graph.vertices.select("guid", "is_map"), vertex=encoded.code("guid")
    )
    vertices = vertices.filter("guid IS NOT NULL")
    seeds = aggregate_by(
        vertices, ["vertex"], value=f"theta_sketch_agg(guid, {sketch_bits:d})"
    )
    upstream_walker = Walker(
        encoded.sound_edges().filter("src <> dst").toDF("dst", "src")
    )
    union_sql = f"theta_union_agg(value, {sketch_bits:d})"
    sketches = propagate(seeds, upstream_walker, combine=union_sql, accumulates=True)
    estimates = sketches.selectExpr("vertex", "theta_sketch_estimate(value) AS reach")
    return vertices.join(estimates, "vertex").drop("vertex")


def _compute_chain_corrections(
    chains: DataFrame, downstream: DataFrame, owner_counts: DataFrame
) -> DataFrame:
    """Compute per-origin corrections to the shared totals, adding its chain and excluding itself.

    ``revisits`` holds the distances at which the shared traversal revisits the chain.
    """
    deltas = aggregate_by(
        salted_lookup_join(chains, downstream, [*_TRAVERSAL_KEY, "vertex"], ["origin"]),
        ["origin", *_TRAVERSAL_KEY, "owner"],
        vertices="count_if(hops > 0) - count(value)",
        revisits="collect_list(value)",
    )
    deltas = materialize(deltas, compact=True)
    owner_deltas = add_columns(
        salted_lookup_join(
            deltas, owner_counts, [*_TRAVERSAL_KEY, "owner"], ["origin"]
        ),
        owners="int(coalesce(shared, 0) + vertices > 0) - int(shared IS NOT NULL)",
    )
    return aggregate_by(
        owner_deltas,
        ["origin", *_TRAVERSAL_KEY],
        own=named_struct(_IMPACT_AGGREGATES),
        revisits="flatten(collect_list(revisits))",
    )


def _merge_graphs(stored: Graph, incoming: Graph) -> Graph:
    provenance = [
        name for name in PROVENANCE_COLUMNS if name in stored.vertices.columns
    ]
    merged = merge_graph(
        stored.with_properties(*_VERTEX_PROPERTIES, *provenance), incoming
    )
    vertices = merged.vertices.select(*_COLUMN_IDENTIFIERS, "is_map", "data_type")
    return Graph(vertices, merged.edges)


def _build_downstream_walker(graph: Graph) -> Walker:
    return Walker(graph.sound_edges().filter("src <> dst"))
