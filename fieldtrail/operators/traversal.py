"""Shortest paths, connected components and cycles in a directed ``(src, dst)`` edge list.

These functions run Spark jobs until convergence and materialize intermediate state to scratch
tables. Traversal depth is unbounded unless the caller sets a limit.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.operators.relational import (
    add_columns,
    join_null_safe,
    aggregate_by,
    union_all,
)
from fieldtrail.operators.skew import SaltingPlan, plan_lookup, estimate_task_count
from fieldtrail.operators.walking import EXTRA_HOPS, EdgeTransition, Walker
from fieldtrail.runtime.scratch import (
    release_scratch_tables,
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from fieldtrail.runtime.settings import PAIRS_PER_TASK

HOPS_PER_MERGE = 6
"""Number of hops that updates propagate on a large graph before being merged into the state."""

_TRIM_RATIO_THRESHOLD = 0.7

# Broadcast the keys of up to this many updated rows to avoid shuffling the unchanged rows.
_SMALL_FRONTIER_THRESHOLD = 200_000


class _PropagationState(NamedTuple):
    """Materialized values, one per key, with the total and not-yet-propagated row counts."""

    rows: DataFrame
    size: int
    unsent: int


def propagate(
    seeds: DataFrame,
    walker: Walker,
    transition: EdgeTransition = EdgeTransition({}),
    combine: str = "min(value)",
    per: Sequence[str] = (),
    seed_count: int | None = None,
    accumulates: bool = False,
) -> DataFrame:
    """Propagate values along edges to convergence, and return ``per``, ``vertex`` and ``value``.

    Args:
        seeds: Initial values, with the ``per`` columns, ``vertex`` and ``value``.
        walker: Provides the edges to traverse.
        transition: How ``value`` changes across an edge, and when propagation stops.
        combine: The SQL aggregate that merges the values at a vertex. It must be idempotent, such
            as a minimum or a set union.
        per: Grouping columns that identify independent traversals.
        seed_count: The number of seeds, if known. A small seed set allows more hops per stage.
        accumulates: Whether values grow when merged, as sets do. If true, a vertex propagates only
            newly received values instead of its full accumulated value.
    """
    keys = [*per, "vertex"]
    has_changed = f"NOT {combine} <=> {combine} FILTER (WHERE NOT is_open)"
    incoming_value = f"IF({has_changed}, {combine} FILTER (WHERE is_open), NULL)"
    incoming_aggs = {"news": incoming_value} if accumulates else {}

    def merge_values(*dfs: DataFrame, **extra_aggs: str) -> _PropagationState:
        merged = aggregate_by(
            union_all(dfs), keys, value=combine, is_open=has_changed, **extra_aggs
        )
        counts_expr = "struct(count(*), count_if(is_open))"
        materialized, counts = materialize_with_metric(
            merged, counts_expr, compact=True
        )
        return _PropagationState(materialized, *counts)

    def send_messages(source: _PropagationState, value_col: str = "value") -> DataFrame:
        active_df = source.rows.filter("is_open").selectExpr(
            *keys, f"{value_col} AS value"
        )
        return walker.advance(
            active_df, source.unsent, transition, one_per_vertex=not per
        )

    def mark_inactive(df: DataFrame) -> DataFrame:
        return df.selectExpr(*keys, "value", "false AS is_open")

    # While updates are few, ``state`` holds only the updated keys and overrides ``full_state``.
    full_state = state = merge_values(
        walker.start(seeds.select(*keys, "value"), transition, seed_count),
        **incoming_aggs,
    )
    while state.unsent:
        frontiers, frontier = [], state
        messages = send_messages(state, "news" if accumulates else "value")
        while (
            frontier.unsent
            and len(frontiers) < HOPS_PER_MERGE - 1
            and not walker.is_small
        ):
            frontiers.append(frontier := merge_values(messages))
            messages = send_messages(frontier)
        deltas = frontiers if state is full_state else [state, *frontiers]
        propagated_dfs = [mark_inactive(delta.rows) for delta in deltas]
        broadcast_budget = min(_SMALL_FRONTIER_THRESHOLD, full_state.size // 4) - sum(
            delta.size for delta in deltas
        )
        if (
            is_incremental := broadcast_budget > 0 and not walker.is_small
        ) and frontier.unsent:
            deltas.append(frontier := merge_values(messages))
            messages = frontier.rows
            is_incremental = frontier.size <= broadcast_budget
        updates = union_all([*propagated_dfs, messages])
        existing = mark_inactive(full_state.rows)
        if is_incremental:
            existing = join_null_safe(
                existing, F.broadcast(updates.select(keys)), keys, "left_semi"
            )
        state = merge_values(existing, updates, **incoming_aggs)
        release_scratch_tables(*(delta.rows for delta in deltas))
        if not is_incremental:
            release_scratch_tables(full_state.rows)
            full_state = state
    if state is full_state:
        return full_state.rows.select(*keys, "value")
    unchanged = join_null_safe(
        full_state.rows, F.broadcast(state.rows.select(keys)), keys, "left_anti"
    )
    return union_all([unchanged, state.rows]).select(*keys, "value")


def make_hop_counter(max_hops: float = math.inf) -> EdgeTransition:
    """Return a transition that increments ``value`` on each edge, up to ``max_hops``."""
    return EdgeTransition(
        {"value": "value + 1"}, goes_on=f"value < double('{max_hops}')"
    )


def compute_shortest_hops(
    origins: DataFrame, walker: Walker, max_hops: float = math.inf
) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to itself and every reachable ``vertex``."""
    seeds = origins.selectExpr("origin", "origin AS vertex", "0 AS value")
    distances = propagate(seeds, walker, make_hop_counter(max_hops), per=["origin"])
    return distances.withColumnRenamed("value", "hops")


def find_edges_within_hops(
    start_vertices: DataFrame,
    get_out_edges: Callable[[DataFrame], DataFrame],
    max_hops: int,
) -> DataFrame:
    """Return the outgoing edges of every vertex within ``max_hops`` of a start vertex.

    Vertices are passed in a ``src`` column, and ``get_out_edges`` looks up their outgoing edges.
    Intended for a breadth-first search from a few vertices in a very large stored graph.
    """
    frontiers = [materialize(start_vertices.select("src").distinct())]
    edge_dfs = []
    for _ in range(max_hops + 1):
        edge_dfs.append(materialize(get_out_edges(frontiers[-1])))
        successors = edge_dfs[-1].selectExpr("dst AS src").distinct()
        frontier, count = materialize_with_count(
            successors.join(union_all(frontiers), "src", "anti")
        )
        if count == 0:
            break
        frontiers.append(frontier)
    return union_all(edge_dfs)


def find_shortest_anchor_paths(edges: DataFrame) -> DataFrame:
    """Find the shortest paths between anchors that pass through non-anchor vertices only.

    ``edges`` holds distinct pairs with the flags ``from_anchor`` and ``to_anchor``. The result
    holds ``src``, ``dst`` and ``hops``; a path may start and end at the same anchor.
    """
    # Give anchors different IDs as sources and as destinations so no path passes through one.
    dst_vertex = "struct(dst AS id, to_anchor AS is_anchor)"
    seeds = edges.filter("from_anchor").selectExpr(
        "src AS origin", f"{dst_vertex} AS vertex", "1 AS value"
    )
    non_anchor_edges = edges.filter("NOT from_anchor").selectExpr(
        "struct(src AS id, false AS is_anchor) AS src", f"{dst_vertex} AS dst"
    )
    distances = propagate(
        seeds,
        Walker(non_anchor_edges, extra_hops=8),
        make_hop_counter(),
        per=["origin"],
    )
    anchor_distances = distances.filter("vertex.is_anchor")
    return anchor_distances.selectExpr(
        "origin AS src", "vertex.id AS dst", "value AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex`` and its component ``label`` for every vertex that has a neighbour.

    Each iteration contracts every vertex into the neighbour with the smallest hash, shrinking the
    graph by a constant factor. The iteration count is logarithmic in graph size, regardless of
    depth (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    links = edges.filter("src <> dst").select("src", "dst")
    edge_count = math.inf
    for seed in itertools.count():
        candidate_labels = links.selectExpr(
            "explode(array(src, dst)) AS vertex",
            f"IF(xxhash64(src, {seed}) < xxhash64(dst, {seed}), src, dst) AS label",
        )
        label_mapping = materialize(
            aggregate_by(
                candidate_labels,
                ["vertex"],
                label=f"min_by(label, xxhash64(label, {seed}))",
            )
        )
        contractions.append(
            (label_mapping, _plan_lookup_if_large(label_mapping, edge_count, "label"))
        )
        contracted = _join_endpoint_attribute(
            links, edge_count, label_mapping, "label"
        ).filter("src_label <> dst_label")
        contracted = contracted.selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
        previous_links, (links, edge_count) = links, materialize_with_count(
            contracted.distinct()
        )
        release_scratch_tables(previous_links)
        if edge_count == 0:
            break
    labels, _ = contractions.pop()
    for label_mapping, plan in reversed(contractions):
        final_labels = labels.selectExpr("vertex AS label", "label AS later_label")
        labels = plan.join(label_mapping, final_labels, "left").selectExpr(
            "vertex", "coalesce(later_label, label) AS label"
        )
    return labels


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex`` and ``label`` for strongly connected components of two or more vertices.

    Each iteration colours every vertex with its minimum ancestor and minimum descendant under a
    random ordering. If the two are equal, they identify the vertex's component. An edge whose
    endpoints have different colours cannot lie on a cycle and is dropped, which splits the
    remaining graph for the next iteration.
    """
    components = [edges.selectExpr("src AS vertex", "src AS label").limit(0)]
    links = edges.filter("src <> dst").select("src", "dst")
    for seed in itertools.count():
        links, edge_count = _trim_edges(links)
        if edge_count == 0:
            return union_all(components)
        vertex_colours = _compute_vertex_colours(links, edge_count, seed)
        coloured_edges = _join_endpoint_attribute(
            links, edge_count, vertex_colours, "colour"
        )
        same_colour_edges, unresolved_count = materialize_with_count(
            coloured_edges.filter("src_colour = dst_colour").select(
                "src", "dst", "src_colour.*"
            ),
            "ancestor <> descendant",
        )
        scc_edges = same_colour_edges.filter("ancestor = descendant")
        components.append(
            scc_edges.selectExpr("src AS vertex", "ancestor AS label").distinct()
        )
        if unresolved_count == 0:
            return union_all(components)
        links = same_colour_edges.filter("ancestor <> descendant").select("src", "dst")


def _trim_edges(links: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges out of source vertices or into sinks, repeating until a pass removes few edges."""
    previous_count = math.inf
    while True:
        plan = _plan_lookup_if_large(links, previous_count, "src", "dst")
        trimmed = links
        for endpoint, opposite in (("src", "dst"), ("dst", "src")):
            opposite_vertices = links.selectExpr(f"{opposite} AS {endpoint}").distinct()
            trimmed = plan.on(endpoint).join(trimmed, opposite_vertices, "left_semi")
        previous_links, (links, edge_count) = links, materialize_with_count(
            trimmed, compact=True
        )
        release_scratch_tables(previous_links)
        if edge_count == 0 or edge_count > _TRIM_RATIO_THRESHOLD * previous_count:
            return links, edge_count
        previous_count = edge_count


def _compute_vertex_colours(links: DataFrame, count: int, seed: int) -> DataFrame:
    """Compute each vertex's ``colour`` (minimum ancestor and descendant) in a single traversal.

    Every vertex is a seed, so each extra hop within a stage adds rows for all ``count`` edges.
    Larger graphs therefore take fewer hops per stage before their values are merged.
    """
    spark = links.sparkSession
    extra_hops = min(EXTRA_HOPS, EXTRA_HOPS * PAIRS_PER_TASK.get(spark) // (2 * count))
    with_direction = add_columns(links, is_forward="explode(array(true, false))")
    bidirectional_edges = with_direction.selectExpr(
        "struct(is_forward, IF(is_forward, src, dst) AS id) AS src",
        "struct(is_forward, IF(is_forward, dst, src) AS id) AS dst",
    )
    vertices = bidirectional_edges.selectExpr(
        "explode(array(src, dst)) AS vertex"
    ).distinct()
    vertices = vertices.repartition(
        estimate_task_count(spark, 2 * count * (1 + extra_hops)), "vertex"
    )
    seeds = add_columns(
        vertices, value=f"struct(xxhash64(vertex.id, {seed}) AS rank, vertex.id AS id)"
    )
    min_reachable = propagate(
        seeds, Walker(bidirectional_edges, extra_hops=extra_hops)
    ).selectExpr("vertex.id AS vertex", "vertex.is_forward", "value.id AS relative")
    colour = """struct(min(relative) FILTER (WHERE is_forward) AS ancestor,
                       min(relative) FILTER (WHERE NOT is_forward) AS descendant)"""
    return materialize(aggregate_by(min_reachable, ["vertex"], colour=colour))


def _join_endpoint_attribute(
    links: DataFrame, count: float, vertices: DataFrame, attribute: str
) -> DataFrame:
    plan = _plan_lookup_if_large(links, count, "src", "dst")
    for endpoint in ("src", "dst"):
        lookup_df = vertices.selectExpr(
            f"vertex AS {endpoint}", f"{attribute} AS {endpoint}_{attribute}"
        )
        links = plan.on(endpoint).join(links, lookup_df)
    return links


def _plan_lookup_if_large(df: DataFrame, edge_count: float, *keys: str) -> SaltingPlan:
    """Plan a lookup join, skipping hot-key detection once the graph is too small to have any."""
    is_large = edge_count > PAIRS_PER_TASK.get(df.sparkSession)
    return plan_lookup(df, *keys) if is_large else SaltingPlan(keys[0])
