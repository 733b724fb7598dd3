"""Structural analysis of the lineage graph: connected components, cycles and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.operators import traversal
from fieldtrail.operators.graph import Graph
from fieldtrail.operators.relational import aggregate_by, union_all
from fieldtrail.operators.skew import salted_lookup_join
from fieldtrail.operators.walking import EdgeTransition, Walker
from fieldtrail.runtime.scratch import materialize, materialize_with_count

_EXTRA_HOPS = 6
_BRANCHING_FACTOR = 512


def lineage_components(graph: Graph) -> DataFrame:
    """Return each vertex with the ID (minimum GUID) and size of its connected component."""
    labels = traversal.connected_components(materialize(graph.sound_edges()))
    members = graph.vertices.join(
        labels.withColumnRenamed("vertex", "guid"), "guid", "left"
    )
    members = materialize(
        members.selectExpr("guid", "is_map", "coalesce(label, guid) AS label")
    )
    component_stats = aggregate_by(
        members,
        ["label"],
        component="min(guid)",
        component_size="count(*)",
        physical_columns="count_if(NOT is_map)",
    )
    return salted_lookup_join(members, component_stats, ["label"], ["guid"]).drop(
        "label", "is_map"
    )


def lineage_cycles(graph: Graph) -> DataFrame:
    """Return the vertices that lie on a cycle, including self-loops.

    Each row includes the ID (minimum GUID) and size of the vertex's strongly connected component.
    """
    edges = materialize(graph.sound_edges())
    scc_labels = traversal.strongly_connected_components(edges).withColumnRenamed(
        "vertex", "guid"
    )
    self_loops = edges.filter("src = dst").selectExpr("src AS guid")
    members = materialize(
        scc_labels.join(self_loops, "guid", "full")
        .join(graph.vertices, "guid")
        .selectExpr(
            "guid",
            "coalesce(label, guid) AS label",
            "IF(is_map, map_path, NULL) AS map_path",
            "map_name",
            "column_name",
        )
    )
    cycle_stats = aggregate_by(
        members,
        ["label"],
        loop_id="min(guid)",
        loop_size="count(*)",
        loop_maps="count(DISTINCT map_path)",
    )
    return salted_lookup_join(members, cycle_stats, ["label"], ["guid"]).select(
        "guid", "loop_id", "loop_size", "loop_maps", "map_name", "column_name"
    )


def column_rank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute PageRank on the reversed graph, so columns with many dependents score highest.

    Each iteration gives all vertices the same base score plus the rank propagated from downstream.
    The final score is therefore a weighted sum of per-hop contributions: the rank a vertex receives
    after 1, 2, ... hops when every vertex starts with one unit. Only these contributions are
    computed. They exist only for vertices with a downstream path of that length, so later
    iterations process a small part of the graph.
    """
    contributions = _propagate_rank_contributions(graph, iterations, damping)
    totals_by_hop = dict(
        aggregate_by(contributions, ["hops"], total="sum(echo)").collect()
    )
    contribution_totals = [
        totals_by_hop.get(hops, 0.0) for hops in range(1, iterations + 1)
    ]
    weights = _compute_base_scores(
        graph.vertices.count(), contribution_totals, iterations
    )
    initial_contributions = graph.vertices.selectExpr(
        "guid AS vertex", "0 AS hops", "1D AS echo"
    )
    all_contributions = union_all([initial_contributions, contributions]).withColumn(
        "weights", F.lit(weights)
    )
    scores = aggregate_by(
        all_contributions, ["vertex"], score="sum(echo * weights[hops])"
    ).toDF("guid", "score")
    return graph.vertices.select("guid", "is_map", "table_name", "column_name").join(
        scores, "guid"
    )


def _propagate_rank_contributions(
    graph: Graph, max_hops: int, damping: float
) -> DataFrame:
    """Return partial rank contributions (``echo``) by ``vertex`` and ``hops`` (1 to ``max_hops``)."""
    reversed_edges = materialize(graph.sound_edges().toDF("dst", "src"))
    edge_weights = aggregate_by(
        reversed_edges, ["src"], share=f"{float(damping)}D / count(*)"
    )
    weighted_edges = salted_lookup_join(reversed_edges, edge_weights, ["src"], ["dst"])
    walker = Walker(
        weighted_edges, ["share"], extra_hops=_EXTRA_HOPS, branching=_BRANCHING_FACTOR
    )
    transition = EdgeTransition(
        {"echo": "echo * edge.share", "hops": "hops + 1"},
        goes_on=f"hops < {max_hops:d}",
    )
    first_hops = walker.edges.selectExpr("dst AS vertex", "1 AS hops", "share AS echo")
    messages = walker.start(first_hops, transition)
    results = []
    while True:
        contributions, active_count = materialize_with_count(
            aggregate_by(messages, ["vertex", "hops", "is_open"], echo="sum(echo)"),
            "is_open",
        )
        results.append(contributions)
        if active_count == 0:
            return union_all(results).drop("is_open")
        messages = walker.advance(
            contributions.filter("is_open"), active_count, transition
        )


def _compute_base_scores(
    vertex_count: int, contribution_totals: list[float], iterations: int
) -> list[float]:
    """Return the base score for each iteration, in reverse order.

    The base score is the rank mass not propagated along edges, split evenly across all vertices.
    """
    scores: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            score * total for score, total in zip(scores, contribution_totals)
        )
        scores.insert(0, (1 - propagated_mass) / max(vertex_count, 1))
    return scores
