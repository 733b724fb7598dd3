"""Test shortest paths, components, cycles and PageRank against pure-Python reference results."""

from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from fieldtrail import schemas
from fieldtrail.operators import flows, impact, structure, traversal
from fieldtrail.operators.walking import Walker
from fieldtrail.runtime.settings import BROADCAST_GRAPH_BYTES, PAIRS_PER_TASK
from tests.brute_force import make_chain_edges, distances, random_edges, get_vertices
from tests.builders import frame, graph
from tests.comparison import collect_sorted_tuples

RANDOM_EDGES = random_edges(seed=8, vertices=24, edges=34)


def make_graph_without_attributes(
    spark, edges, dangling_edges=(("v01", "-1"), ("-1", "lonely"))
):
    return graph(
        spark,
        dict.fromkeys([*get_vertices(edges), "lonely"], {}),
        [*edges, *dangling_edges],
    )


def group_by_label(labels_df):
    vertices_by_label = defaultdict(set)
    for vertex, label in collect_sorted_tuples(labels_df):
        vertices_by_label[label].add(vertex)
    return {frozenset(group) for group in vertices_by_label.values()}


def test_shortest_hops_match_reference_without_depth_limit(spark, any_graph_size):
    edges = RANDOM_EDGES + make_chain_edges(19)
    origins_df = frame(spark, "origin STRING", zip(get_vertices(edges)))
    result_df = traversal.compute_shortest_hops(
        origins_df, Walker(frame(spark, schemas.EDGES_SCHEMA, set(edges)))
    )
    expected = [
        (origin, v, hops)
        for origin in get_vertices(edges)
        for v, hops in distances(origin, edges).items()
    ]
    assert collect_sorted_tuples(result_df, "origin", "vertex", "hops") == sorted(
        expected
    )


def test_impact_counts_each_vertex_once_within_the_hop_limit(spark, any_graph_size):
    result_df = impact.column_impact(
        make_graph_without_attributes(spark, RANDOM_EDGES), max_hops=3
    )
    for guid, column_count, max_hops in collect_sorted_tuples(
        result_df, "guid", "downstream_columns", "max_hops"
    ):
        hops = [n for n in distances(guid, RANDOM_EDGES).values() if n <= 3]
        assert (column_count, max_hops) == (len(hops) - 1, max(hops))


def test_nearest_marked_column_breaks_ties_by_smallest_guid(spark, any_graph_size):
    marked_guids = ["v03", "v07", "v11"]
    result_df = impact.find_nearest_marked_columns(
        make_graph_without_attributes(spark, RANDOM_EDGES),
        frame(spark, "guid STRING", zip(marked_guids)),
    )
    candidates = sorted(
        (hops, guid, v)
        for guid in marked_guids
        for v, hops in distances(guid, RANDOM_EDGES).items()
    )
    nearest = {
        vertex: (vertex, hops, guid) for hops, guid, vertex in reversed(candidates)
    }
    assert collect_sorted_tuples(result_df, "guid", "hops", "marked_guid") == sorted(
        nearest.values()
    )


def test_physical_flows_traverse_only_mapping_ports(spark, any_graph_size):
    edges = [
        ("a", "p"),
        ("p", "q"),
        ("q", "p"),
        ("q", "b"),
        ("p", "b"),
        ("q", "a"),
        ("b", "c"),
    ]
    vertices = {guid: {"is_map": guid in "pq"} for guid in get_vertices(edges)}
    result_df = flows.physical_column_flows(graph(spark, vertices, edges))
    assert collect_sorted_tuples(result_df, "src_guid", "dst_guid", "hops") == [
        ("a", "a", 3),
        ("a", "b", 2),
        ("b", "c", 1),
    ]


def test_connected_components_ignore_direction_and_handle_stars_and_long_chains(spark):
    edges = (
        RANDOM_EDGES + make_chain_edges(99) + [(f"leaf{n}", "hub") for n in range(60)]
    )
    undirected_edges = [
        (a, b) for edge in edges for a, b in (edge, edge[::-1]) if a != b
    ]
    expected = {
        frozenset(distances(vertex, undirected_edges))
        for vertex in get_vertices(undirected_edges)
    }
    assert (
        group_by_label(
            traversal.connected_components(frame(spark, schemas.EDGES_SCHEMA, edges))
        )
        == expected
    )


def test_strongly_connected_components_group_mutually_reachable_vertices(spark):
    cycle_edges = [
        edge
        for prefix in "abd"
        for edge in (*make_chain_edges(3, prefix), (f"{prefix}03", f"{prefix}00"))
    ]
    edges = (
        RANDOM_EDGES
        + cycle_edges
        + [("a01", "b00"), ("b02", "between"), ("between", "d00")]
    )
    reachable = {vertex: distances(vertex, edges) for vertex in get_vertices(edges)}
    components = {
        frozenset(other for other in reachable[v] if v in reachable[other])
        for v in reachable
    }
    result_df = traversal.strongly_connected_components(
        frame(spark, schemas.EDGES_SCHEMA, set(edges))
    )
    assert group_by_label(result_df) == {
        component for component in components if len(component) > 1
    }


def test_column_rank_matches_reference_power_iteration(spark, any_graph_size):
    vertices = [*get_vertices(RANDOM_EDGES), "lonely"]
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(9):
        contributions = dict.fromkeys(vertices, 0.0)
        for vertex, score in scores.items():
            predecessors = {
                src for src, dst in RANDOM_EDGES if dst == vertex
            } or vertices
            for predecessor in predecessors:
                contributions[predecessor] += score / len(predecessors)
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * total
            for vertex, total in contributions.items()
        }
    result_df = structure.column_rank(
        make_graph_without_attributes(spark, RANDOM_EDGES), iterations=9
    )
    assert dict(collect_sorted_tuples(result_df, "guid", "score")) == pytest.approx(
        scores, rel=1e-12
    )


def test_approx_reach_is_within_tolerance_above_sketch_capacity(spark):
    edges = [("a", "hub"), ("hub", "a"), *(("hub", f"leaf{n}") for n in range(5_000))]
    reach = dict(
        collect_sorted_tuples(
            impact.approx_downstream_reach(make_graph_without_attributes(spark, edges)),
            "guid",
            "reach",
        )
    )
    assert reach.pop("a") == reach.pop("hub") == pytest.approx(5_002, rel=0.1)
    assert set(reach.values()) == {1}


@pytest.mark.parametrize(
    "operator",
    [
        structure.lineage_components,
        structure.lineage_cycles,
        structure.column_rank,
        impact.column_origins,
    ],
)
def test_empty_graph_returns_no_rows(spark, operator):
    assert operator(graph(spark, {}, [])).count() == 0


@pytest.mark.parametrize("seed, max_hops", [(1, 4), (2, 15)])
def test_shared_traversals_preserve_per_column_table_and_mapping_counts(
    spark, seed, max_hops
):
    edges, choice = (
        random_edges(seed, vertices=90, edges=125),
        random.Random(seed).choice,
    )
    edges += [*make_chain_edges(4, "loop"), ("loop04", "loop01")]
    parent_names = [None, *"abcdefgh"]
    vertices = {
        guid: {
            "is_map": choice([True, False]),
            "table_name": choice(parent_names),
            "map_path": choice(parent_names),
        }
        for guid in get_vertices(edges)
    }
    expected = []
    for guid in (guid for guid in vertices if not vertices[guid]["is_map"]):
        reachable = {
            v: hops
            for v, hops in distances(guid, edges).items()
            if 0 < hops <= max_hops
        }
        table_names = [
            vertices[v]["table_name"] for v in reachable if not vertices[v]["is_map"]
        ]
        map_paths = {
            vertices[v]["map_path"] for v in reachable if vertices[v]["is_map"]
        } - {None}
        max_distance = max(reachable.values(), default=0)
        expected.append(
            (
                guid,
                len(table_names),
                len(set(table_names)),
                len(map_paths),
                max_distance,
            )
        )
    result_df = impact.column_impact(graph(spark, vertices, edges), max_hops)
    assert (
        collect_sorted_tuples(result_df.drop("table_name", "column_name")) == expected
    )


def test_impact_avoids_quadratic_blowup_on_high_degree_vertex(spark):
    edges = [
        edge for n in range(20_000) for edge in ((f"in{n}", "hub"), ("hub", f"out{n}"))
    ]
    result_df = impact.column_impact(
        make_graph_without_attributes(spark, edges).materialized()
    )
    assert collect_sorted_tuples(
        result_df.groupBy("downstream_columns", "max_hops").count()
    ) == [
        (0, 0, 20_001),
        (20_000, 1, 1),
        (20_001, 2, 20_000),
    ]


def test_many_cycles_reduce_hops_per_stage(spark, configure, monkeypatch):
    configure(PAIRS_PER_TASK.key, 30)
    monkeypatch.setattr(traversal, "Walker", walker_spy := Mock(wraps=Walker))
    cycles = [[f"ring{cycle_id}-{n}" for n in range(3)] for cycle_id in range(40)]
    edges = [(cycle[n - 1], cycle[n]) for cycle in cycles for n in range(3)]
    result_df = traversal.strongly_connected_components(
        frame(spark, schemas.EDGES_SCHEMA, edges)
    )
    assert group_by_label(result_df) == set(map(frozenset, cycles))
    assert walker_spy.call_args.kwargs == {"extra_hops": 2}


def test_approx_reach_does_not_rewrite_all_vertices_for_a_few_long_paths(
    spark, configure, monkeypatch, scratch_tables
):
    configure(BROADCAST_GRAPH_BYTES.key, -1)
    monkeypatch.setattr(traversal, "HOPS_PER_MERGE", 2)
    edges = [*make_chain_edges(6), ("c06", "c04")]
    vertices = [*get_vertices(edges), *(f"idle{n}" for n in range(200))]
    result_df = impact.approx_downstream_reach(
        graph(spark, dict.fromkeys(vertices, {}), edges)
    )
    assert collect_sorted_tuples(result_df, "guid", "reach") == sorted(
        (v, len(distances(v, edges))) for v in vertices
    )
    assert [len(rows) for rows in scratch_tables].count(len(vertices)) == 1
