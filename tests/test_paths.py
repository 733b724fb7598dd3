"""Tests for paths, type mismatches and alerts, using brute-force search as the reference."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from fieldtrail.operators import traversal, walking
from fieldtrail.operators.lineage import build_column_lineage
from fieldtrail.operators.walking import EdgeTransition, Walker
from fieldtrail.runtime.scratch import materialize, scratch_scope
from fieldtrail.runtime.settings import BROADCAST_GRAPH_BYTES
from tests import brute_force
from tests.brute_force import make_chain_edges, random_edges, get_vertices
from tests.builders import documents, graph
from tests.comparison import physical_plan, collect_sorted_tuples

RANDOM_EDGES = [*random_edges(seed=3, vertices=14, edges=26), ("v03", "sink")]
DANGLING_EDGES = [("v01", "-1"), ("-1", "v02"), ("v03", "gone")]


def make_typed_vertices(edges):
    choice = random.Random(5).choice
    return {
        guid: {
            "data_type": choice(["int"] * 4 + ["INT", "None", None]),
            "map_name": choice("abc"),
        }
        for guid in get_vertices(edges)
    }


def make_fully_connected_layers(width, num_layers):
    layers = [
        [f"{layer:x}-{n:02d}" for n in range(width)] for layer in range(num_layers)
    ]
    edges = [
        (src, dst)
        for src_layer, dst_layer in zip(layers, layers[1:])
        for src in src_layer
        for dst in dst_layer
    ]
    return layers, edges + [(guid, "sink") for guid in layers[-1]]


def brute_force_longest_paths(vertices, edges, max_hops, end_out_degree=1):
    paths_by_map = defaultdict(list)
    for path in brute_force.find_simple_paths(edges, max_hops):
        types = [vertices[guid]["data_type"] for guid in path]
        successors = {dst for src, dst in edges if src == path[-1]}
        if len(successors) == end_out_degree and len(set(types)) > 1:
            candidate = (1 - len(path), ">".join(path), ">".join(map(str, types)))
            paths_by_map[vertices[path[0]]["map_name"]].append(candidate)
    longest_by_map = {
        name: min(candidates) for name, candidates in paths_by_map.items()
    }
    return sorted(
        (name, p, -neg_hops, t, len(paths_by_map[name]))
        for name, (neg_hops, p, t) in longest_by_map.items()
    )


@pytest.fixture
def large_frontier(configure, monkeypatch):
    """Force shuffle joins by disabling broadcast of both the edges and the frontier."""
    configure(BROADCAST_GRAPH_BYTES.key, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(walking, "_FEW_WALKS", 0)


def test_large_frontier_is_shuffled_without_reshuffling_cached_edges(
    spark, large_frontier
):
    edges = make_chain_edges(6)
    with scratch_scope():
        walker = Walker(graph(spark, make_typed_vertices(edges), edges).edges)
        frontier = materialize(walker.edges.selectExpr("src AS vertex"))
        next_frontier = walker.advance(frontier, len(edges), EdgeTransition({}))
        hop_plan, is_cached, _ = physical_plan(next_frontier).partition(
            "InMemoryRelation"
        )
        assert is_cached and hop_plan.count("Exchange") == 1
        assert collect_sorted_tuples(next_frontier, "vertex") == sorted(
            (dst,) for _, dst in edges
        )
        spark.catalog.clearCache()
        assert collect_sorted_tuples(next_frontier, "vertex") == sorted(
            (dst,) for _, dst in edges
        )


def test_join_load_is_computed_once_per_hop_and_only_if_walks_can_share_a_vertex(
    spark, large_frontier, monkeypatch
):
    monkeypatch.setattr(
        walking, "JoinLoad", join_load_spy := Mock(wraps=walking.JoinLoad)
    )
    edges = [("hub", f"out{n}") for n in range(5)]
    with scratch_scope():
        walker = Walker(graph(spark, make_typed_vertices(edges), edges).edges)
        seeds = walker.edges.selectExpr("explode(array(src, dst)) AS vertex").distinct()
        min_values = traversal.propagate(
            seeds.selectExpr("vertex", "vertex AS value"), walker
        )
        assert (
            collect_sorted_tuples(min_values, "value") == [("hub",)] * 6
            and not join_load_spy.called
        )
        frontier = materialize(walker.edges.selectExpr("src AS vertex"))
        assert walker.would_multiply(frontier, 5)
        assert walker.advance(frontier, 5, EdgeTransition({})).count() == 25
        assert join_load_spy.call_count == 1


def make_chain_with_type_change(spark):
    edges = make_chain_edges(4, "guid")
    vertices = {
        guid: {"data_type": "int", "column_name": "k"} for guid in get_vertices(edges)
    }
    return graph(
        spark, vertices | {"guid00": {"data_type": "date", "column_name": "k"}}, edges
    )
