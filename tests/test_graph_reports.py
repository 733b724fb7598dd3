"""Tests for reports on small graphs with duplicate edges, dangling edges and cycles. Expected values are hand-computed."""

from __future__ import annotations

from dataclasses import replace

import pytest

from fieldtrail.operators import flows, impact
from fieldtrail.operators.graph import (
    build_graph,
    new_edges,
    find_new_vertices,
    detect_type_changes,
)
from fieldtrail.operators.lineage import build_column_lineage
from fieldtrail.runtime.scratch import materialize
from tests.builders import make_copy_mapping_document, documents, graph, make_guid
from tests.comparison import collect_sorted_tuples


def column(data_type, precision=None, scale=None):
    return {"data_type": data_type, "data_precision": precision, "data_scale": scale}


def port(map_path, **overrides):
    return {"is_map": True, "map_path": map_path, "data_type": "dec", **overrides}


@pytest.fixture(scope="module")
def stored(spark):
    """Return a graph where ``a`` feeds ``b``, ``c`` and ``d`` through ports and ``e`` only feeds itself."""
    vertices = {
        "a": column("dec", 10, 2),
        "p": port("one"),
        "x": port("one", is_visible=False),
        "b": column("dec", 9, 1),
        "q": port("two"),
        "c": column("dec", 7),
        "d": column(None),
        "f": port("three", is_visible=False),
        "e": column("int"),
        "r": port(None, data_type="int"),
        "z": column("int"),
    }
    edges = "ap ap px xb aq qc qd fd er re rr".split()
    return graph(
        spark, vertices, [*map(tuple, edges), ("b", "-1"), ("-1", "z")]
    ).materialized()


def test_truncation_length_is_precision_minus_scale_and_null_scale_loses_no_decimals(
    stored,
):
    result = flows.truncation_risks(stored)
    assert collect_sorted_tuples(
        result, "src_guid", "dst_guid", "loses_length", "loses_decimals"
    ) == [
        ("a", "b", False, True),
        ("a", "c", True, False),
    ]


def test_conversion_shares_sum_to_one_per_source_type(stored):
    result = flows.type_conversion_matrix(stored)
    assert collect_sorted_tuples(
        result, "src_type", "dst_type", "flows", "share", "is_mismatch"
    ) == [
        ("dec", None, 1, 1 / 3, True),
        ("dec", "dec", 2, 2 / 3, False),
        ("int", "int", 1, 1.0, False),
    ]


def test_column_origins_include_expressions_and_exclude_isolated_cycles(stored):
    result = impact.column_origins(stored)
    assert collect_sorted_tuples(
        result, "guid", "origin_guid", "hops", "origin_is_physical"
    ) == [
        ("a", "a", 0, True),
        ("b", "a", 3, True),
        ("c", "a", 2, True),
        ("d", "a", 2, True),
        ("d", "f", 1, False),
        ("z", "z", 0, True),
    ]


@pytest.fixture(scope="module")
def chain_of_maps(spark):
    mappings = documents(
        spark,
        make_copy_mapping_document("a", "S", "T"),
        make_copy_mapping_document("b", "T", "U"),
    )
    lineage_graph = build_graph(build_column_lineage(mappings)).materialized()
    return replace(lineage_graph, vertices=lineage_graph.vertices.drop("latest"))


@pytest.fixture(scope="module")
def incoming(spark):
    """Return two documents that change the column type in ``S`` at the same timestamp.

    The tie is broken by the highest map ID, not by message order.
    """
    highest_id_document = make_copy_mapping_document(
        "z", "S", "V", (None, None), hour=1
    )
    return materialize(
        documents(
            spark,
            highest_id_document,
            make_copy_mapping_document("y", "S", "V", ("a", "b"), hour=1),
        )
    )


def test_new_vertices_and_edges_exclude_existing_ones(chain_of_maps, incoming):
    incoming_graph = build_graph(build_column_lineage(incoming))
    new_vertices = find_new_vertices(chain_of_maps, incoming_graph.vertices)
    assert collect_sorted_tuples(
        new_vertices.groupBy("is_map", "table_name").count()
    ) == [
        (False, "V", 1),
        (True, "S", 2),
        (True, "V", 2),
    ]
    assert (
        new_edges(
            chain_of_maps, incoming_graph.edges.union(chain_of_maps.edges)
        ).count()
        == 6
    )


def test_incoming_null_type_is_detected_as_type_change(chain_of_maps, incoming):
    result = detect_type_changes(
        chain_of_maps.vertices, build_graph(build_column_lineage(incoming)).vertices
    )
    assert collect_sorted_tuples(
        result, "guid", "old_type", "new_type", "message_id"
    ) == [(make_guid("c1.example", "DB", "dbo", "S", "k"), "int", None, 1)]


def test_type_change_impact_includes_existing_and_new_columns(chain_of_maps, incoming):
    result = impact.type_change_impact(chain_of_maps, incoming)
    assert collect_sorted_tuples(
        result, "table_name", "hops", "data_type", "agrees"
    ) == [
        ("T", 3, "int", False),
        ("U", 6, "int", False),
        ("V", 3, None, True),
    ]


def test_type_change_impact_does_not_materialize_port_vertices(
    chain_of_maps, incoming, scratch_tables
):
    assert impact.type_change_impact(chain_of_maps, incoming).count() == 3
    assert {
        row["is_map"] for rows in scratch_tables for row in rows if "is_map" in row
    } == {False}
