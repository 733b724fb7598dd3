"""Tests for entity tables and inventories on edge-case documents, with hand-computed results."""

from __future__ import annotations

import pytest

from fieldtrail.operators import dependencies, entities, inventory, lineage, quality
from fieldtrail.operators.graph import distinct_endpoints
from fieldtrail.runtime.scratch import materialize
from tests.builders import (
    connection,
    make_copy_mapping_document,
    document,
    documents,
    make_expression_step,
    make_guid,
    make_table_step,
)
from tests.comparison import collect_sorted_tuples

SOURCE = ("c1.example", "DB", "dbo", "S")
TARGET = ("lost", None, None, "T")


@pytest.fixture(scope="module")
def awkward(spark):
    """Build edge-case documents.

    Covers duplicate entries, parallel and dangling links, an unknown connection and an
    unnamed field.
    """
    source = make_table_step(
        1, "In", "S", [("k", "int"), (None, None)], sql="SELECT\n$$k"
    )
    target = make_table_step(2, "Out", "T", [("k", None)], "lost")
    steps = [source, source, target, make_expression_step(3, "Filter", f="$$a > ##b")]
    mapping = document("m", steps, links=[(1, 2), (1, 2), (1, 3), (3, 7)])
    mapping["map"]["content"]["links"] *= 2
    mapping["connections"] = [
        connection(),
        connection(),
        connection("idle", host="", type=None),
    ]
    return materialize(
        documents(spark, mapping, document("bare", [], connections=None))
    )


def test_links_and_connections_are_deduplicated_and_include_unused_entries(awkward):
    links_df = entities.links(awkward)
    assert collect_sorted_tuples(
        links_df, "link_id", "from_id", "to_id", "to_class", "link_name"
    ) == [
        ("900", "1", "2", "10", None),
        ("901", "1", "2", "10", None),
        ("902", "1", "3", "11", None),
        ("903", "3", "7", "10", None),
    ]
    connections_df = entities.connections(awkward)
    assert collect_sorted_tuples(
        connections_df, "map_path", "connection_id", "host_name", "connection_type"
    ) == [
        ("Sales/m", "c1", "c1.example", "sql"),
        ("Sales/m", "idle", "", None),
    ]


def test_keeps_transformations_without_adapter(awkward):
    assert collect_sorted_tuples(
        entities.transformations(awkward), "layer_name", "transformation_class"
    ) == [
        ("Filter", "11"),
        ("In", "10"),
        ("Out", "10"),
    ]
    objects_df = entities.data_objects(awkward)
    assert collect_sorted_tuples(
        objects_df, "transformation_id", "connection_id", "object_name", "custom_query"
    ) == [
        ("1", "c1", "S", "SELECT\n$$k"),
        ("2", "lost", "T", None),
        ("3", None, None, None),
    ]


def test_fields_and_ports_preserve_nulls_and_special_prefixes_in_values(awkward):
    fields_df = entities.physical_fields(awkward)
    assert collect_sorted_tuples(
        fields_df, "table_name", "field_id", "native_name", "native_type", "data_scale"
    ) == [
        ("S", "100", "k", "int", 0),
        ("S", "101", None, None, 0),
        ("T", "100", "k", None, 0),
    ]
    expressions_df = entities.ports(awkward).filter("expression IS NOT NULL")
    assert collect_sorted_tuples(expressions_df, "expression", "platform_type") == [
        ("$$a > ##b", "types/string")
    ]
    assert collect_sorted_tuples(
        entities.port_index(awkward).drop("message_id", "map_id")
    ) == [
        ("1", "p0", "k", "100"),
        ("1", "p1", None, "101"),
        ("2", "p0", "k", "100"),
        ("3", "0", "f", None),
    ]


def test_transformation_lineage_keeps_parallel_links_and_drops_dangling_links(awkward):
    lineage_df = lineage.build_transformation_lineage(awkward)
    assert collect_sorted_tuples(
        lineage_df, "link_id", "src_host", "dst_layer", "dst_table", "dst_host"
    ) == [
        ("900", "c1.example", "Out", "T", None),
        ("901", "c1.example", "Out", "T", None),
        ("902", "c1.example", "Filter", None, None),
    ]


def test_linked_columns_and_endpoints_are_distinct_and_have_guids(awkward):
    assert collect_sorted_tuples(lineage.get_source_columns(awkward), "guid") == [
        (make_guid(*SOURCE, "k"),)
    ]
    assert collect_sorted_tuples(lineage.get_target_columns(awkward), "guid") == [
        (make_guid(*TARGET, "k"),)
    ]
    endpoints_df = distinct_endpoints(lineage.build_column_lineage(awkward))
    guid_prefix = ("Sales", "Sales/m", "m", "m")
    assert collect_sorted_tuples(
        endpoints_df, "object_type", "data_type", "port_guid", "data_guid"
    ) == [
        (
            "Source",
            "int",
            make_guid(*guid_prefix, "In", "Source", "k"),
            make_guid(*SOURCE, "k"),
        ),
        (
            "Target",
            None,
            make_guid(*guid_prefix, "Out", "Target", "k"),
            make_guid(*TARGET, "k"),
        ),
    ]


def test_lineage_breaks_report_their_cause(spark):
    steps = [
        make_table_step(1, "In", "S", [("k", "int")]),
        make_expression_step(2, "Filter"),
        make_table_step(3, "Unnamed", "U", [(None, "int")]),
        make_table_step(4, "Twin", "T", [("K", "int")]),
        make_table_step(5, "Out", "V", [("k", "int")]),
    ]
    mapping = document(
        "m", steps, links=[(1, 2), (1, 2), (2, 3), (3, 4), (1, 4), (1, 5), (5, 9)]
    )
    breaks_df = quality.find_lineage_breaks(documents(spark, mapping))
    assert collect_sorted_tuples(breaks_df, "src_id", "dst_id", "cause") == [
        ("1", "2", "opaque_target"),
        ("1", "4", "no_common_name"),
        ("2", "3", "opaque_both"),
        ("3", "4", "opaque_source"),
    ]


@pytest.fixture(scope="module")
def estate(spark):
    mappings = [
        make_copy_mapping_document(
            "a", "S", "T", ("int", None), hour=2, ProjectName=None
        ),
        make_copy_mapping_document(
            "b", "T", "S", ("date", "int"), hour=2, ProjectName=None
        ),
        make_copy_mapping_document("c", "T", "T", ("INT", "INT"), hour=1),
        make_copy_mapping_document("d", "T", "t", connections=[]),
    ]
    return materialize(documents(spark, *mappings))


def test_mapping_dependencies_exclude_self_dependencies(estate):
    dependencies_df = dependencies.map_dependencies(estate)
    assert collect_sorted_tuples(
        dependencies_df, "writer_id", "reader_id", "shared_columns", "is_cross_project"
    ) == [
        ("a", "b", 1, False),
        ("a", "c", 1, True),
        ("b", "a", 1, False),
        ("c", "b", 1, True),
    ]


def test_column_catalog_counts_null_as_type_and_breaks_ties_by_message_id(estate):
    catalog_df = inventory.column_catalog(estate)
    assert collect_sorted_tuples(
        catalog_df, "server_name", "table_name", "maps", "variants", "data_type"
    ) == [
        ("c1", "T", 1, 1, "int"),
        ("c1", "t", 1, 1, "int"),
        ("c1.example", "S", 2, 1, "int"),
        ("c1.example", "T", 3, 3, "date"),
    ]


def test_connection_usage_skips_unused_and_counts_missing_connections(estate):
    count_columns = (
        "maps",
        "projects",
        "tables_read",
        "tables_written",
        "hosts",
        "maps_missing",
    )
    usage_df = inventory.summarize_connection_usage(estate)
    assert collect_sorted_tuples(usage_df, "connection_id", *count_columns) == [
        ("c1", 4, 1, 2, 3, 1, 1)
    ]
