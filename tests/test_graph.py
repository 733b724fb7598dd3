"""Tests for building the lineage graph, merging it into the stored graph and rebuilding it."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtrail import schemas
from fieldtrail.functions.text import descending_sort_key, numeric_sort_key
from fieldtrail.operators.graph import (
    Graph,
    LoadMetadata,
    build_edges,
    build_vertices,
    merge_graph,
    merge_report,
    stage_lineage,
)
from fieldtrail.operators.lineage import build_column_lineage
from fieldtrail.queries.data_folder import DataFolder
from fieldtrail.runtime.settings import PAIRS_PER_TASK, ROWS_PER_BUCKET
from fieldtrail.sources.graph_store import GraphStore
from tests.builders import (
    BASE_TIME,
    timestamp_at,
    make_copy_mapping_document,
    documents,
    frame,
    graph,
    make_staging_documents,
)
from tests.comparison import assert_same_table, physical_plan, collect_sorted_tuples

LOAD_STAMP = LoadMetadata(BASE_TIME)


def test_shared_physical_columns_connect_two_mappings(spark):
    lineage = build_column_lineage(documents(spark, *make_staging_documents()))
    vertices = build_vertices(lineage)
    edges = build_edges(lineage)
    assert collect_sorted_tuples(vertices.groupBy("is_map").count()) == [
        (False, 5),
        (True, 11),
    ]
    assert collect_sorted_tuples(edges.groupBy("kind").count()) == [
        ("map", 7),
        ("read", 3),
        ("write", 3),
    ]
    endpoints = {
        endpoint
        for edge in collect_sorted_tuples(edges, "src", "dst")
        for endpoint in edge
    }
    assert endpoints == {guid for (guid,) in collect_sorted_tuples(vertices, "guid")}
    expression_ports = vertices.filter("NOT is_visible AND column_name = 'CustomerKey'")
    assert collect_sorted_tuples(expression_ports, "data_type") == [("bigint",)]


def test_built_vertices_match_stored_schema_keys_and_constants(spark, data_dir):
    data = DataFolder(spark, data_dir)
    built = build_vertices(build_column_lineage(data.documents()))
    stored = data.graph().vertices
    assert built.columns[:28] == StructType.fromDDL(schemas.VERTICES_SCHEMA).names
    invariant_columns = [
        "guid",
        "object_key",
        "column_name",
        "is_map",
        "is_visible",
        "is_object_data",
    ]
    matched = (
        built.join(stored, "guid", "left_semi").select(*invariant_columns).toArrow()
    )
    assert matched.num_rows > 0
    assert_same_table(
        matched, stored.join(built, "guid", "left_semi").select(*invariant_columns)
    )


def test_merge_keeps_earliest_properties_and_latest_type_regardless_of_arrival_order(
    spark, tmp_path
):
    versions = documents(
        spark,
        make_copy_mapping_document("first", "S", "A", ("tinyint", "int"), hour=1),
        make_copy_mapping_document("m", "S", "B", ("int", "int"), hour=2),
        make_copy_mapping_document("m_last", "S", "C", (None, "int"), hour=2),
    )
    batch_store, incremental_store = (
        GraphStore(spark, str(tmp_path / name)) for name in ("at_once", "late")
    )
    batch_store.merge(build_column_lineage(versions), LOAD_STAMP)
    for message_id in (3, 1, 2, 1):
        incremental_store.merge(
            build_column_lineage(versions.filter(f"message_id = {message_id}")),
            LOAD_STAMP,
        )

    shared_columns = batch_store.read().physical_vertices().filter("table_name = 'S'")
    assert collect_sorted_tuples(
        shared_columns, "map_name", "data_type", "updated_at"
    ) == [("first", None, BASE_TIME)]
    assert_same_table(incremental_store.read().vertices, batch_store.read().vertices)
    assert_same_table(incremental_store.read().edges, batch_store.read().edges)


def test_sort_keys_order_strings_descending_and_numbers_ascending(spark):
    texts = ["😀", "\uffff", "é", "b", "ab", "a\x00", "a", ""]
    df = frame(spark, "text STRING", zip(texts)).selectExpr(
        descending_sort_key("text"), "text"
    )
    assert [text for _, text in collect_sorted_tuples(df)] == texts
    numbers = [-(2**63), -10, -9, 0, 9, 10, 2**63 - 1]
    df = frame(spark, "n BIGINT", zip(numbers)).selectExpr(numeric_sort_key("n"), "n")
    assert [number for _, number in collect_sorted_tuples(df)] == numbers


def test_large_graph_is_written_once_with_one_file_per_bucket(
    spark, tmp_path, configure
):
    configure(ROWS_PER_BUCKET.key, 20)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    stored = graph(spark, {f"v{n}": {} for n in range(400)}, [("v0", "v1")])
    store = GraphStore(spark, str(tmp_path), stored)
    store.merge(
        stage_lineage(
            build_column_lineage(
                documents(spark, make_copy_mapping_document("a", "S", "T"))
            )
        )
    )
    (version_dir,) = tmp_path.glob("generation-*/vertices/0*")
    assert (
        len(list(version_dir.rglob("*.parquet")))
        == len(list(version_dir.glob("bucket=*")))
        == 32
    )
    assert store.read().vertices.count() == 404


def test_stage_lineage_colocates_versions_and_splits_skewed_mappings(spark, configure):
    configure(PAIRS_PER_TASK.key, 20)
    names = [*(f"m{n}" for _ in range(3) for n in range(20)), *["busy"] * 60]
    versions = [
        make_copy_mapping_document(name, "S", "T", hour=n % 24)
        for n, name in enumerate(names)
    ]
    lineage = stage_lineage(
        build_column_lineage(documents(spark, *versions)).repartition(6)
    )
    names_across_partitions = [
        name
        for name, _ in set(
            collect_sorted_tuples(lineage.select("map_name", F.spark_partition_id()))
        )
    ]
    assert names_across_partitions.count("busy") >= 3
    assert len(names_across_partitions) <= len(set(names)) + 5


def test_unused_long_string_columns_are_pruned_before_vertex_shuffle(spark, configure):
    configure("spark.sql.debug.maxToStringFields", 200)
    lineage = stage_lineage(
        build_column_lineage(
            documents(spark, make_copy_mapping_document("a", "S", "T"))
        )
    )
    plan = physical_plan(build_vertices(lineage).select("guid", "is_map", "data_type"))
    (partial_aggregate,) = [line for line in plan.splitlines() if "partial_min" in line]
    assert "map_path" not in partial_aggregate and "object_key" not in partial_aggregate


def test_merge_shuffles_edges_once_and_packing_preserves_arbitrary_ids(spark, tmp_path):
    ids = ["ab" * 16, "AB" * 16, "ab" * 16 + "\n", "ab" * 8, "é" * 8, "-1", " ", ""]
    edges = list(zip(ids, ids[1:]))
    stored = graph(spark, dict.fromkeys(ids, {}), [*edges[:4], (None, "-1")] * 2)
    lineage = stage_lineage(
        build_column_lineage(
            documents(spark, make_copy_mapping_document("a", "S", "T"))
        )
    )
    incoming = Graph(
        build_vertices(lineage),
        frame(spark, schemas.EDGES_SCHEMA, edges[2:]).distinct(),
    )
    merged = merge_graph(stored, incoming)
    assert physical_plan(merged.edges).count("Exchange") == 2
    assert "Union" not in physical_plan(merged.edges)

    store = GraphStore(spark, str(tmp_path))
    store.replace(merged)
    written = store.read()
    assert Counter(map(tuple, written.edges.collect())) == Counter(
        [*edges, (None, "-1")]
    )
    kept_vertices = merge_report(stored, written).filter("status = 'kept'")
    assert dict(
        collect_sorted_tuples(kept_vertices, "guid", "in_edges")
    ) == dict.fromkeys(ids, 1) | {ids[0]: 0, "-1": 2}
