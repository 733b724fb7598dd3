"""Table-level lineage and dependencies between maps.

All public functions take the current documents, one per map, and scan them more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.functions.syntax import named_struct
from fieldtrail.operators import traversal, wiring
from fieldtrail.operators.lineage import build_column_lineage
from fieldtrail.operators.relational import add_columns, aggregate_by
from fieldtrail.operators.skew import (
    balanced_join,
    skew_lookup_join,
    plan_lookup,
    salted_lookup_join,
)
from fieldtrail.operators.walking import EdgeTransition, Walker
from fieldtrail.operators.wiring import ENDPOINT_PREFIXES, endpoint_column_names
from fieldtrail.runtime.scratch import materialize

_TABLE_ADDRESS_FIELDS = ("server", "database", "schema", "table")


def table_lineage(current_docs: DataFrame) -> DataFrame:
    """Return each map's table-to-table lineage, traversing intermediate steps that have no table."""

    def step_vertex(prefix: str) -> str:
        return named_struct(
            {
                "map_id": "map_id",
                **{n: f"{prefix}_{n}" for n in ("id", *_TABLE_ADDRESS_FIELDS)},
            }
        )

    links = (
        wiring.get_step_pairs(current_docs)
        .filter("is_linked")
        .selectExpr(
            f"{step_vertex('src')} AS src",
            f"{step_vertex('dst')} AS dst",
            "src_table IS NOT NULL AS from_anchor",
            "dst_table IS NOT NULL AS to_anchor",
        )
    )
    paths = traversal.find_shortest_anchor_paths(materialize(links)).selectExpr(
        "src.map_id",
        *(
            f"{prefix}.`{n}` AS {prefix}_{n}"
            for prefix in ENDPOINT_PREFIXES
            for n in _TABLE_ADDRESS_FIELDS
        ),
        "hops",
    )
    return aggregate_by(
        paths,
        ["map_id", *endpoint_column_names(*_TABLE_ADDRESS_FIELDS)],
        link_count="min(hops)",
    )


def column_usage(current_docs: DataFrame) -> DataFrame:
    """Return the physical columns (``guid``) each map's lineage reads or writes (``is_write``)."""
    usage = build_column_lineage(current_docs).selectExpr(
        "map_id",
        "project_name",
        """stack(2, IF(src_is_physical, src_data_guid, NULL), false,
                    IF(dst_is_physical, dst_data_guid, NULL), true) AS (guid, is_write)""",
    )
    return usage.filter("guid IS NOT NULL").distinct()


def map_dependencies(current_docs: DataFrame) -> DataFrame:
    """Return each pair of maps in which the first writes columns that the second reads."""
    usage = materialize(column_usage(current_docs))
    writers, readers = (
        usage.filter(condition).selectExpr(
            "guid", f"map_id AS {role}_id", f"project_name AS {role}_project"
        )
        for role, condition in (("writer", "is_write"), ("reader", "NOT is_write"))
    )
    map_pairs = aggregate_by(
        balanced_join(writers, readers, "guid").filter("writer_id <> reader_id"),
        ["writer_id", "reader_id", "writer_project", "reader_project"],
        shared_columns="count(*)",
    )
    return map_pairs.selectExpr(
        "writer_id",
        "reader_id",
        "shared_columns",
        "writer_project",
        "reader_project",
        "NOT writer_project <=> reader_project AS is_cross_project",
    )


def map_load_order(current_docs: DataFrame) -> DataFrame:
    """Assign each map a load ``wave`` in topological order, grouping mutually dependent maps."""
    edges = materialize(
        _build_dependency_graph(materialize(column_usage(current_docs)))
    )
    components = materialize(traversal.strongly_connected_components(edges))
    lookup_plan = plan_lookup(edges, *ENDPOINT_PREFIXES)

    def with_group(df: DataFrame, vertex_col: str) -> DataFrame:
        labelled = lookup_plan.on(vertex_col).join(
            df, components.withColumnRenamed("vertex", vertex_col), "left"
        )
        return add_columns(
            labelled, **{f"{vertex_col}_group": f"coalesce(label, {vertex_col})"}
        ).drop("label")

    # An edge out of a group of maps starts a new wave. An edge out of a column vertex that is not
    # part of a cycle does not.
    cycle_vertices = components.selectExpr("vertex AS src", "true AS is_in_loop")
    group_edges = lookup_plan.join(
        with_group(with_group(edges, "src"), "dst"), cycle_vertices, "left"
    )
    group_edges = group_edges.filter("src_group <> dst_group").selectExpr(
        "src_group AS src",
        "dst_group AS dst",
        "IF(src.is_map OR is_in_loop, 1, 0) AS delay",
    )
    maps = materialize(
        with_group(current_docs.selectExpr(f"{_map_vertex('map_id')} AS map"), "map")
    )
    groups = aggregate_by(
        maps, ["map_group"], group_id="min(map.id)", group_size="count(*)"
    )
    waves = traversal.propagate(
        groups.selectExpr("map_group AS vertex", "0 AS value"),
        Walker(group_edges.distinct(), ["delay"]),
        EdgeTransition({"value": "value + edge.delay"}),
        combine="max(value)",
    )
    groups = groups.join(
        waves.selectExpr("vertex AS map_group", "value AS wave"), "map_group"
    )
    return salted_lookup_join(maps, groups, ["map_group"], ["map"]).selectExpr(
        "map.id AS map_id", "group_id", "group_size", "wave"
    )


def _map_vertex(map_id: str) -> str:
    return f"struct(true AS is_map, {map_id} AS id)"


def _build_dependency_graph(usage: DataFrame) -> DataFrame:
    """Build edges with the reachability of `map_dependencies`, avoiding a writer-reader cross product.

    A column with one writer links that map directly to each reader. A column with several writers
    becomes an intermediate vertex between its writers and its readers.
    """
    shared_columns = aggregate_by(
        usage,
        ["guid"],
        writers="count_if(is_write)",
        readers="count_if(NOT is_write)",
        writer_id="min(IF(is_write, map_id, NULL))",
    ).filter("writers > 0 AND readers > 0")
    shared_columns = shared_columns.selectExpr(
        "guid",
        f"IF(writers = 1, {_map_vertex('writer_id')}, struct(false AS is_map, guid AS id)) AS via",
    )
    joined = add_columns(
        skew_lookup_join(usage, materialize(shared_columns), "guid"),
        map=_map_vertex("map_id"),
    )
    edges = joined.selectExpr(
        "IF(is_write, map, via) AS src", "IF(is_write, via, map) AS dst"
    )
    return edges.filter("src <> dst").distinct()
